WITH priced AS (
    SELECT usage_metadata.endpoint_name AS endpoint_name, sku_name, billing_origin_product,
           usage_date,
           coalesce(usage_quantity, 0)::DECIMAL(20, 6) * coalesce(unit_price, 0.07) AS dollars
    FROM billing
    LEFT JOIN prices ON item_kind = 'sku' AND item_name = sku_name
    WHERE usage_date BETWEEN '2025-06-19' AND '2025-06-26'
), levels AS (
    SELECT 'endpoint' AS level, endpoint_name, sum(dollars) AS total FROM priced GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sku' AS level, sku_name, sum(dollars) AS total FROM priced GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'product' AS level, billing_origin_product, sum(dollars) AS total
    FROM priced GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'date' AS level, usage_date, sum(dollars) AS total FROM priced GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'endpoint_sku' AS level, endpoint_name, sku_name, sum(dollars) AS total
    FROM priced GROUP BY ALL
)
SELECT level, endpoint_name, sku_name, billing_origin_product, usage_date, total::DOUBLE AS cost,
       100 * total::DOUBLE / (SELECT nullif(sum(dollars), 0) FROM priced) AS share_pct,
       rank() OVER (PARTITION BY level ORDER BY total DESC) AS cost_rank
FROM levels
