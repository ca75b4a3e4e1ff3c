WITH priced AS (
    SELECT usage_metadata.endpoint_name AS endpoint_name, sku_name, billing_origin_product,
           usage_date,
           coalesce(usage_quantity, 0)::DECIMAL(20, 6) * coalesce(unit_price, 0.07) AS dollars
    FROM billing
    LEFT JOIN prices ON item_kind = 'sku' AND item_name = sku_name
    WHERE usage_date BETWEEN '2025-06-19' AND '2025-06-26'
), bills AS (
    SELECT endpoint_name, sum(dollars)::DOUBLE AS cost FROM priced GROUP BY ALL
), traffic AS (
    SELECT endpoint_name, count(*) AS n
    FROM requests WHERE event_time::DATE BETWEEN '2025-06-19' AND '2025-06-26' GROUP BY ALL
)
SELECT endpoint_name, cost, coalesce(n, 0) AS request_count, cost / n AS cost_per_request
FROM bills FULL JOIN traffic USING (endpoint_name)
WHERE endpoint_name IS NOT NULL
