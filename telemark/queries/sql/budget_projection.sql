WITH priced AS (
    SELECT usage_metadata.endpoint_name AS endpoint_name, sku_name, billing_origin_product,
           usage_date,
           coalesce(usage_quantity, 0)::DECIMAL(20, 6) * coalesce(unit_price, 0.07) AS dollars
    FROM billing
    LEFT JOIN prices ON item_kind = 'sku' AND item_name = sku_name
    WHERE usage_date BETWEEN '2025-06-01' AND '2025-06-26'
), scopes AS (
    SELECT 'endpoint' AS scope, endpoint_name, sum(dollars)::DOUBLE AS spent FROM priced GROUP BY 2
    UNION ALL
    SELECT 'platform', NULL, coalesce(sum(dollars), 0)::DOUBLE FROM priced
)
SELECT scope, endpoint_name, spent AS month_to_date_cost, spent / 26 AS avg_daily_cost,
       spent / 26 * 30 AS projected_cost, 100 * spent / 40000 AS budget_used_pct,
       CASE WHEN scope = 'platform' THEN spent / 26 * 30 - 40000 END AS budget_variance
FROM scopes
