WITH priced AS (
    SELECT usage_metadata.endpoint_name AS endpoint_name, sku_name, billing_origin_product,
           usage_date,
           coalesce(usage_quantity, 0)::DECIMAL(20, 6) * coalesce(unit_price, 0.07) AS dollars
    FROM billing
    LEFT JOIN prices ON item_kind = 'sku' AND item_name = sku_name
    WHERE usage_date BETWEEN '2025-06-12' AND '2025-06-25'
), scoped AS (
    SELECT 'endpoint' AS scope, endpoint_name, day(usage_date) AS x, dollars FROM priced
    UNION ALL
    SELECT 'platform', NULL, day(usage_date), dollars FROM priced
    UNION ALL
    SELECT 'platform', NULL, 12, 0
), padded AS (
    FROM scoped
    UNION ALL
    SELECT DISTINCT scope, endpoint_name, unnest(range(12, 26)), 0 FROM scoped
), lines AS (
    SELECT scope, endpoint_name, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM (SELECT scope, endpoint_name, x, sum(dollars) AS y FROM padded GROUP BY ALL)
    GROUP BY ALL
)
SELECT scope, endpoint_name, DATE '2025-05-31' + x::INT AS forecast_date,
       intercept + slope * x AS forecast_cost, slope AS daily_slope
FROM (SELECT *, unnest(range(27, 34)) AS x FROM lines)
