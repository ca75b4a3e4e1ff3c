WITH priced AS (
    SELECT usage_metadata.endpoint_name AS endpoint_name, sku_name, billing_origin_product,
           usage_date,
           coalesce(usage_quantity, 0)::DECIMAL(20, 6) * coalesce(unit_price, 0.07) AS dollars
    FROM billing
    LEFT JOIN prices ON item_kind = 'sku' AND item_name = sku_name
    WHERE usage_date BETWEEN '2025-06-19' AND '2025-06-26'
), days AS (
    SELECT endpoint_name, usage_date, sum(dollars) AS total
    FROM priced WHERE endpoint_name IS NOT NULL GROUP BY ALL
)
SELECT endpoint_name, count(*) AS active_days, avg(total) AS avg_daily_cost,
       first(usage_date ORDER BY total DESC, usage_date) AS peak_date,
       max(total)::DOUBLE AS peak_cost,
       first(usage_date ORDER BY total, usage_date) AS low_date, min(total)::DOUBLE AS low_cost,
       CASE WHEN count(*) = 1 THEN 'flat'
            ELSE CASE sign(round(regr_slope(total, day(usage_date)), 6))
                      WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END
       END AS trend
FROM days
GROUP BY endpoint_name
