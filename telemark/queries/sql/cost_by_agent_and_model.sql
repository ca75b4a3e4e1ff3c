WITH priced AS (
    SELECT usage_metadata.endpoint_name AS endpoint_name, sku_name, billing_origin_product,
           usage_date,
           coalesce(usage_quantity, 0)::DECIMAL(20, 6) * coalesce(unit_price, 0.07) AS dollars
    FROM billing
    LEFT JOIN prices ON item_kind = 'sku' AND item_name = sku_name
), bills AS (
    SELECT endpoint_name, usage_date, sum(dollars)::DOUBLE AS bill
    FROM priced WHERE endpoint_name IS NOT NULL AND usage_date IS NOT NULL GROUP BY ALL
), served AS (
    SELECT endpoint_name, event_time::DATE AS usage_date, destination_name AS model_name,
           sum(total_tokens) AS used
    FROM requests WHERE destination_name IS NOT NULL AND total_tokens > 0 GROUP BY ALL
), shares AS (
    SELECT *, used / sum(used) OVER (PARTITION BY endpoint_name, usage_date) AS part FROM served
)
SELECT endpoint_name, model_name, sum(bill * coalesce(part, 1)) AS cost,
       coalesce(sum(used), 0)::BIGINT AS tokens, count(DISTINCT usage_date) AS billed_days
FROM bills LEFT JOIN shares USING (endpoint_name, usage_date)
GROUP BY ALL
