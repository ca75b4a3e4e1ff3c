WITH days AS (
    SELECT sku_name, usage_date, sum(usage_quantity) AS used
    FROM billing
    WHERE sku_name IS NOT NULL AND usage_date IS NOT NULL AND usage_quantity IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.sku_name, d.usage_date, d.used::DOUBLE AS metric_value, count(*) AS baseline_days,
           avg(b.used) AS baseline_value, stddev_samp(b.used) AS baseline_stddev
    FROM days d
    JOIN days b ON b.sku_name = d.sku_name AND d.usage_date - b.usage_date BETWEEN 1 AND 14
    GROUP BY 1, 2, 3
    HAVING min(b.used) < max(b.used)
), consumers AS (
    SELECT s.sku_name, s.usage_date, baseline_days, workspace_id,
           usage_metadata.endpoint_name AS endpoint_name,
           sum(usage_quantity) FILTER (b.usage_date = s.usage_date) AS used,
           coalesce(sum(usage_quantity) FILTER (b.usage_date < s.usage_date), 0) AS earlier
    FROM compared s
    JOIN billing b ON b.sku_name = s.sku_name AND s.usage_date - b.usage_date BETWEEN 0 AND 14
    WHERE round((metric_value - baseline_value) / baseline_stddev, 9) > 2
    GROUP BY 1, 2, 3, 4, 5
)
SELECT sku_name, usage_date,
       row_number() OVER (
           PARTITION BY sku_name, usage_date
           ORDER BY used * baseline_days - earlier DESC, workspace_id, endpoint_name
       )::INT AS position,
       workspace_id, endpoint_name, used::DOUBLE AS driver_dbus,
       (used * baseline_days - earlier)::DOUBLE / baseline_days AS excess_dbus
FROM consumers
WHERE used * baseline_days > earlier
QUALIFY position <= 3
