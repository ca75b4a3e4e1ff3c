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
)
SELECT 'cost_spike' AS anomaly_type, sku_name AS resource_name,
       metric_value, baseline_value, baseline_stddev,
       (metric_value - baseline_value) / baseline_stddev AS z_score,
       100 * (metric_value - baseline_value) / nullif(baseline_value, 0) AS deviation_pct,
       if(round(abs(z_score), 9) > 3, 'HIGH', 'MEDIUM') AS severity
FROM compared
WHERE usage_date = '2025-06-26' AND round(abs(z_score), 9) > 2
