WITH hours AS (
    SELECT endpoint_name, date_trunc('hour', event_time)::TIMESTAMP AS hour_start,
           avg(latency_ms) AS metric_value
    FROM requests
    WHERE event_time BETWEEN '2025-06-24 22:00:00' AND '2025-06-26 22:00:00'
    GROUP BY ALL HAVING count(*) >= 5
), usual AS (
    SELECT endpoint_name, avg(metric_value) AS baseline_value,
           stddev_samp(metric_value) AS baseline_stddev
    FROM hours WHERE hour_start < '2025-06-26 20:00:00'
    GROUP BY ALL HAVING min(metric_value) < max(metric_value)
)
SELECT 'latency_spike' AS anomaly_type, endpoint_name AS resource_name, hour_start,
       metric_value, baseline_value, baseline_stddev,
       (metric_value - baseline_value) / baseline_stddev AS z_score,
       100 * (metric_value - baseline_value) / nullif(baseline_value, 0) AS deviation_pct,
       if(round(abs(z_score), 9) > 3, 'HIGH', 'MEDIUM') AS severity
FROM hours JOIN usual USING (endpoint_name)
WHERE hour_start >= '2025-06-26 20:00:00' AND round(abs(z_score), 9) > 2
