SELECT 'error_rate_spike' AS anomaly_type, endpoint_name AS resource_name,
       count(*) AS row_count,
       round(1e4 * count(*) FILTER (status_code >= 400) / count(*)) / 100 AS metric_value,
       5::DOUBLE AS baseline_value,
       100 * (metric_value - baseline_value) / baseline_value AS deviation_pct,
       if(metric_value > 2 * baseline_value, 'HIGH', 'MEDIUM') AS severity
FROM requests
WHERE event_time BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
GROUP BY endpoint_name
HAVING 100 * count(*) FILTER (status_code >= 400) > 5 * count(*)
