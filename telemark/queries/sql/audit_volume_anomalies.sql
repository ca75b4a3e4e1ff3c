SELECT 'audit_volume' AS anomaly_type, user_identity.email AS resource_name, action_name,
       count(*) AS row_count, count(*)::DOUBLE AS metric_value, 100::DOUBLE AS baseline_value,
       100 * (metric_value - baseline_value) / baseline_value AS deviation_pct,
       if(metric_value > 2 * baseline_value, 'HIGH', 'MEDIUM') AS severity
FROM audit_events
WHERE event_time BETWEEN '2025-06-26 21:30:00' AND '2025-06-26 22:00:00'
GROUP BY 2, 3
HAVING count(*) >= 100
