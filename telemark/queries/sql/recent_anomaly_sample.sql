SELECT finding_id, run_timestamp::TIMESTAMP AS run_timestamp, anomaly_type, resource_name, severity,
       description, metric_value, baseline_value, deviation_pct
FROM past_findings
WHERE monitor = 'anomalies'
  AND run_timestamp BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
ORDER BY run_timestamp DESC, finding_id
LIMIT 5
