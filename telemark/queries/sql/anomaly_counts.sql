SELECT anomaly_type, severity, count(*) AS finding_count
FROM past_findings
WHERE monitor = 'anomalies'
  AND run_timestamp BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
GROUP BY ALL
