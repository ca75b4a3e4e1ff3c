SELECT anomaly_type, resource_name,
       min(run_timestamp)::TIMESTAMP AS first_seen, max(run_timestamp)::TIMESTAMP AS last_seen,
       count(DISTINCT run_timestamp) AS run_count,
       arg_min(severity, list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity))
           AS worst_severity,
       max(run_timestamp) < max(max(run_timestamp)) OVER () AS resolved
FROM past_findings
WHERE monitor = 'anomalies'
  AND run_timestamp BETWEEN '2025-06-19 22:00:00' AND '2025-06-26 22:00:00'
GROUP BY 1, 2
