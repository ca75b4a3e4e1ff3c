WITH marked AS (
    SELECT *, run_timestamp - INTERVAL 15 MINUTE
              > lag(run_timestamp) OVER (PARTITION BY resource_name ORDER BY run_timestamp) AS opens
    FROM past_findings
    WHERE monitor = 'anomalies' AND resource_name IS NOT NULL AND anomaly_type IS NOT NULL
), labelled AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY resource_name ORDER BY run_timestamp) AS n
    FROM marked
)
SELECT resource_name,
       min(run_timestamp)::TIMESTAMP AS first_seen, max(run_timestamp)::TIMESTAMP AS last_seen,
       count(*) AS finding_count, count(DISTINCT anomaly_type) AS type_count,
       first(anomaly_type ORDER BY run_timestamp, anomaly_type) AS first_type,
       arg_min(severity, list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity))
           AS worst_severity
FROM labelled
GROUP BY resource_name, n
