WITH marked AS (
    SELECT *, run_timestamp - INTERVAL 30 MINUTE > lag(run_timestamp)
              OVER (PARTITION BY alert_type, user_name ORDER BY run_timestamp) AS opens
    FROM past_findings
    WHERE monitor = 'security'
), labelled AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY alert_type, user_name ORDER BY run_timestamp) AS n
    FROM marked
)
SELECT alert_type, user_name,
       min(run_timestamp)::TIMESTAMP AS first_seen, max(run_timestamp)::TIMESTAMP AS last_seen,
       count(*) AS report_count,
       arg_min(severity, list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity))
           AS worst_severity
FROM labelled
GROUP BY alert_type, user_name, n
