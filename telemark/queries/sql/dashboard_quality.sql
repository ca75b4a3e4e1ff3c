WITH latest AS (
    FROM past_findings QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY monitor)
), days AS (
    SELECT event_time::DATE AS day, endpoint_name, workspace_id,
           round(1e4 * count(*) FILTER (coalesce(status_code, 0) < 400) / count(*)) / 1e4
               AS overall_score
    FROM requests
    WHERE event_time BETWEEN '2025-05-27 22:00:00' AND '2025-06-26 22:00:00'
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT 'trend' AS panel, NULL AS finding_id, *, NULL AS drift_detected FROM days
UNION ALL
SELECT 'latest', finding_id, NULL, endpoint_name, NULL, overall_score, drift_detected
FROM latest WHERE monitor = 'quality'
