WITH hours AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time::TIMESTAMP)
              - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM requests WHERE event_time IS NOT NULL
), half_hours AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time::TIMESTAMP)
              - to_minutes(unnest(range(0, 30, 10))) AS window_start
    FROM audit_events WHERE event_time IS NOT NULL
)
SELECT 'error_rate_spike' AS anomaly_type, window_start, endpoint_name AS resource_name,
       NULL::VARCHAR AS action_name,
       round(1e4 * count(*) FILTER (status_code >= 400) / count(*)) / 100 AS current_value,
       count(*) AS row_count
FROM hours
GROUP BY ALL HAVING 100 * count(*) FILTER (status_code >= 400) > 5 * count(*)
UNION ALL
SELECT 'audit_volume', window_start, user_identity.email, action_name, count(*), count(*)
FROM half_hours
GROUP BY ALL HAVING count(*) >= 100
