WITH windowed AS (
    SELECT *, user_identity.email AS user_email,
           time_bucket(INTERVAL 5 MINUTE, event_time::TIMESTAMP) - to_minutes(back) AS window_start
    FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM audit_events)
    WHERE event_time IS NOT NULL
)
SELECT 'failed_logins' AS alert_type, window_start, user_email, source_ip_address,
       NULL::VARCHAR AS service_name, NULL::VARCHAR AS action_name,
       count(*) AS event_count,
       min(event_time)::TIMESTAMP AS first_time, max(event_time)::TIMESTAMP AS last_time
FROM windowed
WHERE back < 30 AND windowed.action_name IN ('login', 'tokenLogin', 'aadTokenLogin')
  AND response.status_code >= 400
GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'token_burst', window_start, user_email, NULL, NULL, NULL,
       count(*) AS event_count,
       min(event_time)::TIMESTAMP AS first_time, max(event_time)::TIMESTAMP AS last_time
FROM windowed
WHERE service_name = 'tokens' AND action_name IN ('createToken', 'generateToken', 'create')
GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'high_volume', window_start, user_email, NULL, service_name, action_name,
       count(*) AS event_count,
       min(event_time)::TIMESTAMP AS first_time, max(event_time)::TIMESTAMP AS last_time
FROM windowed
WHERE back < 30
GROUP BY ALL HAVING count(*) >= 50
