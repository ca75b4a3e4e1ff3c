WITH logins AS (
    SELECT DISTINCT event_id, event_time::TIMESTAMP AS event_time, source_ip_address,
           user_identity.email AS user_email, coalesce(response.status_code >= 400, false) AS failed
    FROM audit_events
    WHERE action_name IN ('login', 'tokenLogin', 'aadTokenLogin')
)
SELECT s.event_id, s.event_time, s.user_email, s.source_ip_address, count(*) AS failures_before,
       count(*) FILTER (f.source_ip_address = s.source_ip_address) AS same_ip_failures,
       min(f.event_time) AS first_failure
FROM logins s
JOIN logins f ON f.user_email = s.user_email
 AND f.event_time >= s.event_time - INTERVAL 30 MINUTE AND f.event_time < s.event_time
WHERE f.failed AND NOT s.failed
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 10
