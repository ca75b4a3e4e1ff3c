SELECT user_identity.email AS user_email, service_name, action_name,
       count(*) AS event_count,
       min(event_time)::TIMESTAMP AS first_time, max(event_time)::TIMESTAMP AS last_time
FROM audit_events
WHERE event_time BETWEEN '2025-06-26 21:30:00' AND '2025-06-26 22:00:00'
GROUP BY ALL
HAVING count(*) >= 50
