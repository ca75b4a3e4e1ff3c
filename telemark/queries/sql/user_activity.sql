SELECT user_identity.email AS user_email, action_name, count(*) AS action_count,
       count(*) FILTER (response.status_code >= 400) AS failure_count,
       count(DISTINCT source_ip_address) AS ip_count,
       min(event_time)::TIMESTAMP AS first_time, max(event_time)::TIMESTAMP AS last_time
FROM audit_events
WHERE event_time BETWEEN '2025-06-26 16:00:00' AND '2025-06-26 22:00:00'
GROUP BY ALL
