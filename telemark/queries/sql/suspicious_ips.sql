WITH events AS (
    SELECT source_ip_address, coalesce(response.status_code >= 400, false) AS failed,
           coalesce(action_name IN ('login', 'tokenLogin', 'aadTokenLogin'), false) AS login
    FROM audit_events
    WHERE event_time BETWEEN '2025-06-24 22:00:00' AND '2025-06-26 22:00:00'
      AND source_ip_address IS NOT NULL
)
SELECT source_ip_address, count(*) FILTER (login AND failed) AS failed_logins,
       count(*) FILTER (login AND NOT failed) AS successful_logins,
       count(*) FILTER (NOT login) AS other_actions,
       CASE WHEN failed_logins >= 10 THEN 'HIGH' WHEN failed_logins >= 6 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk
FROM events
GROUP BY 1
