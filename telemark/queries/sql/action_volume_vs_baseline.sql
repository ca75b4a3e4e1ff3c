SELECT service_name, action_name,
       count(*) FILTER (event_time >= '2025-06-25 22:00:00') AS current_count,
       (count(*) - current_count) / 7 AS baseline_per_day,
       current_count / nullif(baseline_per_day, 0) AS ratio,
       7 * current_count > 2 * (count(*) - current_count) AS alert
FROM audit_events
WHERE event_time BETWEEN '2025-06-18 22:00:00' AND '2025-06-26 22:00:00'
GROUP BY 1, 2
