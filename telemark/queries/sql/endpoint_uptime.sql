WITH minutes AS (
    SELECT endpoint_name, count(*) = count(*) FILTER (status_code >= 500) AS down
    FROM requests
    WHERE event_time BETWEEN '2025-05-27 22:00:00' AND '2025-06-26 22:00:00'
    GROUP BY endpoint_name, date_trunc('minute', event_time)
)
SELECT endpoint_name, count(*) AS active_minutes, count(*) FILTER (down) AS down_minutes,
       100 * (active_minutes - down_minutes) / active_minutes AS uptime_pct,
       down_minutes * 1000 <= active_minutes AS meets_target
FROM minutes
GROUP BY 1
