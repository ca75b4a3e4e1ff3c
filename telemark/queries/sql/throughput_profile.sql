WITH minutes AS (
    SELECT endpoint_name, date_trunc('minute', event_time)::TIMESTAMP AS start, count(*) AS n
    FROM requests
    WHERE event_time BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
    GROUP BY ALL
)
SELECT endpoint_name, sum(n)::BIGINT AS total_requests, sum(n) / 1440 AS avg_per_minute,
       count(*) AS active_minutes,
       first(start ORDER BY n DESC, start) AS peak_minute, max(n) AS peak_requests,
       first(start ORDER BY n, start) AS low_minute, min(n) AS low_requests
FROM minutes
GROUP BY ALL
