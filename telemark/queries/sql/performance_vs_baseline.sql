WITH periods AS (
    SELECT endpoint_name, event_time >= '2025-06-26 21:00:00' AS recent, count(*) AS n,
           avg(latency_ms) AS latency,
           round(1e4 * count(*) FILTER (status_code >= 400) / count(*)) / 100 AS errors
    FROM requests
    WHERE event_time BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
    GROUP BY ALL
)
SELECT coalesce(c.endpoint_name, b.endpoint_name) AS endpoint_name,
       coalesce(c.n, 0) AS current_requests, c.latency AS current_latency,
       c.errors AS current_error_rate, b.latency AS baseline_latency,
       b.errors AS baseline_error_rate, coalesce(b.n, 0) / 24 AS baseline_throughput_per_hour,
       100 * (c.latency - b.latency) / nullif(b.latency, 0) AS latency_change_pct,
       100 * (23 * coalesce(c.n, 0) - b.n) / b.n AS throughput_change_pct
FROM (FROM periods WHERE recent) c
FULL JOIN (FROM periods WHERE NOT recent) b ON c.endpoint_name IS NOT DISTINCT FROM b.endpoint_name
