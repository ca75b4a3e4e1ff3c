SELECT event_time::DATE AS day, endpoint_name, count(*) AS request_count,
       round(1e6 * count(*) FILTER (status_code >= 400) / count(*)) / 1e4 AS error_rate_pct,
       avg(latency_ms) AS avg_latency, quantile_cont(latency_ms, 0.95) AS p95_latency
FROM requests
WHERE event_time BETWEEN '2025-06-12 22:00:00' AND '2025-06-26 22:00:00'
GROUP BY ALL
