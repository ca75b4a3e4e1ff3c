SELECT date_trunc('hour', event_time)::TIMESTAMP AS hour_start, endpoint_name, workspace_id,
       avg(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM requests
WHERE event_time BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
GROUP BY ALL
