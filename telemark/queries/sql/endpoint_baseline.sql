SELECT endpoint_name, avg(latency_ms) AS baseline_latency,
       round(1e4 * count(*) FILTER (status_code >= 400) / count(*)) / 100
           AS baseline_error_rate,
       count(*) / 24 AS baseline_throughput_per_hour
FROM requests
WHERE event_time >= '2025-06-25 22:00:00' AND event_time < '2025-06-26 21:00:00'
GROUP BY ALL
