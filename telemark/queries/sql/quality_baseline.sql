SELECT endpoint_name,
       round(1e6 * count(*) FILTER (status_code >= 400) / count(*)) / 1e4
           AS baseline_error_rate,
       avg(latency_ms) AS baseline_latency, avg(output_tokens) AS baseline_output_tokens
FROM requests
WHERE event_time >= '2025-06-12 22:00:00' AND event_time < '2025-06-19 22:00:00'
GROUP BY ALL
