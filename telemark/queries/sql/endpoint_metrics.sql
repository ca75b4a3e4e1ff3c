SELECT endpoint_name, destination_name AS model_name,
       count(*) AS request_count, count(*) FILTER (status_code >= 400) AS error_count,
       round(1e4 * count(*) FILTER (status_code >= 400) / count(*)) / 1e4 AS error_rate,
       avg(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.5) AS p50_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       quantile_cont(latency_ms, 0.99) AS p99_latency_ms,
       sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens,
       sum(total_tokens)::BIGINT AS total_tokens
FROM requests
WHERE event_time BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
GROUP BY 1, 2
