WITH signals AS (
    SELECT endpoint_name, destination_name AS model_name, count(*) AS total_requests,
           round(1e6 * count(*) FILTER (status_code >= 400) / count(*)) / 1e4 AS error_rate_pct,
           round(1e6 * count(*) FILTER (status_code >= 500) / count(*)) / 1e4 AS server_error_pct,
           avg(latency_ms) AS avg_latency, stddev_samp(latency_ms) AS latency_stddev,
           avg(output_tokens) AS avg_output_tokens,
           stddev_samp(output_tokens) AS output_token_stddev,
           avg(input_tokens / output_tokens) FILTER (output_tokens > 0) AS input_output_ratio
    FROM requests
    WHERE event_time BETWEEN '2025-06-19 22:00:00' AND '2025-06-26 22:00:00'
    GROUP BY 1, 2
    HAVING count(*) >= 10
), baseline AS (
    SELECT endpoint_name,
           round(1e6 * count(*) FILTER (status_code >= 400) / count(*)) / 1e4
               AS baseline_error_rate,
           avg(latency_ms) AS baseline_latency, avg(output_tokens) AS baseline_output_tokens
    FROM requests
    WHERE event_time >= '2025-06-12 22:00:00' AND event_time < '2025-06-19 22:00:00'
    GROUP BY ALL
), metrics AS (
    SELECT s.endpoint_name, model_name, unnest(['error_rate_pct', 'avg_latency']) AS metric,
           unnest([error_rate_pct, avg_latency]) AS current_value,
           unnest([baseline_error_rate, baseline_latency]) AS baseline_value
    FROM signals s
    JOIN baseline b ON s.endpoint_name IS NOT DISTINCT FROM b.endpoint_name
)
SELECT *, 100 * (current_value - baseline_value) / nullif(baseline_value, 0) AS change_pct
FROM metrics
WHERE round(current_value - 1.5 * baseline_value, 9) > 0
