WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time::TIMESTAMP)
              - to_minutes(unnest(range(0, 60, 15))) AS window_start
    FROM requests
    WHERE event_time IS NOT NULL
)
SELECT window_start, endpoint_name, destination_name AS model_name, count(*) AS request_count,
       round(1e4 * count(*) FILTER (status_code >= 400) / count(*)) / 1e4 AS error_rate,
       avg(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       sum(total_tokens)::BIGINT AS total_tokens,
       CASE WHEN error_rate > 0.05 THEN 'CRITICAL' WHEN avg_latency_ms > 1000 THEN 'WARNING'
            ELSE 'HEALTHY' END AS sla_status
FROM windowed
GROUP BY 1, 2, 3
