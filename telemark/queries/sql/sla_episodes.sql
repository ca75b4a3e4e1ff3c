WITH limits AS (
    SELECT endpoint_name, date_trunc('hour', event_time)::TIMESTAMP AS start, count(*) AS n,
        unnest([
            {metric: 'avg_latency_ms', measured: avg(latency_ms), threshold: 1000},
            {metric: 'p95_latency_ms', measured: quantile_cont(latency_ms, 0.95), threshold: 2000},
            {metric: 'error_rate_pct',
             measured: round(1e4 * count(*) FILTER (status_code >= 400) / count(*)) / 100,
             threshold: 5}
        ], recursive := true)
    FROM requests
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2
), breaches AS (
    SELECT *, epoch(start) // 3600
              - row_number() OVER (PARTITION BY endpoint_name, metric ORDER BY start) AS island
    FROM limits
    WHERE round(measured, 9) >= threshold
)
SELECT endpoint_name, metric, min(start) AS episode_start,
       max(start) + INTERVAL 1 HOUR AS episode_end, count(*) AS duration_hours,
       max(measured) AS worst_value, sum(n)::BIGINT AS request_count
FROM breaches
GROUP BY endpoint_name, metric, island
