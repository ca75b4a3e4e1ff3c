WITH limits AS (
    SELECT endpoint_name, destination_name AS model_name,
        unnest([
            {metric: 'avg_latency_ms', measured: avg(latency_ms), threshold: 1000},
            {metric: 'p95_latency_ms', measured: quantile_cont(latency_ms, 0.95), threshold: 2000},
            {metric: 'error_rate_pct',
             measured: round(1e4 * count(*) FILTER (status_code >= 400) / count(*)) / 100,
             threshold: 5}
        ], recursive := true)
    FROM requests
    WHERE event_time BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
    GROUP BY 1, 2
)
SELECT endpoint_name, model_name, metric, measured AS current_value, threshold::DOUBLE AS threshold,
       if(metric = 'error_rate_pct', 'CRITICAL', 'HIGH') AS severity
FROM limits
WHERE round(measured, 9) >= threshold
