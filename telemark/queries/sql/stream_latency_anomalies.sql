WITH hours AS (
    SELECT endpoint_name, date_trunc('hour', event_time)::TIMESTAMP AS hour_start,
           avg(latency_ms) AS latency
    FROM requests
    GROUP BY ALL HAVING count(*) >= 5
), compared AS (
    SELECT h.endpoint_name, h.hour_start, h.latency AS metric_value,
           avg(b.latency) AS baseline_value, stddev_samp(b.latency) AS baseline_stddev
    FROM hours h
    JOIN hours b ON b.endpoint_name = h.endpoint_name
     AND date_diff('hour', b.hour_start, h.hour_start) BETWEEN 2 AND 47
    GROUP BY 1, 2, 3
    HAVING min(b.latency) < max(b.latency)
)
SELECT endpoint_name, hour_start, metric_value AS current_value, baseline_value,
       (metric_value - baseline_value) / baseline_stddev AS z_score,
       100 * (metric_value - baseline_value) / nullif(baseline_value, 0) AS deviation_pct,
       if(round(abs(z_score), 9) > 3, 'HIGH', 'MEDIUM') AS severity
FROM compared
WHERE round(abs(z_score), 9) > 2
