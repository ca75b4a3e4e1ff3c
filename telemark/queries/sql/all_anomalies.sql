WITH cost AS (
    WITH days AS (
        SELECT sku_name, usage_date, sum(usage_quantity) AS used
        FROM billing
        WHERE sku_name IS NOT NULL AND usage_date IS NOT NULL AND usage_quantity IS NOT NULL
        GROUP BY ALL
    ), compared AS (
        SELECT d.sku_name, d.usage_date, d.used::DOUBLE AS metric_value, count(*) AS baseline_days,
               avg(b.used) AS baseline_value, stddev_samp(b.used) AS baseline_stddev
        FROM days d
        JOIN days b ON b.sku_name = d.sku_name AND d.usage_date - b.usage_date BETWEEN 1 AND 14
        GROUP BY 1, 2, 3
        HAVING min(b.used) < max(b.used)
    )
    SELECT 'cost_spike' AS anomaly_type, sku_name AS resource_name,
           metric_value, baseline_value, baseline_stddev,
           (metric_value - baseline_value) / baseline_stddev AS z_score,
           100 * (metric_value - baseline_value) / nullif(baseline_value, 0) AS deviation_pct,
           if(round(abs(z_score), 9) > 3, 'HIGH', 'MEDIUM') AS severity
    FROM compared
    WHERE usage_date = '2025-06-26' AND round(abs(z_score), 9) > 2
), latency AS (
    WITH hours AS (
        SELECT endpoint_name, date_trunc('hour', event_time)::TIMESTAMP AS hour_start,
               avg(latency_ms) AS metric_value
        FROM requests
        WHERE event_time BETWEEN '2025-06-24 22:00:00' AND '2025-06-26 22:00:00'
        GROUP BY ALL HAVING count(*) >= 5
    ), usual AS (
        SELECT endpoint_name, avg(metric_value) AS baseline_value,
               stddev_samp(metric_value) AS baseline_stddev
        FROM hours WHERE hour_start < '2025-06-26 20:00:00'
        GROUP BY ALL HAVING min(metric_value) < max(metric_value)
    )
    SELECT 'latency_spike' AS anomaly_type, endpoint_name AS resource_name, hour_start,
           metric_value, baseline_value, baseline_stddev,
           (metric_value - baseline_value) / baseline_stddev AS z_score,
           100 * (metric_value - baseline_value) / nullif(baseline_value, 0) AS deviation_pct,
           if(round(abs(z_score), 9) > 3, 'HIGH', 'MEDIUM') AS severity
    FROM hours JOIN usual USING (endpoint_name)
    WHERE hour_start >= '2025-06-26 20:00:00' AND round(abs(z_score), 9) > 2
), errors AS (
    SELECT 'error_rate_spike' AS anomaly_type, endpoint_name AS resource_name,
           count(*) AS row_count,
           round(1e4 * count(*) FILTER (status_code >= 400) / count(*)) / 100 AS metric_value,
           5::DOUBLE AS baseline_value,
           100 * (metric_value - baseline_value) / baseline_value AS deviation_pct,
           if(metric_value > 2 * baseline_value, 'HIGH', 'MEDIUM') AS severity
    FROM requests
    WHERE event_time BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
    GROUP BY endpoint_name
    HAVING 100 * count(*) FILTER (status_code >= 400) > 5 * count(*)
), volume AS (
    SELECT 'audit_volume' AS anomaly_type, user_identity.email AS resource_name, action_name,
           count(*) AS row_count, count(*)::DOUBLE AS metric_value, 100::DOUBLE AS baseline_value,
           100 * (metric_value - baseline_value) / baseline_value AS deviation_pct,
           if(metric_value > 2 * baseline_value, 'HIGH', 'MEDIUM') AS severity
    FROM audit_events
    WHERE event_time BETWEEN '2025-06-26 21:30:00' AND '2025-06-26 22:00:00'
    GROUP BY 2, 3
    HAVING count(*) >= 100
), feed AS (
    FROM cost UNION ALL BY NAME FROM latency
    UNION ALL BY NAME FROM errors UNION ALL BY NAME FROM volume
)
SELECT anomaly_type, resource_name, hour_start, action_name, metric_value, baseline_value, z_score,
       deviation_pct, severity
FROM feed
