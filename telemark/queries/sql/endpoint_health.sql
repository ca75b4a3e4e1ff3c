WITH timed AS (
    SELECT endpoint_name, latency_ms, if(status_code >= 400, 1, 0) AS error,
           event_time >= '2025-06-26 21:00:00' AS live, event_time >= '2025-06-19 22:00:00' AS week
    FROM requests
    WHERE event_time BETWEEN '2025-06-12 22:00:00' AND '2025-06-26 22:00:00'
), traffic AS (
    SELECT endpoint_name, avg(latency_ms) FILTER (live) AS avg_latency_ms,
           avg(error) FILTER (live) AS error_rate, 1 - avg(error) FILTER (week) AS quality_score,
           round(avg(latency_ms) FILTER (week) - 1.5 * avg(latency_ms) FILTER (NOT week), 9) > 0
           OR round(avg(error) FILTER (week) - 1.5 * avg(error) FILTER (NOT week), 12) > 0 AS drift
    FROM timed
    GROUP BY 1
    HAVING bool_or(week)
), bills AS (
    SELECT usage_metadata.endpoint_name AS endpoint_name, sum(usage_quantity)::DOUBLE AS used
    FROM billing WHERE usage_date BETWEEN '2025-06-19' AND '2025-06-26' GROUP BY 1
)
SELECT endpoint_name, avg_latency_ms, error_rate, quality_score,
       coalesce(drift, false) AS drift_detected, coalesce(0.07 * used / 8, 0) AS daily_cost,
       CASE WHEN avg_latency_ms > 2000 OR error_rate > 0.05 THEN 'CRITICAL'
            WHEN avg_latency_ms > 1000 OR error_rate > 0.02 OR drift THEN 'WARNING'
            WHEN error_rate IS NULL THEN 'UNKNOWN' ELSE 'HEALTHY' END AS status
FROM traffic FULL JOIN bills USING (endpoint_name)
WHERE endpoint_name IS NOT NULL
