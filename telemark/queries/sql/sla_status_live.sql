SELECT endpoint_name, workspace_id, latency AS avg_latency_ms,
       round(1e4 * errors / n) / 1e4 AS error_rate,
       CASE WHEN latency > 2000 OR 100 * errors > 5 * n THEN 'CRITICAL'
            WHEN latency > 1000 OR 100 * errors > 2 * n THEN 'WARNING'
            ELSE 'HEALTHY' END AS sla_status
FROM (
    SELECT endpoint_name, workspace_id, avg(latency_ms) AS latency, count(*) AS n,
           count(*) FILTER (status_code >= 400) AS errors
    FROM requests
    WHERE event_time BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
    GROUP BY ALL
)
