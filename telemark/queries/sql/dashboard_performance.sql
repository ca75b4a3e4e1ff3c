WITH latest AS (
    FROM past_findings QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY monitor)
), hours AS (
    SELECT date_trunc('hour', event_time)::TIMESTAMP AS hour_start, endpoint_name, workspace_id,
           avg(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
    FROM requests
    WHERE event_time BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
    GROUP BY ALL
), urls AS (
    SELECT workspace_id, max(workspace_url) AS workspace_url FROM workspaces GROUP BY ALL
)
SELECT 'latency_trend' AS panel, NULL AS finding_id, hour_start, endpoint_name, workspace_id,
       workspace_url, avg_latency_ms, p95_latency_ms, NULL AS sla_status
FROM hours LEFT JOIN urls USING (workspace_id)
UNION ALL
SELECT 'latest', finding_id, NULL, endpoint_name, NULL, NULL, avg_latency_ms, p95_latency_ms,
       sla_status
FROM latest WHERE monitor = 'performance'
