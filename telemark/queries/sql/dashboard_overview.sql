WITH cost AS (
    SELECT finding_id, run_timestamp::TIMESTAMP AS run_timestamp, analysis_type, agent_name,
           summary, total_cost, cost_change_pct, recommendations
    FROM past_findings
    WHERE monitor = 'cost' AND analysis_type = 'weekly_summary'
    ORDER BY run_timestamp DESC, finding_id
    LIMIT 1
), performance AS (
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
), quality AS (
    SELECT endpoint_name, workspace_id,
           round(1e4 * count(*) FILTER (coalesce(status_code, 0) < 400) / count(*)) / 1e4
               AS overall_score
    FROM requests
    WHERE event_time BETWEEN '2025-06-19 22:00:00' AND '2025-06-26 22:00:00'
    GROUP BY ALL
    HAVING count(*) >= 5
), security AS (
    SELECT severity, count(*) AS finding_count
    FROM past_findings
    WHERE monitor = 'security'
      AND run_timestamp BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
    GROUP BY ALL
), anomalies AS (
    SELECT anomaly_type, severity, count(*) AS finding_count
    FROM past_findings
    WHERE monitor = 'anomalies'
      AND run_timestamp BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
    GROUP BY ALL
), panels AS (
    SELECT 'cost' AS panel, * FROM cost
    UNION ALL BY NAME SELECT 'performance' AS panel, * FROM performance
    UNION ALL BY NAME SELECT 'quality' AS panel, * FROM quality
    UNION ALL BY NAME SELECT 'security' AS panel, * FROM security
    UNION ALL BY NAME SELECT 'anomalies' AS panel, * FROM anomalies
)
SELECT panel, endpoint_name, workspace_id, anomaly_type, severity, total_cost, cost_change_pct,
       avg_latency_ms, error_rate, sla_status, overall_score, finding_count
FROM panels
