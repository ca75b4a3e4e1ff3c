WITH latest AS (
    FROM past_findings QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY monitor)
)
SELECT finding_id, run_timestamp::TIMESTAMP AS run_timestamp, endpoint_name, avg_latency_ms,
       p95_latency_ms, error_rate, sla_status, summary, recommendations
FROM latest
WHERE monitor = 'performance' AND sla_status <> 'HEALTHY'
