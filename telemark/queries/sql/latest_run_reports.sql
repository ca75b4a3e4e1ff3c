WITH latest AS (
    FROM past_findings QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY monitor)
)
SELECT monitor, run_timestamp::TIMESTAMP AS run_timestamp, finding_id, NULL AS kind,
       endpoint_name AS subject, sla_status AS grade, avg_latency_ms AS value,
       1::BIGINT AS finding_count
FROM latest WHERE monitor = 'performance' AND sla_status <> 'HEALTHY'
UNION ALL
SELECT monitor, run_timestamp::TIMESTAMP, finding_id, NULL, endpoint_name, NULL, overall_score, 1
FROM latest WHERE monitor = 'quality' AND drift_detected
UNION ALL
SELECT monitor, run_timestamp::TIMESTAMP, finding_id, alert_type, user_name, severity, NULL, 1
FROM latest WHERE monitor = 'security' AND severity IN ('CRITICAL', 'HIGH')
UNION ALL
SELECT monitor, run_timestamp::TIMESTAMP, NULL, anomaly_type, NULL, severity, NULL, count(*)
FROM latest WHERE monitor = 'anomalies' GROUP BY ALL
