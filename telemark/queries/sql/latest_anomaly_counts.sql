WITH latest AS (
    FROM past_findings QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY monitor)
)
SELECT run_timestamp::TIMESTAMP AS run_timestamp, anomaly_type, severity, count(*) AS finding_count
FROM latest
WHERE monitor = 'anomalies'
GROUP BY ALL
