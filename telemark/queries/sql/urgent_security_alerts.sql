WITH latest AS (
    FROM past_findings QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY monitor)
)
SELECT finding_id, run_timestamp::TIMESTAMP AS run_timestamp, severity, alert_type, user_name,
       description, action_recommended
FROM latest
WHERE monitor = 'security' AND severity IN ('CRITICAL', 'HIGH')
