WITH latest AS (
    FROM past_findings QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY monitor)
)
SELECT finding_id, run_timestamp::TIMESTAMP AS run_timestamp, endpoint_name, overall_score,
       drift_detected, summary, recommendations
FROM latest
WHERE monitor = 'quality' AND drift_detected
