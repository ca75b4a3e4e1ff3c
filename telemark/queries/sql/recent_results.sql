SELECT finding_id, run_timestamp::TIMESTAMP AS run_timestamp, severity, alert_type, user_name,
       description, action_recommended
FROM past_findings
WHERE monitor = 'security'
ORDER BY run_timestamp DESC, finding_id
LIMIT 50
