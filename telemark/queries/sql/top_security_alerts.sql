SELECT finding_id, run_timestamp::TIMESTAMP AS run_timestamp, severity, alert_type, user_name,
       description, action_recommended
FROM past_findings
WHERE monitor = 'security'
  AND run_timestamp BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
ORDER BY list_position(['CRITICAL', 'HIGH'], severity), run_timestamp DESC, finding_id
LIMIT 5
