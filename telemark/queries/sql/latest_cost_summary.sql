SELECT finding_id, run_timestamp::TIMESTAMP AS run_timestamp, analysis_type, agent_name,
       summary, total_cost, cost_change_pct, recommendations
FROM past_findings
WHERE monitor = 'cost' AND analysis_type = 'weekly_summary'
ORDER BY run_timestamp DESC, finding_id
LIMIT 1
