SELECT table_name, 'input' AS role, row_count, row_count > 0 AS ok
FROM (
    SELECT 'billing' AS table_name, count(*) AS row_count FROM billing
    UNION ALL SELECT 'requests', count(*) FROM requests
    UNION ALL SELECT 'query_history', count(*) FROM query_history
    UNION ALL SELECT 'audit_events', count(*) FROM audit_events
    UNION ALL SELECT 'quality_scores', count(*) FROM quality_scores
    UNION ALL SELECT 'qa_pairs', count(*) FROM qa_pairs
)
UNION ALL
SELECT unnest(['cost_analysis_results', 'performance_results', 'quality_results',
               'query_optimization_results', 'security_results', 'anomaly_results',
               'chat_history']),
       'result', 0, true
