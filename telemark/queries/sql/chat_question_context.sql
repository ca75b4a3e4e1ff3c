WITH questions AS (
    SELECT DISTINCT message_id, asked_at,
           (SELECT max(run_timestamp) FROM past_findings
            WHERE monitor = 'performance' AND run_timestamp <= asked_at) AS run
    FROM chat_messages
    WHERE message <> ''
), last_hour AS (
    SELECT message_id,
           list(finding_id ORDER BY list_position(['CRITICAL', 'HIGH'], severity),
                                    run_timestamp DESC, finding_id)
               FILTER (monitor = 'security') AS alerts,
           list(finding_id ORDER BY run_timestamp DESC, finding_id)
               FILTER (monitor = 'anomalies') AS anomalies
    FROM questions
    JOIN past_findings ON run_timestamp BETWEEN asked_at - INTERVAL 1 HOUR AND asked_at
    GROUP BY ALL
)
SELECT message_id,
       (SELECT summary FROM past_findings
        WHERE monitor = 'cost' AND analysis_type = 'weekly_summary' AND run_timestamp <= asked_at
        ORDER BY run_timestamp DESC, finding_id LIMIT 1) AS cost_summary,
       run::TIMESTAMP AS performance_run,
       (SELECT count(*) FROM past_findings WHERE monitor = 'performance' AND run_timestamp = run)
           AS performance_rows,
       (SELECT count(*) FROM past_findings
        WHERE monitor = 'performance' AND run_timestamp = run AND sla_status <> 'HEALTHY')
           AS unhealthy_rows,
       coalesce(alerts[:5], []) AS security_ids, coalesce(anomalies[:5], []) AS anomaly_ids
FROM questions LEFT JOIN last_hour USING (message_id)
