WITH serving AS (SELECT * FROM past_findings WHERE monitor = 'performance'),
questions AS (
    SELECT (SELECT max(run_timestamp) FROM serving WHERE run_timestamp <= asked_at) AS run_timestamp
    FROM (SELECT DISTINCT message_id, asked_at FROM chat_messages WHERE message <> '')
)
SELECT finding_id, run_timestamp::TIMESTAMP AS performance_run, endpoint_name, sla_status,
       avg_latency_ms, question_count
FROM serving
JOIN (SELECT run_timestamp, count(*) AS question_count FROM questions GROUP BY 1)
USING (run_timestamp)
