WITH executions AS (
    SELECT *, from_result_cache IS NOT true AND start_time - INTERVAL 1 HOUR <= lag(start_time)
              OVER (PARTITION BY workspace_id, statement_text ORDER BY start_time, statement_id)
              AS avoidable
    FROM (SELECT DISTINCT ON (statement_id) * FROM query_history)
    WHERE statement_type = 'SELECT' AND execution_status = 'FINISHED'
      AND statement_text IS NOT NULL AND workspace_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT workspace_id, statement_text, count(*) AS execution_count,
       count(*) FILTER (avoidable) AS avoidable_count,
       coalesce(sum(total_duration_ms) FILTER (avoidable), 0)::BIGINT AS avoidable_ms,
       coalesce(sum(read_bytes) FILTER (avoidable), 0)::BIGINT AS avoidable_bytes
FROM executions
GROUP BY 1, 2
HAVING avoidable_count > 0
