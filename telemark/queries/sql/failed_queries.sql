SELECT left(statement_text, 100) AS query_text, executed_by, error_message,
       count(*) AS failure_count
FROM query_history
WHERE start_time BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
  AND execution_status = 'FAILED'
GROUP BY 1, 2, 3
ORDER BY failure_count DESC, 1, 2, 3
LIMIT 10
