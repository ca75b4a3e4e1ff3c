SELECT left(statement_text, 80) AS query_pattern, statement_type, count(*) AS execution_count,
       avg(total_duration_ms) AS avg_duration_ms, sum(read_bytes)::BIGINT AS total_bytes_read,
       avg(read_bytes) AS avg_bytes_read, sum(spilled_local_bytes)::BIGINT AS total_spilled_bytes
FROM query_history
WHERE start_time BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
  AND execution_status = 'FINISHED'
GROUP BY 1, 2
ORDER BY total_bytes_read DESC, 1, 2
LIMIT 15
