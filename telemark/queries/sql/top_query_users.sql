SELECT executed_by, count(*) AS query_count, sum(total_duration_ms)::BIGINT AS total_duration_ms,
       sum(read_bytes)::BIGINT AS total_bytes_read, avg(total_duration_ms) AS avg_duration_ms
FROM query_history
WHERE start_time BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
GROUP BY 1
ORDER BY total_bytes_read DESC, 1
LIMIT 10
