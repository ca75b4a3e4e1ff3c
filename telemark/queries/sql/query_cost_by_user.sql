SELECT executed_by, count(*) AS query_count,
       count(*) FILTER (execution_status = 'FAILED') AS failed_count,
       100 * failed_count / query_count AS failure_rate_pct,
       coalesce(sum(total_duration_ms), 0) * 1e-4 AS total_cost,
       total_cost / query_count AS avg_cost
FROM query_history
WHERE start_time BETWEEN '2025-06-19 22:00:00' AND '2025-06-26 22:00:00'
GROUP BY 1
