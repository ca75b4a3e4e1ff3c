SELECT row_number() OVER (ORDER BY total_duration_ms DESC, statement_id)::INT AS position,
       statement_id AS query_id, left(statement_text, 500) AS query_text,
       total_duration_ms::DOUBLE AS duration_ms, 0::DOUBLE AS estimated_cost, 'HIGH' AS priority
FROM query_history
WHERE start_time BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
  AND execution_status = 'FINISHED' AND total_duration_ms > 0
QUALIFY position <= 5
