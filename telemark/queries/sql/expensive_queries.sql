SELECT row_number() OVER (ORDER BY total_duration_ms DESC, statement_id)::INT AS position,
       statement_id, statement_text, executed_by, start_time::TIMESTAMP AS start_time,
       execution_status, total_duration_ms, execution_duration_ms, read_bytes, read_rows,
       produced_rows, read_files, spilled_local_bytes, from_result_cache,
       compute.type AS compute_type, compute.warehouse_id AS warehouse_id
FROM query_history
WHERE start_time BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
  AND execution_status = 'FINISHED' AND total_duration_ms > 0
QUALIFY position <= 20
