WITH clock AS (SELECT TIMESTAMP '2025-06-26 22:00:00' AS t),
serving AS (
    SELECT count(*) AS request_count, count(*) FILTER (status_code >= 400) AS error_count,
           avg(coalesce(status_code >= 400, false)::INT) AS error_rate,
           avg(latency_ms) AS avg_latency_ms,
           coalesce(sum(total_tokens / 1e6 * unit_price), 0)::DOUBLE AS token_cost
    FROM clock, requests LEFT JOIN prices ON item_kind = 'model' AND item_name = destination_name
    WHERE event_time::TIMESTAMP BETWEEN t - INTERVAL 1 HOUR AND t
), failures AS (
    SELECT source_ip_address FROM clock, audit_events
    WHERE event_time::TIMESTAMP BETWEEN t - INTERVAL 1 HOUR AND t
      AND action_name IN ('login', 'tokenLogin', 'aadTokenLogin') AND response.status_code >= 400
), statements AS (
    SELECT count(*) AS query_count, count(*) FILTER (total_duration_ms > 30000) AS expensive_count
    FROM clock, query_history WHERE start_time::TIMESTAMP BETWEEN t - INTERVAL 1 HOUR AND t
), reported AS (
    SELECT monitor, if(monitor = 'security', alert_type, anomaly_type) AS kind,
           if(monitor = 'security', user_name, resource_name) AS name,
           run_timestamp::TIMESTAMP >= t - INTERVAL 1 HOUR AS recent
    FROM clock, past_findings WHERE run_timestamp::TIMESTAMP BETWEEN t - INTERVAL 2 HOUR AND t
), fresh AS (
    SELECT monitor, kind, name FROM reported WHERE recent
    EXCEPT SELECT monitor, kind, name FROM reported WHERE NOT recent
)
SELECT serving.*,
       (SELECT count(*) FROM failures) AS failed_logins,
       (SELECT source_ip_address FROM failures WHERE source_ip_address IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_failed_ip,
       statements.*,
       (SELECT count(*) FROM fresh WHERE monitor = 'anomalies') AS new_anomalies,
       (SELECT count(*) FROM fresh WHERE monitor = 'security') AS new_security_alerts
FROM serving, statements
