WITH cost AS (
    SELECT sku_name,
           coalesce(sum(usage_quantity) FILTER (usage_date >= '2025-06-19'), 0) AS this_week,
           coalesce(sum(usage_quantity) FILTER (usage_date < '2025-06-19'), 0) AS last_week
    FROM billing
    WHERE usage_date BETWEEN '2025-06-12' AND '2025-06-26'
    GROUP BY ALL
), week AS (
    FROM requests WHERE event_time BETWEEN '2025-06-19 22:00:00' AND '2025-06-26 22:00:00'
), minutes AS (
    SELECT endpoint_name, bool_and(coalesce(status_code, 0) >= 500)::INT AS down
    FROM week GROUP BY endpoint_name, date_trunc('minute', event_time)
), findings AS (
    FROM past_findings WHERE run_timestamp BETWEEN '2025-06-19 22:00:00' AND '2025-06-26 22:00:00'
), anomalies AS (
    SELECT max(run_timestamp) < max(max(run_timestamp)) OVER () AS resolved
    FROM findings WHERE monitor = 'anomalies' GROUP BY anomaly_type, resource_name
)
SELECT 0.07 * coalesce(sum(this_week), 0)::DOUBLE AS total_cost,
       CASE WHEN sum(last_week) > 0 THEN 100 * sum(this_week - last_week) / sum(last_week) END
           AS cost_change_pct,
       any_value(sku_name ORDER BY this_week DESC, sku_name) AS top_spender,
       (SELECT count(*) FROM week) AS request_count,
       (SELECT avg(latency_ms) FROM week) AS avg_latency_ms,
       (SELECT avg(if(status_code >= 400, 100, 0)) FROM week) AS error_rate_pct,
       (SELECT 100 - 100 * avg(down) FROM minutes) AS uptime_pct,
       (SELECT count(*) FROM (
            SELECT 1 FROM minutes GROUP BY endpoint_name HAVING 1000 * sum(down) > count(*)
       )) AS endpoints_below_target,
       (SELECT sum(if(nullif(overall_score, 'nan') >= 0.8, eval_count, 0)) / sum(eval_count)
        FROM quality_scores
        WHERE eval_date BETWEEN '2025-06-19 22:00:00' AND '2025-06-26 22:00:00' AND eval_count > 0
       ) AS eval_pass_rate,
       (SELECT count(*) FROM findings
        WHERE monitor = 'security' AND severity IN ('CRITICAL', 'HIGH')) AS urgent_security_alerts,
       (SELECT count(*) FROM anomalies WHERE NOT resolved) AS open_anomalies,
       (SELECT count(*) FROM anomalies WHERE resolved) AS resolved_anomalies
FROM cost
