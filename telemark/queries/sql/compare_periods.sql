WITH series AS (
    SELECT usage_date AS day, 'cost' AS metric, 0.07 * sum(usage_quantity)::DOUBLE AS value
    FROM billing GROUP BY 1
    UNION ALL
    SELECT event_time::DATE, unnest(['requests', 'latency', 'error_rate']),
           unnest([count(*), avg(latency_ms),
                   100 * count(*) FILTER (status_code >= 400) / count(*)])
    FROM requests GROUP BY 1
    UNION ALL
    SELECT eval_date::DATE, 'quality', avg(nullif(overall_score, 'nan'))
    FROM quality_scores GROUP BY 1
    UNION ALL
    SELECT run_timestamp::DATE, monitor, count(*)
    FROM past_findings WHERE monitor IN ('security', 'anomalies') GROUP BY 1, 2
    UNION ALL
    SELECT NULL, unnest(['cost', 'requests', 'latency', 'error_rate', 'quality', 'security',
                         'anomalies']), NULL
), sides AS (
    SELECT metric, value,
           unnest(['day_over_day', 'week_over_week', 'today_vs_week', 'weekday_vs_weekend'])
               AS mode,
           unnest([day = '2025-06-26', day BETWEEN '2025-06-20' AND '2025-06-26',
                   day = '2025-06-26', day <= '2025-06-26' AND isodow(day) <= 5]) AS is_current,
           unnest([day = '2025-06-25', day BETWEEN '2025-06-13' AND '2025-06-19',
                   day BETWEEN '2025-06-19' AND '2025-06-25',
                   day <= '2025-06-26' AND isodow(day) > 5]) AS is_base
    FROM series
)
SELECT mode, metric, avg(value) FILTER (is_current) AS current_value,
       avg(value) FILTER (is_base) AS reference_value,
       100 * (current_value - reference_value) / nullif(reference_value, 0) AS change_pct
FROM sides
GROUP BY 1, 2
