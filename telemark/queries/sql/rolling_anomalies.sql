WITH series AS (
    SELECT usage_metadata.endpoint_name AS endpoint_name, usage_date AS day, 'cost' AS metric,
           sum(usage_quantity)::DOUBLE AS value
    FROM billing GROUP BY 1, 2
    UNION ALL
    SELECT endpoint_name, event_time::DATE,
           unnest(['latency', 'error_rate', 'throughput', 'tokens']),
           unnest([avg(latency_ms), 100 * count(*) FILTER (status_code >= 400) / count(*),
                   count(*), sum(total_tokens)])
    FROM requests GROUP BY 1, 2
    UNION ALL
    SELECT endpoint_name, eval_date::DATE, 'quality', avg(nullif(overall_score, 'nan'))
    FROM quality_scores GROUP BY 1, 2
)
SELECT d.endpoint_name, d.metric, d.day, d.value AS metric_value, avg(b.value) AS baseline_value,
       (d.value - baseline_value) / stddev_samp(b.value) AS z_score,
       100 * (d.value - baseline_value) / nullif(baseline_value, 0) AS deviation_pct,
       CASE WHEN round(deviation_pct, 6) > 200 THEN 'CRITICAL'
            WHEN round(deviation_pct, 6) > 100 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM series d
JOIN series b ON b.endpoint_name = d.endpoint_name AND b.metric = d.metric
 AND d.day - b.day BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4
HAVING round(min(b.value), 6) < round(max(b.value), 6) AND abs(round(z_score, 6)) > 2
