WITH findings AS (
    SELECT monitor, finding_id, run_timestamp::TIMESTAMP AS run_timestamp,
           CASE monitor WHEN 'security' THEN alert_type WHEN 'anomalies' THEN anomaly_type END
               AS kind,
           CASE monitor WHEN 'security' THEN user_name WHEN 'anomalies' THEN resource_name
                ELSE query_id END AS subject,
           if(monitor = 'queries', priority, severity) AS grade,
           if(monitor = 'queries', optimization_suggestion, description) AS detail
    FROM past_findings
    WHERE monitor IN ('security', 'anomalies', 'queries')
)
SELECT monitor, 'recent' AS panel, finding_id, run_timestamp, kind, subject, grade, detail,
       NULL AS finding_count
FROM findings
QUALIFY row_number() OVER (PARTITION BY monitor ORDER BY run_timestamp DESC, finding_id)
        <= if(monitor = 'queries', 20, 50)
UNION ALL
SELECT monitor, 'counts', NULL, NULL, if(monitor = 'anomalies', kind, NULL), NULL, grade, NULL,
       count(*)
FROM findings
WHERE monitor <> 'queries'
  AND run_timestamp BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
GROUP BY ALL
