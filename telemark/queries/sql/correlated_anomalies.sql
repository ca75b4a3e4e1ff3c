WITH anomalies AS (
    SELECT DISTINCT run_timestamp::TIMESTAMP AS run_timestamp, anomaly_type, resource_name
    FROM past_findings
    WHERE monitor = 'anomalies' AND resource_name IS NOT NULL AND anomaly_type IS NOT NULL
)
SELECT a.run_timestamp, a.anomaly_type, a.resource_name,
       count(*) FILTER (b.resource_name = a.resource_name) AS strong_count,
       count(*) FILTER (b.resource_name <> a.resource_name) AS moderate_count,
       coalesce(string_agg(DISTINCT b.anomaly_type, ',' ORDER BY b.anomaly_type)
                FILTER (b.resource_name = a.resource_name), '') AS strong_types,
       CASE WHEN strong_count > 0 THEN 'STRONG' WHEN moderate_count > 0 THEN 'MODERATE'
            ELSE 'NONE' END AS strength
FROM anomalies a
LEFT JOIN anomalies b ON b.anomaly_type <> a.anomaly_type
 AND b.run_timestamp >= a.run_timestamp - INTERVAL 15 MINUTE
 AND b.run_timestamp <= a.run_timestamp + INTERVAL 15 MINUTE
GROUP BY 1, 2, 3
