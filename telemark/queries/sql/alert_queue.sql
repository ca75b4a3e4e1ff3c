WITH latest AS (
    FROM past_findings QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY monitor)
), alerts AS (
    SELECT finding_id, monitor, run_timestamp,
           if(sla_status = 'WARNING', 'HIGH', 'CRITICAL') AS severity, endpoint_name AS subject
    FROM latest WHERE monitor = 'performance' AND sla_status IN ('CRITICAL', 'WARNING')
    UNION ALL
    SELECT finding_id, monitor, run_timestamp, 'MEDIUM', endpoint_name
    FROM latest WHERE monitor = 'quality' AND drift_detected
    UNION ALL
    SELECT finding_id, monitor, run_timestamp, severity,
           if(monitor = 'security', user_name, resource_name)
    FROM latest WHERE monitor IN ('security', 'anomalies')
)
SELECT finding_id,
       row_number() OVER (ORDER BY list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity),
                                   run_timestamp DESC, finding_id)::INT AS position,
       monitor, run_timestamp::TIMESTAMP AS run_timestamp, severity, subject
FROM alerts
