WITH schedules(monitor, first_due, minutes) AS (
    VALUES ('security', TIMESTAMP '2025-06-25 22:05:00', 5),
           ('anomalies', '2025-06-25 22:10:00', 10),
           ('performance', '2025-06-25 22:15:00', 15),
           ('cost', '2025-06-25 23:00:00', 60),
           ('queries', '2025-06-26 10:00:00', 1440),
           ('quality', '2025-06-26 12:00:00', 1440)
), runs AS (
    SELECT monitor,
           unnest(generate_series(first_due, TIMESTAMP '2025-06-26 22:00:00', to_minutes(minutes)))
               AS t
    FROM schedules
), seen AS (
    SELECT audit_events.*, t, user_identity.email AS user_name,
           event_time >= t - INTERVAL 30 MINUTE AS fresh
    FROM runs JOIN audit_events ON event_time BETWEEN t - INTERVAL 1 HOUR AND t
    WHERE monitor = 'security'
), alerts AS (
    SELECT t, 'failed_logins' AS alert_type, user_name, source_ip_address, list(event_time) AS times
    FROM seen
    WHERE fresh AND action_name IN ('login', 'tokenLogin', 'aadTokenLogin')
      AND response.status_code >= 400
    GROUP BY ALL HAVING count(*) >= 2
    UNION ALL BY NAME
    SELECT t, 'permission_changes' AS alert_type, user_name, list(event_time) AS times
    FROM seen
    WHERE action_name IN ('updatePermissions', 'changePermissions', 'grantPermission',
                          'revokePermission', 'updateSharePermissions')
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT t, 'token_burst' AS alert_type, user_name, list(event_time) AS times
    FROM seen
    WHERE service_name = 'tokens' AND action_name IN ('createToken', 'generateToken', 'create')
    GROUP BY ALL HAVING count(*) >= 2
    UNION ALL BY NAME
    SELECT t, 'high_volume' AS alert_type, user_name, service_name, action_name,
           list(event_time) AS times
    FROM seen
    WHERE fresh
    GROUP BY ALL HAVING count(*) >= 50
    UNION ALL BY NAME
    SELECT t, 'deletions' AS alert_type, user_name, list(event_time) AS times
    FROM seen
    WHERE fresh
      AND action_name IN ('deleteCluster', 'deletePipeline', 'deleteEndpoint',
                          'deleteWarehouse', 'dropTable', 'dropSchema', 'dropCatalog')
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT t, 'secret_changes' AS alert_type, user_name, list(event_time) AS times
    FROM seen
    WHERE fresh AND service_name = 'secrets' AND action_name IN ('putSecret', 'deleteSecret')
    GROUP BY ALL
), served AS (
    SELECT monitor, t, endpoint_name, destination_name, status_code
    FROM runs JOIN requests ON event_time BETWEEN t - INTERVAL 1 HOUR AND t
    WHERE monitor IN ('performance', 'anomalies')
), billed AS (
    SELECT monitor, t, sku_name, usage_date, used
    FROM runs
    JOIN (SELECT sku_name, usage_date, sum(usage_quantity) AS used FROM billing GROUP BY ALL)
      ON usage_date BETWEEN t::DATE - 14 AND t::DATE
), points AS (
    SELECT t, 'cost' AS kind, sku_name AS resource, usage_date = t::DATE AS recent,
           used::DOUBLE AS value
    FROM billed WHERE monitor = 'anomalies'
    UNION ALL
    SELECT t, 'latency', endpoint_name, hour_start >= t - INTERVAL 2 HOUR, avg(latency_ms)
    FROM runs
    JOIN (SELECT *, date_trunc('hour', event_time)::TIMESTAMP AS hour_start FROM requests)
      ON event_time BETWEEN t - INTERVAL 48 HOUR AND t
    WHERE monitor = 'anomalies'
    GROUP BY t, endpoint_name, hour_start HAVING count(*) >= 5
), usual AS (
    SELECT t, kind, resource, avg(value) AS mean, stddev_samp(value) AS spread
    FROM points WHERE NOT recent GROUP BY ALL HAVING min(value) < max(value)
), stored AS (
    SELECT 'security' AS monitor, t FROM alerts
    UNION ALL
    SELECT 'anomalies', t FROM points JOIN usual USING (t, kind, resource)
    WHERE recent AND round(abs(value - mean) / spread, 9) > 2
    UNION ALL
    SELECT monitor, t FROM served WHERE monitor = 'anomalies' GROUP BY monitor, t, endpoint_name
    HAVING 100 * count(*) FILTER (status_code >= 400) > 5 * count(*)
    UNION ALL
    SELECT 'anomalies', t FROM seen WHERE fresh AND minute(t) % 10 = 0
    GROUP BY t, user_name, action_name HAVING count(*) >= 100
    UNION ALL
    SELECT monitor, t FROM served WHERE monitor = 'performance'
    GROUP BY monitor, t, endpoint_name, destination_name
    UNION ALL
    SELECT monitor, t FROM billed WHERE monitor = 'cost' GROUP BY monitor, t, sku_name
    UNION ALL
    SELECT monitor, t FROM runs WHERE monitor = 'cost'
    UNION ALL
    SELECT monitor, t FROM runs JOIN requests ON event_time BETWEEN t - INTERVAL 7 DAY AND t
    WHERE monitor = 'quality'
    GROUP BY monitor, t, endpoint_name, destination_name HAVING count(*) >= 10
    UNION ALL
    SELECT monitor, t FROM runs JOIN query_history ON start_time BETWEEN t - INTERVAL 1 DAY AND t
    WHERE monitor = 'queries' AND execution_status = 'FINISHED' AND total_duration_ms > 0
    QUALIFY row_number() OVER (PARTITION BY t) <= 20
)
SELECT monitor, t AS run_timestamp, coalesce(n, 0) AS row_count
FROM runs LEFT JOIN (SELECT monitor, t, count(*) AS n FROM stored GROUP BY ALL) USING (monitor, t)
