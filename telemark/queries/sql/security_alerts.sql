WITH seen AS (
    SELECT *, TIMESTAMP '2025-06-26 22:00:00' AS t, user_identity.email AS user_name,
           event_time >= '2025-06-26 21:30:00' AS fresh
    FROM audit_events
    WHERE event_time BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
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
)
SELECT alert_type, user_name, source_ip_address, service_name, action_name,
       len(times) AS event_count, list_min(times)::TIMESTAMP AS first_time,
       list_max(times)::TIMESTAMP AS last_time,
       CASE WHEN alert_type IN ('failed_logins', 'deletions', 'permission_changes')
                 AND len(times) >= 10 THEN 'CRITICAL'
            WHEN alert_type IN ('failed_logins', 'deletions', 'secret_changes') THEN 'HIGH'
            WHEN user_name IN (FROM known_accounts) THEN 'LOW'
            ELSE 'MEDIUM' END AS severity
FROM alerts
