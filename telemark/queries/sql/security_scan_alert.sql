WITH seen AS (
    SELECT 1 AS run_id, * FROM audit_events
    WHERE event_time BETWEEN '2025-06-26 21:30:00' AND '2025-06-26 22:00:00'
), warranted AS (
    SELECT run_id FROM seen
    WHERE action_name IN ('login', 'tokenLogin', 'aadTokenLogin') AND response.status_code >= 400
    GROUP BY run_id, user_identity.email, source_ip_address HAVING count(*) >= 2
    UNION
    SELECT run_id FROM seen
    GROUP BY run_id, user_identity.email, service_name, action_name HAVING count(*) >= 50
    UNION
    SELECT run_id FROM seen
    WHERE action_name IN ('deleteCluster', 'deletePipeline', 'deleteEndpoint',
                          'deleteWarehouse', 'dropTable', 'dropSchema', 'dropCatalog')
       OR service_name = 'secrets' AND action_name IN ('putSecret', 'deleteSecret')
)
SELECT 'MEDIUM' AS severity, 'security_scan' AS alert_type, 'system' AS user_name,
       'Review audit logs manually' AS action_recommended
FROM warranted
