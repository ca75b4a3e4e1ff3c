SELECT DISTINCT event_id,
       CASE WHEN action_name IN ('updatePermissions', 'changePermissions', 'grantPermission',
                                 'revokePermission', 'updateSharePermissions')
                THEN 'permission_change'
            WHEN action_name IN ('deleteCluster', 'deletePipeline', 'deleteEndpoint',
                                 'deleteWarehouse', 'dropTable', 'dropSchema', 'dropCatalog')
                THEN 'deletion'
            WHEN service_name = 'secrets' AND action_name IN ('putSecret', 'deleteSecret')
                THEN 'secret_change' END AS category,
       event_time::TIMESTAMP AS event_time, user_identity.email AS user_email, service_name,
       action_name, source_ip_address, response.status_code AS status_code,
       coalesce(request_params['securable'], request_params['resource']) AS target
FROM audit_events
WHERE category IS NOT NULL
