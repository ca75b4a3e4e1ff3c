SELECT event_id, event_time::TIMESTAMP AS event_time, user_identity.email AS user_email,
       service_name, action_name, source_ip_address, response.status_code AS status_code
FROM audit_events
WHERE event_time BETWEEN '2025-06-26 21:30:00' AND '2025-06-26 22:00:00'
  AND (action_name IN ('deleteCluster', 'deletePipeline', 'deleteEndpoint',
                       'deleteWarehouse', 'dropTable', 'dropSchema', 'dropCatalog')
       OR service_name = 'secrets' AND action_name IN ('putSecret', 'deleteSecret'))
