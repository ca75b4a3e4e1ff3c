SELECT event_id, event_time::TIMESTAMP AS event_time, user_identity.email AS user_email,
       service_name, action_name, source_ip_address,
       CASE WHEN request_params IS NOT NULL THEN coalesce(array_to_string(
           [concat(e.key, '=', e.value) FOR e IN list_sort(map_entries(request_params))], ';'), '')
       END AS request_params
FROM audit_events
WHERE event_time BETWEEN '2025-06-26 21:00:00' AND '2025-06-26 22:00:00'
  AND action_name IN ('updatePermissions', 'changePermissions', 'grantPermission',
                      'revokePermission', 'updateSharePermissions')
