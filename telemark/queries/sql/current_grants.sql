WITH changes AS (
    SELECT request_params['securable'] AS securable, request_params['principal'] AS principal,
           request_params['privilege'] AS privilege, action_name = 'grantPermission' AS held,
           event_id, event_time::TIMESTAMP AS changed_at, user_identity.email AS changed_by
    FROM audit_events
    WHERE action_name IN ('grantPermission', 'revokePermission')
      AND event_time <= '2025-06-26 22:00:00' AND coalesce(response.status_code, 0) < 400
      AND securable IS NOT NULL AND principal IS NOT NULL AND privilege IS NOT NULL
), today AS (
    FROM changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY securable, principal, privilege ORDER BY changed_at DESC, event_id DESC)
)
SELECT securable, principal, privilege, changed_at, changed_by FROM today WHERE held
