WITH RECURSIVE links AS (
    SELECT user_identity.email AS user_email, source_ip_address,
           count(DISTINCT event_id) AS failed_logins
    FROM audit_events
    WHERE action_name IN ('login', 'tokenLogin', 'aadTokenLogin') AND response.status_code >= 400
      AND user_identity.email IS NOT NULL AND source_ip_address IS NOT NULL
    GROUP BY ALL
    HAVING failed_logins >= 2
), reach(user_email, reached) AS (
    SELECT user_email, user_email FROM links
    UNION
    SELECT step.user_email, links.user_email
    FROM (
        SELECT DISTINCT reach.user_email, source_ip_address
        FROM reach JOIN links ON links.user_email = reached
    ) step
    JOIN links USING (source_ip_address)
), named AS (
    SELECT user_email, min(reached) AS campaign FROM reach GROUP BY ALL
)
SELECT links.*, campaign,
       count(DISTINCT user_email) OVER (PARTITION BY campaign) AS campaign_accounts,
       count(DISTINCT source_ip_address) OVER (PARTITION BY campaign) AS campaign_addresses
FROM links JOIN named USING (user_email)
