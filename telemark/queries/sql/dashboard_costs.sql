(
    SELECT 'latest' AS panel, finding_id, NULL::DATE AS usage_date, agent_name AS name, summary,
           NULL::DOUBLE AS total_dbus
    FROM past_findings WHERE monitor = 'cost' ORDER BY run_timestamp DESC, finding_id LIMIT 20
)
UNION ALL
SELECT 'trend', NULL, usage_date, billing_origin_product, NULL, sum(usage_quantity)::DOUBLE
FROM billing WHERE usage_date BETWEEN '2025-06-12' AND '2025-06-26' GROUP BY ALL
UNION ALL
SELECT 'by_sku', NULL, NULL, sku_name, NULL, sum(usage_quantity)::DOUBLE
FROM billing WHERE usage_date BETWEEN '2025-06-19' AND '2025-06-26' GROUP BY ALL
