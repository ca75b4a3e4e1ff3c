WITH weeks AS (
    SELECT sku_name,
           coalesce(sum(usage_quantity) FILTER (usage_date >= '2025-06-19'), 0) AS this_week,
           coalesce(sum(usage_quantity) FILTER (usage_date < '2025-06-19'), 0) AS last_week
    FROM billing
    WHERE usage_date BETWEEN '2025-06-12' AND '2025-06-26'
    GROUP BY ALL
), findings AS (
    SELECT 'agent_finding' AS analysis_type, sku_name AS agent_name, this_week, last_week,
           NULL AS top_spender
    FROM weeks
    UNION ALL
    SELECT 'weekly_summary', 'ALL', coalesce(sum(this_week), 0), coalesce(sum(last_week), 0),
        (SELECT sku_name FROM weeks WHERE sku_name IS NOT NULL ORDER BY this_week DESC, 1 LIMIT 1)
    FROM weeks
)
SELECT TIMESTAMP '2025-06-26 22:00:00' AS run_timestamp, analysis_type, agent_name,
       this_week::DOUBLE AS current_dbus, last_week::DOUBLE AS previous_dbus,
       0.07 * this_week::DOUBLE AS total_cost,
       CASE WHEN last_week > 0 THEN 100 * (this_week - last_week)::DOUBLE / last_week END
           AS cost_change_pct,
       last_week > 0 AND 2 * this_week > 3 * last_week AS alert, top_spender
FROM findings
