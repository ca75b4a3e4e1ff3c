WITH weeks AS (
    SELECT sku_name,
           coalesce(sum(usage_quantity) FILTER (usage_date >= '2025-06-19'), 0) AS this_week,
           coalesce(sum(usage_quantity) FILTER (usage_date < '2025-06-19'), 0) AS last_week
    FROM billing
    WHERE usage_date BETWEEN '2025-06-12' AND '2025-06-26'
    GROUP BY ALL
)
SELECT sku_name, this_week::DOUBLE AS current_dbus, last_week::DOUBLE AS previous_dbus,
       0.07 * this_week::DOUBLE AS total_cost,
       CASE WHEN last_week > 0 THEN 100 * (this_week - last_week)::DOUBLE / last_week END
           AS cost_change_pct,
       last_week > 0 AND 2 * this_week > 3 * last_week AS alert
FROM weeks
