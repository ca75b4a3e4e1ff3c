SELECT usage_date, sum(usage_quantity)::DOUBLE AS daily_dbus
FROM billing
WHERE usage_date BETWEEN '2025-06-12' AND '2025-06-26'
GROUP BY ALL
