SELECT sku_name, sum(usage_quantity)::DOUBLE AS total_dbus
FROM billing
WHERE usage_date BETWEEN '2025-06-19' AND '2025-06-26'
GROUP BY ALL
