SELECT usage_metadata.endpoint_name AS endpoint_name, sku_name,
       sum(usage_quantity)::DOUBLE AS total_dbus
FROM billing
WHERE usage_date BETWEEN '2025-06-19' AND '2025-06-26'
  AND usage_metadata.endpoint_name IS NOT NULL
GROUP BY 1, 2
ORDER BY sum(usage_quantity) DESC, 1, 2
LIMIT 30
