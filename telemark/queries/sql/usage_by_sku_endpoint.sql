SELECT sku_name, billing_origin_product, usage_metadata.endpoint_name AS endpoint_name,
       sum(usage_quantity)::DOUBLE AS total_dbus, count(*) AS record_count
FROM billing
WHERE usage_date BETWEEN '2025-06-19' AND '2025-06-26'
GROUP BY 1, 2, 3
ORDER BY sum(usage_quantity) DESC, 1, 2, 3
LIMIT 50
