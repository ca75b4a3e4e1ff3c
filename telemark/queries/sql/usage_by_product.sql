SELECT billing_origin_product, sum(usage_quantity)::DOUBLE AS total_dbus,
       count(DISTINCT sku_name) AS sku_count
FROM billing
WHERE usage_date BETWEEN '2025-06-19' AND '2025-06-26'
GROUP BY ALL
