SELECT usage_date, sku_name, billing_origin_product, usage_metadata.endpoint_name AS endpoint_name,
       sum(usage_quantity)::DOUBLE AS total_dbus, count(*) AS record_count
FROM billing
WHERE usage_date IS NOT NULL
GROUP BY ALL
