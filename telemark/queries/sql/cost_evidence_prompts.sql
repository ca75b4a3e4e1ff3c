WITH records AS (
    SELECT workspace_id, usage_date, sku_name, billing_origin_product,
           usage_metadata.endpoint_name AS endpoint_name, coalesce(usage_quantity, 0) AS used,
           usage_date >= '2025-06-19' AS this_week
    FROM billing
    WHERE usage_date BETWEEN '2025-06-12' AND '2025-06-26' AND workspace_id IS NOT NULL
), entries AS (
    SELECT workspace_id, 'current' AS section, sum(used) AS total FROM records WHERE this_week
    GROUP BY workspace_id, sku_name, billing_origin_product, endpoint_name
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY sum(used) DESC) <= 50
    UNION ALL
    SELECT workspace_id, 'previous', sum(used) FROM records WHERE NOT this_week
    GROUP BY workspace_id, sku_name
    UNION ALL
    SELECT workspace_id, 'products', sum(used) FROM records WHERE this_week
    GROUP BY workspace_id, billing_origin_product
    UNION ALL
    SELECT workspace_id, 'serving', sum(used) FROM records
    WHERE this_week AND endpoint_name IS NOT NULL
    GROUP BY workspace_id, endpoint_name, sku_name
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY sum(used) DESC) <= 30
    UNION ALL
    SELECT workspace_id, 'daily', sum(used) FROM records GROUP BY workspace_id, usage_date
    UNION ALL
    SELECT workspace_id, unnest(['current', 'previous', 'products', 'serving']), NULL FROM records
)
SELECT workspace_id, section, count(total) AS entry_count,
       coalesce(sum(total), 0)::DOUBLE AS section_dbus
FROM entries
GROUP BY ALL
