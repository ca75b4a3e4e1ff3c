WITH models AS (
    SELECT destination_name AS model_name, count(*) AS request_count,
           coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
           coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
           coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens
    FROM requests
    WHERE event_time BETWEEN '2025-06-19 22:00:00' AND '2025-06-26 22:00:00'
    GROUP BY 1
)
SELECT models.*, total_tokens / request_count AS tokens_per_request,
       total_tokens / 1e6 * unit_price AS cost
FROM models
LEFT JOIN prices ON item_kind = 'model' AND item_name = model_name
