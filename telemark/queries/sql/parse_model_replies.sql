WITH fenced AS (
    SELECT run_id, monitor,
           CASE WHEN contains(raw_response, '```json') THEN 'json'
                WHEN contains(raw_response, '```') THEN 'bare' ELSE 'none' END AS fence,
           CASE fence WHEN 'json' THEN regexp_extract(raw_response, '(?s)```json(.*?)(```|$)', 1)
                WHEN 'bare' THEN split_part(raw_response, '```', 2) ELSE raw_response END AS payload
    FROM model_replies
)
SELECT *, coalesce(try(json_type(payload)) = 'OBJECT', false) AS parse_ok,
       try(if(json_type(payload, '$.summary') = 'VARCHAR', payload ->> '$.summary', NULL))
           AS summary
FROM fenced
