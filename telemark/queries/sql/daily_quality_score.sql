SELECT event_time::DATE AS day, endpoint_name, workspace_id,
       round(1e4 * count(*) FILTER (coalesce(status_code, 0) < 400) / count(*)) / 1e4
           AS overall_score
FROM requests
WHERE event_time BETWEEN '2025-05-27 22:00:00' AND '2025-06-26 22:00:00'
GROUP BY ALL
HAVING count(*) >= 5
