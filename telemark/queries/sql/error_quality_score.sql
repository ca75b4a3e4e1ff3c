SELECT endpoint_name, destination_name AS model_name,
       1 - round(1e6 * count(*) FILTER (status_code >= 400) / count(*)) / 1e4 / 100
           AS overall_score,
       false AS drift_detected
FROM requests
WHERE event_time BETWEEN '2025-06-19 22:00:00' AND '2025-06-26 22:00:00'
GROUP BY 1, 2
HAVING count(*) >= 10
