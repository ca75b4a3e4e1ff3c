SELECT endpoint_name, status_code, if(status_code < 500, '4xx', '5xx') AS error_class,
       count(*) AS error_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY endpoint_name) AS share_pct
FROM requests
WHERE event_time BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00' AND status_code >= 400
GROUP BY 1, 2
