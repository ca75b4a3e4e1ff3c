WITH RECURSIVE remaining AS (
    SELECT endpoint_name, avg(latency_ms) AS point, 0 AS pass
    FROM requests
    WHERE endpoint_name IS NOT NULL AND event_time IS NOT NULL
    GROUP BY endpoint_name, date_trunc('hour', event_time)
    HAVING count(*) >= 5 AND count(latency_ms) > 0
    UNION ALL
    SELECT endpoint_name, point, pass + 1
    FROM (
        SELECT *, abs(point - avg(point) OVER own) > 3 * nullif(stddev_samp(point) OVER own, 0)
                      AS outlying
        FROM remaining
        WINDOW own AS (PARTITION BY endpoint_name)
    )
    QUALIFY NOT outlying AND bool_or(outlying) OVER (PARTITION BY endpoint_name)
)
SELECT endpoint_name, max(count(*)) OVER own AS hours_total, count(*) AS hours_kept, pass AS rounds,
       avg(point) AS baseline_latency, stddev_samp(point) AS baseline_stddev
FROM remaining
GROUP BY endpoint_name, pass
WINDOW own AS (PARTITION BY endpoint_name)
QUALIFY pass = max(pass) OVER own
