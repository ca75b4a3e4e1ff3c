SELECT if(grouping(user_name) = 1, 'platform', 'user') AS scope, user_name,
       count(*) FILTER (severity = 'CRITICAL') AS critical_count,
       count(*) FILTER (severity = 'HIGH') AS high_count,
       count(*) FILTER (severity = 'MEDIUM') AS medium_count,
       count(*) FILTER (severity = 'LOW') AS low_count,
       least(100, 25 * critical_count + 10 * high_count + 3 * medium_count + low_count)::INT
           AS risk_score
FROM past_findings
WHERE monitor = 'security'
  AND run_timestamp BETWEEN '2025-06-25 22:00:00' AND '2025-06-26 22:00:00'
GROUP BY ROLLUP (user_name)
