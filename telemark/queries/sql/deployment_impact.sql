WITH releases AS (
    SELECT *, lead(deployed_at) OVER in_order AS replaced_at
    FROM (
        SELECT DISTINCT deployment_id, endpoint_name, deployed_at, model_name, version
        FROM deployments WHERE endpoint_name IS NOT NULL AND deployed_at IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY endpoint_name ORDER BY deployed_at, deployment_id)
), measured AS (
    SELECT d.deployment_id, d.endpoint_name, d.deployed_at, d.model_name, d.version,
           count(r.event_time) AS n, count(*) FILTER (r.status_code >= 400) AS errors,
           sum(r.latency_ms) AS ms, count(r.latency_ms) AS timed, avg(r.input_tokens) AS tokens
    FROM releases d LEFT JOIN requests r
      ON r.endpoint_name = d.endpoint_name AND r.event_time >= d.deployed_at
     AND (d.replaced_at IS NULL OR r.event_time < d.replaced_at)
    GROUP BY ALL
), paired AS (
    SELECT *, lag(deployment_id) OVER in_order AS previous_id, lag(n) OVER in_order AS old_n,
           lag(errors) OVER in_order AS old_errors, lag(ms) OVER in_order AS old_ms,
           lag(timed) OVER in_order AS old_timed, lag(tokens) OVER in_order AS old_tokens
    FROM measured
    WINDOW in_order AS (PARTITION BY endpoint_name ORDER BY deployed_at, deployment_id)
)
SELECT deployment_id, endpoint_name, deployed_at::TIMESTAMP AS deployed_at, model_name, version,
       previous_id, n AS request_count, ms / nullif(timed, 0) AS avg_latency_ms,
       tokens AS avg_input_tokens, errors / nullif(n, 0) AS error_rate,
       CASE WHEN old_ms > 0 THEN 100 * (ms / nullif(timed, 0) / (old_ms / old_timed) - 1) END
           AS latency_change_pct,
       CASE WHEN old_tokens > 0 THEN 100 * (tokens / old_tokens - 1) END AS input_change_pct,
       CASE WHEN n < 10 OR coalesce(old_n, 0) < 10 THEN 'unknown'
            WHEN old_ms > 0 AND ms * old_timed > 3 * old_ms * timed
              OR old_errors > 0 AND errors * old_n > 3 * old_errors * n THEN 'roll_back'
            WHEN 2 * ms * old_timed > 3 * old_ms * timed
              OR 2 * errors * old_n > 3 * old_errors * n THEN 'regressed'
            ELSE 'ok' END AS verdict
FROM paired
