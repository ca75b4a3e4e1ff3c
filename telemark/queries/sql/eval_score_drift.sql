WITH scores AS (
    SELECT endpoint_name, eval_date::DATE >= '2025-06-20' AS recent,
           unnest(['relevance', 'faithfulness', 'safety', 'coherence']) AS dimension,
           unnest([relevance_score, faithfulness_score, safety_score, coherence_score]) AS score
    FROM quality_scores
    WHERE eval_date::DATE BETWEEN '2025-06-13' AND '2025-06-26'
)
SELECT endpoint_name, dimension,
       avg(score) FILTER (recent AND NOT isnan(score)) AS current_score,
       avg(score) FILTER (NOT recent AND NOT isnan(score)) AS previous_score,
       100 * (current_score - previous_score) / nullif(previous_score, 0) AS change_pct,
       coalesce(round(change_pct, 9) < -10, false) AS retrain
FROM scores
GROUP BY 1, 2
