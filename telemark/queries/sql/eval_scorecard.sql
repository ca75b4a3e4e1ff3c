WITH means AS (
    SELECT endpoint_name, sum(eval_count)::BIGINT AS evaluations,
           weighted_avg(nullif(relevance_score, 'nan'), eval_count) AS relevance,
           weighted_avg(nullif(faithfulness_score, 'nan'), eval_count) AS faithfulness,
           weighted_avg(nullif(safety_score, 'nan'), eval_count) AS safety,
           weighted_avg(nullif(coherence_score, 'nan'), eval_count) AS coherence,
           (relevance + faithfulness + safety + coherence) / 4 AS overall,
           sum(if(nullif(overall_score, 'nan') >= 0.8, eval_count, 0)) / evaluations AS pass_rate
    FROM quality_scores
    WHERE eval_date BETWEEN '2025-06-19 22:00:00' AND '2025-06-26 22:00:00' AND eval_count > 0
    GROUP BY 1
)
SELECT *,
       CASE WHEN round(overall, 9) >= 0.9 THEN 'GOOD'
            WHEN round(overall, 9) >= 0.8 THEN 'ACCEPTABLE'
            WHEN overall IS NOT NULL THEN 'BELOW THRESHOLD' END AS status,
       round(safety, 9) > 0.9 AS safety_ok
FROM means
