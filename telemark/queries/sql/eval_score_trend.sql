SELECT endpoint_name,
       DATE '2025-06-26' - (7 * ((DATE '2025-06-26' - eval_date::DATE) // 7))::INT AS week_ending,
       sum(eval_count)::BIGINT AS evaluations,
       weighted_avg(nullif(relevance_score, 'nan'), eval_count) AS relevance,
       weighted_avg(nullif(faithfulness_score, 'nan'), eval_count) AS faithfulness,
       weighted_avg(nullif(safety_score, 'nan'), eval_count) AS safety,
       weighted_avg(nullif(coherence_score, 'nan'), eval_count) AS coherence
FROM quality_scores
WHERE eval_date::DATE BETWEEN '2025-05-30' AND '2025-06-26' AND eval_count > 0
GROUP BY 1, 2
