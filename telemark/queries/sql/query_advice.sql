WITH tokenized AS (
    SELECT DISTINCT statement_id, total_duration_ms, spilled_local_bytes,
           ' ' || array_to_string(regexp_extract_all(
               translate(coalesce(statement_text, ''),
                         'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
               '\w+|[^\s\v]'), ' ') || ' ' AS words
    FROM query_history
), judged AS (
    SELECT *, words NOT LIKE '% WHERE %' AS unfiltered,
           CASE WHEN words LIKE '% CROSS JOIN %' OR words LIKE '% ON 1 = 1 %' THEN 'cross_join'
                WHEN words LIKE '% MERGE %' AND words LIKE '% SET * %' THEN 'broad_merge'
                WHEN words LIKE '% INSERT %' AND words LIKE '% SELECT %' AND unfiltered
                    THEN 'unbounded_insert'
                WHEN regexp_matches(replace(words, ' WHERE ', ' w '),
                                    ' AS \( SELECT \* FROM [^w)]*(\)|$)') THEN 'cte_full_scan'
                WHEN words LIKE '% OVER ( %' AND unfiltered THEN 'expensive_window'
                WHEN words LIKE '% SELECT COUNT ( * ) %' AND unfiltered THEN 'full_count'
                WHEN words LIKE '% GROUP BY %' AND unfiltered THEN 'missing_filter'
                WHEN words LIKE '% SELECT * %' THEN 'full_table_scan'
                WHEN spilled_local_bytes > 0 THEN 'spill' END AS issue
    FROM tokenized
)
SELECT statement_id, issue, total_duration_ms * 1e-4 AS estimated_cost,
       CASE WHEN issue IS NULL THEN 'LOW' WHEN total_duration_ms > 30000 THEN 'HIGH'
            ELSE 'MEDIUM' END AS priority
FROM judged
