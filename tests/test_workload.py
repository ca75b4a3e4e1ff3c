"""Tests for query history reports. The SQL statements are synthetic and never executed."""

from telemark.functions.periods import HOUR, MICROSECOND
from telemark.operators import workload
from tests.support import NOW, make_df, query_history_row, values


def test_issue_detection_matches_whole_tokens_anywhere_in_query():
    cases = {
        "select a from t cross\n\tJoin u": "cross_join",
        "SELECT a FROM t JOIN u ON 1=1": "cross_join",
        "SELECT a FROM t JOIN u ON 1=10": None,
        "SELECT a FROM across JOIN u": None,
        "SELECT éCROSS JOINé": "cross_join",
        "MERGE INTO t USING u ON a WHEN MATCHED THEN UPDATE SET*": "broad_merge",
        "INSERT INTO t SELECT elsewhere FROM u": "unbounded_insert",
        "INSERT INTO t SELECT a FROM u -- where": None,
        "WITH c AS(SELECT*FROM t) SELECT a FROM c WHERE a": "cte_full_scan",
        "WITH c AS (SELECT * FROM t\nWHERE a) SELECT a FROM c": "full_table_scan",
        "WITH c AS (SELECT * FROM t WHERE a), d AS (SELECT * FROM u": "cte_full_scan",
        "SELECT rank() OVER(ORDER BY a) FROM t": "expensive_window",
        "SELECT COUNT( * ) FROM t": "full_count",
        f"/* {'x ' * 30_000}*/ SELECT a FROM t GROUP BY a": "missing_filter",
        "ſelect * from t": None,
        "": None,
        None: None,
    }
    rows = [query_history_row(query_text) for query_text in cases] + [
        query_history_row(None, spilled_local_bytes=1)
    ]
    recommendations = (
        workload.build_query_recommendations(make_df("query_history", rows * 2))
        .sort("statement_id")
        .collect()
    )
    assert [row.issue for row in recommendations] == [*cases.values(), "spill"]
    assert all(bool(row.suggestion) == bool(row.issue) for row in recommendations)


def test_duplicate_statements_are_ranked_separately():
    slow_query = query_history_row(duration=30_001)
    tied_query = query_history_row(duration=30_000)
    rows = [
        query_history_row(duration=30_000),
        tied_query,
        slow_query,
        slow_query,
        query_history_row(duration=0),
    ]
    rows.append(query_history_row(duration=99_999, execution_status="FAILED"))
    slowest_df = workload.get_expensive_queries(
        make_df("query_history", rows), NOW, limit=3
    )
    findings_df = workload.build_query_findings(slowest_df)
    assert values(findings_df, "position", "query_id", "priority") == [
        (1, slow_query["statement_id"], "HIGH"),
        (2, slow_query["statement_id"], "HIGH"),
        (3, tied_query["statement_id"], "MEDIUM"),
    ]
    assert all(values(findings_df, "optimization_suggestion"))


def test_query_patterns_group_by_first_80_code_points():
    history_df = make_df(
        "query_history",
        (query_history_row("📈" * 79 + suffix) for suffix in ("ax", "ay", "b")),
    )
    assert values(workload.query_patterns(history_df, NOW), "execution_count") == [1, 2]


def test_query_is_cacheable_within_one_hour_of_previous_execution():
    rows = [
        query_history_row(at=NOW, duration=1),
        query_history_row(at=NOW, duration=2),
        query_history_row(at=NOW + HOUR, duration=4),
        query_history_row(at=NOW + 2 * HOUR + MICROSECOND, duration=8),
        query_history_row(at=NOW + 3 * HOUR, duration=16, from_result_cache=True),
        query_history_row(at=NOW + 4 * HOUR, duration=None, from_result_cache=False),
        query_history_row(at=NOW, duration=32, workspace_id="w2"),
    ]
    candidates_df = workload.find_query_cache_candidates(
        make_df("query_history", rows * 2)
    )
    assert values(candidates_df) == [("w1", "SELECT 1", 6, 3, 6, 0)]
