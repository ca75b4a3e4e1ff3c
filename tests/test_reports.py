"""Test reports against hand-computed rows, covering range boundaries, ties and nulls."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from telemark.functions.periods import DAY, HOUR, MICROSECOND, MINUTE, WEEK, midnight
from telemark.operators import trends
from telemark.queries.index import QUERIES
from telemark.sources.schemas import INPUT_COLUMNS
from telemark.sources.telemetry import table_path
from tests.support import (
    NOW,
    TODAY,
    make_arrow_table,
    assert_same_rows,
    event,
    finding,
    request,
    query_history_row,
    usage_row,
)

LATER = NOW + MICROSECOND
PRICES = [
    {"item_name": "gpu", "item_kind": "sku", "unit_price": Decimal(2)},
    {"item_name": "small", "item_kind": "model", "unit_price": Decimal(5)},
]
WORKSPACES = [
    {"workspace_id": name, "workspace_url": url}
    for name, url in (
        ("w1", "a.example"),
        ("w1", "b.example"),
        ("w1", None),
        ("w2", None),
    )
]


def just_before(lookback):
    """Return the timestamp one microsecond before the lookback window starts."""
    return NOW - lookback - MICROSECOND


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query on the given tables and asserts the expected rows."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for table in INPUT_COLUMNS:
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])),
                table_path(str(tmp_path), table),
            )
        assert_same_rows(QUERIES[query_name](spark, str(tmp_path)).collect(), expected)

    return assert_query_result


def test_dashboard_overview(check):
    summary = {
        "analysis_type": "weekly_summary",
        "total_cost": 70.0,
        "cost_change_pct": 5.0,
    }
    check(
        "dashboard_overview",
        [
            ("cost", None, None, None, None, 70.0, 5.0, None, None, None, None, None),
            (
                "performance",
                "chat",
                "w1",
                None,
                None,
                None,
                None,
                200.0,
                0.5,
                "CRITICAL",
                None,
                None,
            ),
            (
                "quality",
                "chat",
                "w1",
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                0.8,
                None,
            ),
            (
                "security",
                None,
                None,
                None,
                "HIGH",
                None,
                None,
                None,
                None,
                None,
                None,
                2,
            ),
            (
                "anomalies",
                None,
                None,
                "cost_spike",
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                1,
            ),
        ],
        requests=[
            request(NOW - HOUR, latency=300, status=400),
            request(status=None),
            request(LATER, status=500),
            *[request(just_before(HOUR))] * 2,
            request(NOW - WEEK),
            request(just_before(WEEK)),
        ],
        past_findings=[
            finding("cost", NOW - DAY, **summary),
            finding("cost", analysis_type="raw_analysis"),
            *(
                finding("security", ts, severity="HIGH")
                for ts in (NOW, NOW - HOUR, just_before(HOUR))
            ),
            finding("anomalies", anomaly_type="cost_spike"),
        ],
    )


def test_dashboard_costs(check):
    check(
        "dashboard_costs",
        [
            ("latest", 1, None, "ALL", "Level.", None),
            *(
                ("trend", None, TODAY - age * DAY, "serving", None, float(age))
                for age in (7, 8, 14)
            ),
            ("by_sku", None, None, "gpu", None, 7.0),
        ],
        billing=[usage_row(TODAY - age * DAY, age) for age in (-1, 7, 8, 14, 15)],
        past_findings=[
            finding("cost", finding_id=1, agent_name="ALL", summary="Level.")
        ],
    )


def test_dashboard_performance(check):
    metrics = {"endpoint_name": "chat", "avg_latency_ms": 9.0, "sla_status": "HEALTHY"}
    check(
        "dashboard_performance",
        [
            ("latest", 2, None, "chat", None, None, 9.0, None, "HEALTHY"),
            (
                "latency_trend",
                None,
                NOW - DAY,
                "chat",
                "w1",
                "b.example",
                150.0,
                195.0,
                None,
            ),
            ("latency_trend", None, NOW, "chat", "w9", None, 100.0, 100.0, None),
        ],
        requests=[
            *(request(NOW - DAY, latency=ms) for ms in (100, 200, None)),
            request(just_before(DAY)),
            request(workspace_id="w9"),
        ],
        past_findings=[
            finding("performance", NOW - HOUR, finding_id=1),
            finding("performance", finding_id=2, **metrics),
        ],
        workspaces=WORKSPACES,
    )


def test_dashboard_quality(check):
    check(
        "dashboard_quality",
        [
            ("latest", 1, None, None, None, 0.5, True),
            ("trend", None, TODAY - 30 * DAY, "chat", "w1", 0.8333, None),
        ],
        requests=[
            *[request(NOW - 30 * DAY)] * 5,
            request(NOW - 30 * DAY, status=404),
            request(just_before(30 * DAY)),
            *[request()] * 4,
        ],
        past_findings=[
            finding("quality", finding_id=1, overall_score=0.5, drift_detected=True)
        ],
    )


def test_dashboard_findings(check):
    alert = {
        "alert_type": "deletions",
        "user_name": "eve",
        "severity": "HIGH",
        "description": "d",
    }
    check(
        "dashboard_findings",
        [
            ("security", "recent", 1, NOW - DAY, "deletions", "eve", "HIGH", "d", None),
            (
                "security",
                "recent",
                2,
                just_before(DAY),
                "deletions",
                "eve",
                "HIGH",
                "d",
                None,
            ),
            ("security", "counts", None, None, None, None, "HIGH", None, 1),
            *(
                ("queries", "recent", n, NOW, None, None, "LOW", None, None)
                for n in range(10, 30)
            ),
        ],
        past_findings=[
            finding("security", NOW - DAY, finding_id=1, **alert),
            finding("security", just_before(DAY), finding_id=2, **alert),
            *(finding("queries", finding_id=n, priority="LOW") for n in range(10, 32)),
        ],
    )


def test_executive_summary(check):
    check(
        "executive_summary",
        [(10.5, 50.0, "gpu", 4, 200.0, 25.0, 50.0, 1, None, 1, 1, 1)],
        billing=[usage_row(TODAY - 7 * DAY, 150), usage_row(TODAY - 8 * DAY, 100)],
        requests=[
            *[request()] * 3,
            request(NOW - WEEK, latency=500, status=503),
            request(LATER),
        ],
        past_findings=[
            *(
                finding("security", severity=severity)
                for severity in ("HIGH", "LOW", None)
            ),
            finding("anomalies", resource_name="a"),
            finding("anomalies", NOW - DAY, resource_name="b"),
        ],
    )


def test_workspace_lookup(check):
    check(
        "workspace_lookup", [("w1", "b.example"), ("w2", None)], workspaces=WORKSPACES
    )


def test_rolling_anomalies(spark):
    points = [
        ("a", 8, 1000.0),
        ("a", 7, 8.0),
        ("a", 4, 10.0),
        ("a", 1, 12.0),
        ("a", 0, 30.0),
    ]
    points += [
        ("at two", age, value)
        for age, value in ((3, 8.0), (2, 12.0), (1, 10.0), (0, 14.0))
    ]
    rows = [(name, TODAY - age * DAY, value) for name, age, value in points]
    series = spark.createDataFrame(rows, "name string, day date, value double")
    anomalies = trends.detect_rolling_anomalies(series, ["name"]).collect()
    assert_same_rows(anomalies, [("a", TODAY, 30.0, 10.0, 10.0, 200.0, "HIGH")])


def test_compare_periods(spark):
    # TODAY is a Thursday, so four days earlier is a Sunday.
    cost_by_age = {-1: 999.0, 0: 30.0, 1: 20.0, 4: 10.0, 7: 15.0, 14: 15.0}
    rows = [("cost", TODAY - age * DAY, value) for age, value in cost_by_age.items()]
    series = spark.createDataFrame(rows, "metric string, day date, value double")
    assert_same_rows(
        trends.compare_periods(series, NOW, ["cost"]).collect(),
        [
            ("day_over_day", "cost", 30.0, 20.0, 50.0),
            ("week_over_week", "cost", 20.0, 15.0, 100 / 3),
            ("today_vs_week", "cost", 30.0, 15.0, 100.0),
            ("weekday_vs_weekend", "cost", 20.0, 10.0, 100.0),
        ],
    )


def test_performance_vs_baseline(check):
    check(
        "performance_vs_baseline",
        [
            ("chat", 3, 300.0, 33.33, 100.0, 0.0, 2 / 24, 200.0, 3350.0),
            (None, 1, 100.0, 0.0, None, None, 0.0, None, None),
        ],
        requests=[
            request(NOW - HOUR, latency=400, status=500),
            request(latency=200),
            request(latency=None),
            request(just_before(HOUR)),
            request(NOW - DAY),
            request(just_before(DAY)),
            request(endpoint=None),
            request(LATER),
        ],
    )


def test_throughput_profile(check):
    timestamps = [
        NOW - DAY,
        NOW - HOUR,
        NOW - HOUR + MINUTE - MICROSECOND,
        NOW - MINUTE,
        NOW,
        NOW,
        LATER,
    ]
    expected = [("chat", 6, 6 / 1440, 4, NOW - HOUR, 2, NOW - DAY, 1)]
    check("throughput_profile", expected, requests=list(map(request, timestamps)))


def test_daily_quality(check):
    check(
        "daily_quality",
        [
            (TODAY, "chat", 3, 33.3333, 20.0, 29.0),
            (TODAY - DAY, "chat", 1, 0.0, None, None),
            (TODAY - 14 * DAY, "chat", 1, 0.0, 100.0, 100.0),
        ],
        requests=[
            request(midnight(TODAY), latency=10),
            request(latency=30, status=400),
            request(latency=None),
            request(midnight(TODAY) - MICROSECOND, latency=None),
            request(NOW - 2 * WEEK),
            request(just_before(2 * WEEK)),
        ],
    )


def test_eval_score_trend(check):
    batches = [
        (0, 1, 0.9),
        (6, 3, 0.5),
        (6, 6, None),
        (5, 0, 0.1),
        (27, 2, 0.3),
        (28, 2, 0.9),
    ]
    check(
        "eval_score_trend",
        [
            ("chat", TODAY, 10, 0.6, None, None, None),
            ("chat", TODAY - 21 * DAY, 2, 0.3, None, None, None),
        ],
        quality_scores=[
            {
                "endpoint_name": "chat",
                "eval_date": midnight(TODAY - age * DAY),
                "eval_count": count,
                "relevance_score": score,
            }
            for age, count, score in batches
        ],
    )


def test_daily_spend_profile(check):
    usage = [(8, 99), (7, 1), (5, 1), (2, 4), (0, 6), (0, -2)]
    expected = [("chat", 4, 5.0, TODAY - 2 * DAY, 8.0, TODAY - 7 * DAY, 2.0, "up")]
    billing = [usage_row(TODAY - age * DAY, n, endpoint="chat") for age, n in usage] + [
        usage_row()
    ]
    check("daily_spend_profile", expected, billing=billing, prices=PRICES)


def test_token_usage_by_model(check):
    tokens = {
        "input_tokens": 300_000,
        "output_tokens": 100_000,
        "total_tokens": 400_000,
    }
    check(
        "token_usage_by_model",
        [
            ("small", 2, 300_000, 100_000, 400_000, 200_000.0, 2.0),
            (None, 1, 0, 0, 0, 0.0, None),
        ],
        requests=[
            request(NOW - WEEK, **tokens),
            request(just_before(WEEK), **tokens),
            request(),
            request(model=None),
        ],
        prices=PRICES,
    )


def test_cost_per_request(check):
    window_start = midnight(TODAY - 7 * DAY)
    check(
        "cost_per_request",
        [("chat", 6.0, 2, 3.0), ("idle", 7.0, 0, None), ("free", None, 1, None)],
        billing=[
            usage_row(quantity=3, endpoint="chat"),
            usage_row(TODAY, 100, "unlisted", "idle"),
            usage_row(),
        ],
        requests=[
            request(window_start),
            request(window_start - MICROSECOND),
            request(),
            request(endpoint="free"),
        ],
        prices=PRICES,
    )


def test_failed_queries(check):
    def make_failed_query(text, timestamp=NOW):
        return query_history_row(
            text, timestamp, execution_status="FAILED", executed_by="u"
        )

    check(
        "failed_queries",
        [("x" * 100, "u", None, 2), *((text, "u", None, 1) for text in "abcdefghi")],
        query_history=[
            make_failed_query("x" * 100 + "1", NOW - DAY),
            make_failed_query("x" * 100 + "2"),
            make_failed_query("k", just_before(DAY)),
            *map(make_failed_query, [None, *"kjihgfedcba"]),
            query_history_row("k", executed_by="u"),
        ],
    )


def test_top_query_users(check):
    check(
        "top_query_users",
        [(None, 2, 30, 9, 30.0), *((user, 1, 10, 5, 10.0) for user in "abcdefghi")],
        query_history=[
            query_history_row(
                at=NOW - DAY, duration=30, executed_by=None, read_bytes=9
            ),
            query_history_row(
                duration=None, executed_by=None, execution_status="RUNNING"
            ),
            query_history_row(at=LATER, executed_by="k", read_bytes=99),
            query_history_row(executed_by="0"),
            *(
                query_history_row(executed_by=user, read_bytes=5)
                for user in "kjihgfedcba"
            ),
        ],
    )


def test_query_cost_by_user(check):
    check(
        "query_cost_by_user",
        [("u", 2, 1, 50.0, 3.0, 1.5), (None, 1, 0, 0.0, 0.0, 0.0)],
        query_history=[
            query_history_row(at=NOW - WEEK, duration=30_000, executed_by="u"),
            query_history_row(at=just_before(WEEK), executed_by="u"),
            query_history_row(
                duration=None, executed_by="u", execution_status="FAILED"
            ),
            query_history_row(duration=None, executed_by=None),
        ],
    )


def test_suspicious_ips(check):
    failures = [
        event(at=NOW - 2 * DAY, status=400, ip=str(n))
        for n in (5, 6, 10)
        for _ in range(n)
    ]
    check(
        "suspicious_ips",
        [("5", 5, 1, 1, "LOW"), ("6", 6, 0, 0, "MEDIUM"), ("10", 10, 0, 0, "HIGH")],
        audit_events=[
            *failures,
            event(status=None, ip="5"),
            event("Login", status=401, ip="5"),
            event(at=just_before(2 * DAY), status=401, ip="5"),
            event(status=401, ip=None),
        ],
    )


def test_user_activity(check):
    check(
        "user_activity",
        [
            ("u", "login", 3, 1, 1, NOW - 6 * HOUR, NOW),
            (None, "login", 1, 0, 0, NOW, NOW),
        ],
        audit_events=[
            event(at=NOW - 6 * HOUR, user="u", status=403),
            event(user="u"),
            event(user="u", ip=None),
            event(at=just_before(6 * HOUR), user="u"),
            event(user=None, status=None, ip=None),
        ],
    )


def test_action_volume_vs_baseline(check):
    baseline_times = [*[just_before(DAY)] * 6, NOW - 8 * DAY, just_before(8 * DAY)]
    check(
        "action_volume_vs_baseline",
        [
            ("accounts", "doubled", 2, 1.0, 2.0, False),
            ("accounts", "tripled", 3, 1.0, 3.0, True),
            ("accounts", "new", 1, 0.0, None, True),
        ],
        audit_events=[
            *(event("doubled", ts) for ts in [*baseline_times, NOW - DAY, NOW]),
            *(event("tripled", ts) for ts in [*baseline_times, NOW - DAY, NOW, NOW]),
            event("new"),
        ],
    )


def test_last_hour_digest(check):
    check(
        "last_hour_digest",
        [(2, 1, 0.5, 100.0, 1.0, 5, "a", 2, 1, 1, 0)],
        requests=[
            request(NOW - HOUR, status=400, total_tokens=200_000),
            request(just_before(HOUR)),
            request(latency=None, model="unpriced", total_tokens=7),
        ],
        audit_events=[event(status=401, ip=ip) for ip in ("b", "a", None, None, None)]
        + [event(ip="b")],
        query_history=[
            query_history_row(duration=30_000),
            query_history_row(duration=30_001),
        ],
        past_findings=[
            *(
                finding("anomalies", ts)
                for ts in (NOW, NOW - HOUR, just_before(2 * HOUR))
            ),
            *(finding("security", ts) for ts in (NOW, NOW - 2 * HOUR)),
        ],
        prices=PRICES,
    )


def test_deployment_impact(check):
    times = [
        NOW - 5 * HOUR,
        NOW - 170 * MINUTE,
        NOW - 170 * MINUTE,
        NOW - 160 * MINUTE,
        NOW,
        NOW + HOUR,
    ]
    deployments = [
        {
            "deployment_id": deployment_id,
            "endpoint_name": "chat",
            "deployed_at": deployed_at,
        }
        for deployment_id, deployed_at in enumerate([*times, None])
    ]
    check(
        "deployment_impact",
        [
            (
                0,
                "chat",
                times[0],
                None,
                None,
                None,
                10,
                100.0,
                None,
                0.0,
                None,
                None,
                "unknown",
            ),
            (
                1,
                "chat",
                times[1],
                None,
                None,
                0,
                0,
                None,
                None,
                None,
                None,
                None,
                "unknown",
            ),
            (
                2,
                "chat",
                times[2],
                None,
                None,
                1,
                10,
                100.0,
                4.0,
                0.0,
                None,
                None,
                "unknown",
            ),
            (3, "chat", times[3], None, None, 2, 10, 150.0, 5.0, 0.0, 50.0, 25.0, "ok"),
            (
                4,
                "chat",
                times[4],
                None,
                None,
                3,
                10,
                150.0,
                None,
                1.0,
                0.0,
                None,
                "regressed",
            ),
            (
                5,
                "chat",
                times[5],
                None,
                None,
                4,
                10,
                600.0,
                None,
                0.0,
                300.0,
                None,
                "roll_back",
            ),
        ],
        deployments=deployments * 2,
        requests=10
        * [
            request(NOW - DAY),
            request(times[1] - MICROSECOND),
            request(times[2], input_tokens=4),
            request(NOW - HOUR, latency=150, input_tokens=5),
            request(latency=150, status=500),
            request(NOW + WEEK, latency=600),
        ],
    )
