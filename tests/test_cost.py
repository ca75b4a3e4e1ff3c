"""Edge case tests for usage, spend and savings calculations."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from telemark.functions.periods import DAY, MINUTE
from telemark.operators import savings, spend
from telemark.operators.usage import build_cost_findings, compare_usage_week_over_week
from tests.support import (
    NOW,
    TODAY,
    assert_same_rows,
    make_df,
    request,
    query_history_row,
    usage_row,
    values,
)


@pytest.fixture
def prices():
    items = [
        ("gpu", "sku", "2"),
        ("dust", "sku", "0.000001"),
        ("small", "model", "1"),
        ("large", "model", "9"),
        ("cpu", "model", "100"),
    ]
    return make_df(
        "prices",
        (
            {"item_name": name, "item_kind": kind, "unit_price": Decimal(price)}
            for name, kind, price in items
        ),
    )


def test_current_week_spans_eight_days_unless_equal_periods():
    usage_by_age = {-1: 1, 0: 2, 7: 4, 8: 8, 14: 16, 15: 32}
    billing = make_df(
        "billing",
        (
            usage_row(TODAY - age * DAY, quantity)
            for age, quantity in usage_by_age.items()
        ),
    )
    usage_columns = ("current_dbus", "previous_dbus")
    assert values(compare_usage_week_over_week(billing, NOW), *usage_columns) == [
        (6, 24)
    ]
    assert values(
        compare_usage_week_over_week(billing, NOW, equal_periods=True), *usage_columns
    ) == [(4, 24)]


def test_alerts_only_on_increase_over_50_percent_from_positive_baseline():
    weekly_usage_by_sku = {
        "a": ("1.05", "0.7"),
        "b": ("1.050001", "0.7"),
        "c": ("1.050001", -1),
        None: (9, 0),
    }
    billing = make_df(
        "billing",
        (
            usage_row(TODAY - age * DAY, quantity, sku)
            for sku, quantities in weekly_usage_by_sku.items()
            for age, quantity in zip((0, 9), quantities)
        ),
    )
    findings = build_cost_findings(billing, NOW)
    assert values(findings.filter("alert"), "agent_name") == ["ALL", "b"]
    assert values(findings.filter("agent_name = 'ALL'"), "top_spender") == ["b"]


def test_cost_rank_uses_unrounded_cost(prices):
    quantities = {"a": "0.000002", "b": "0.000001", "c": "0.000001", "d": None}
    billing = make_df(
        "billing", (usage_row(TODAY, n, "dust", name) for name, n in quantities.items())
    )
    endpoints = spend.compute_cost_attribution(billing, prices, NOW).filter(
        "level = 'endpoint'"
    )
    assert values(endpoints, "endpoint_name", "cost_rank", "share_pct") == [
        ("a", 1, 50),
        ("b", 2, 25),
        ("c", 2, 25),
        ("d", 4, 0),
    ]


def test_model_price_is_not_applied_to_sku(prices):
    as_of = datetime(2024, 2, 10, tzinfo=UTC)
    billing = make_df("billing", [usage_row(as_of.date(), 1000, "cpu")])
    platform_spend = spend.project_monthly_spend(billing, prices, as_of, 100).filter(
        "scope = 'platform'"
    )
    assert_same_rows(
        platform_spend.collect(), [("platform", None, 70.0, 7.0, 203.0, 70.0, 103.0)]
    )


def test_forecast_extrapolates_linear_trend_and_excludes_today(prices):
    linear_usage = [usage_row(TODAY - age * DAY, 14 - age) for age in range(1, 14)]
    forecast = spend.forecast_cost(
        make_df("billing", [*linear_usage, usage_row(TODAY, 999)]), prices, NOW
    )
    assert_same_rows(
        forecast.filter("scope = 'platform'").drop("scope", "endpoint_name").collect(),
        [
            (TODAY + days_ahead * DAY, 2.0 * (14 + days_ahead), 2.0)
            for days_ahead in range(1, 8)
        ],
    )


def test_cost_is_allocated_by_token_share_and_preserves_total(prices):
    billing = make_df(
        "billing", [usage_row(day, 2, endpoint="chat") for day in (TODAY, TODAY - DAY)]
    )
    requests = make_df(
        "requests",
        [
            request(total_tokens=1),
            request(model="large", total_tokens=3),
            request(model=None, total_tokens=50),
            request(NOW - DAY, total_tokens=0),
        ],
    )
    assert_same_rows(
        spend.allocate_cost_by_agent_and_model(billing, requests, prices).collect(),
        [
            ("chat", "small", 1.0, 1, 1),
            ("chat", "large", 3.0, 3, 1),
            ("chat", None, 4.0, 0, 1),
        ],
    )


def test_estimates_and_ranks_savings_for_each_recommendation_type(prices):
    billing = make_df(
        "billing",
        [
            usage_row(TODAY, 500, endpoint="idle"),
            usage_row(TODAY, 100, endpoint="broken"),
            usage_row(TODAY - DAY, 300, "rising"),
            usage_row(TODAY - 9 * DAY, 100, "rising"),
        ],
    )
    requests = make_df(
        "requests",
        [
            request(endpoint="broken", status=500),
            request(endpoint="broken"),
            request(model="large", total_tokens=2_000_000),
            *(request(total_tokens=1) for _ in range(10)),
        ],
    )
    history = make_df(
        "query_history",
        [
            query_history_row("SELECT * FROM t", duration=40_000, statement_id="wide"),
            query_history_row(
                "SELECT a FROM t", NOW - MINUTE, 70_000, statement_id="first"
            ),
            query_history_row("SELECT a FROM t", NOW, 10_000),
        ],
    )
    recommendations = savings.build_savings_recommendations(
        billing, requests, history, prices, NOW
    )
    assert_same_rows(
        recommendations.drop("recommendation").collect(),
        [
            (1, "stop_idle_endpoint", "idle", 1000.0, None),
            (2, "fix_failing_requests", "broken", 96.0, None),
            (3, "review_usage_rise", "rising", 14.0, None),
            (4, "route_to_cheaper_model", "chat", 8.0, None),
            (5, "rewrite_statement", "SELECT * FROM t", 2.0, "wide"),
            (6, "cache_statement", "SELECT a FROM t", 1.0, "first"),
        ],
    )


def test_recommendations_distinguish_statements_with_same_prefix_and_count_idle_days(
    prices,
):
    comment = f"/* {'x' * 200} */"
    history = make_df(
        "query_history",
        [
            query_history_row(
                f"{comment} SELECT * FROM {table}",
                NOW - age * DAY,
                duration_ms,
                statement_id=f"s{age}",
            )
            for age, (table, duration_ms) in enumerate(
                [("a", 10_000), ("a", 30_000), ("b", 20_000)]
            )
        ],
    )
    billing = make_df(
        "billing", [usage_row(TODAY - age * DAY, endpoint="idle") for age in (0, 0, 3)]
    )
    recommendations = savings.build_savings_recommendations(
        billing, make_df("requests"), history, prices, NOW
    )
    assert_same_rows(
        recommendations.select(
            "position", "target", "statement_id", "estimated_saving"
        ).collect(),
        [
            (1, "idle", None, 6.0),
            (2, f"{comment} SELECT * FROM a", "s0", 2.0),
            (3, f"{comment} SELECT * FROM b", "s2", 1.0),
        ],
    )
    assert (
        "billed on 2 day(s)"
        in recommendations.filter("position = 1").first().recommendation
    )
