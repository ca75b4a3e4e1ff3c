"""Test boundary conditions for serving metrics, SLA checks and quality scores."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from telemark.functions.periods import DAY, HOUR, MICROSECOND, MINUTE
from telemark.operators import evaluations, quality, serving, sla
from telemark.plans.runs import MultiRun
from tests.support import NOW, assert_same_rows, make_df, request, values

LATENCY_COLUMNS = (
    "request_count",
    "avg_latency_ms",
    "p50_latency_ms",
    "p95_latency_ms",
    "p99_latency_ms",
)


def expected_latency_metrics(latencies: list) -> tuple:
    non_null = [latency for latency in latencies if latency is not None]
    metrics = (
        [np.mean(non_null), *np.percentile(non_null, [50, 95, 99])]
        if non_null
        else [None] * 4
    )
    return len(latencies), *(
        None if value is None else float(value) for value in metrics
    )


def make_requests(endpoint, count, error_count=0, **overrides) -> list[dict]:
    return [
        request(endpoint=endpoint, status=500 if n < error_count else 200, **overrides)
        for n in range(count)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.integers(-1, 40), min_size=1, max_size=60))
def test_percentiles_are_exact(latencies):
    requests = make_df("requests", (request(latency=latency) for latency in latencies))
    metrics = serving.compute_endpoint_metrics(requests.repartition(3), NOW).select(
        *LATENCY_COLUMNS
    )
    assert_same_rows(metrics.collect(), [expected_latency_metrics(latencies)])


@pytest.mark.parametrize("is_busy", [False, True])
def test_multi_run_metrics_are_exact_without_shuffling_by_run(
    spark, monkeypatch, many_tasks, is_busy
):
    if is_busy:
        monkeypatch.setattr("telemark.plans.runs.MAX_GATHERED_ROWS", 0)
    rng = random.Random(2)
    rows = [
        request(
            NOW
            - rng.randrange(90) * 15 * MINUTE
            + rng.choice((-1, 0, 1)) * MICROSECOND,
            rng.choice(("busy", "busy", "other", None)),
            rng.choice((None, *range(-1, 20))),
        )
        for _ in range(1500)
    ]
    run_times = [NOW - n * 15 * MINUTE for n in range(80) if n % 7 != 3]

    latencies_by_group = defaultdict(list)
    for run_time, row in product(run_times, rows):
        if run_time - HOUR <= row["event_time"] <= run_time:
            latencies_by_group[run_time, row["endpoint_name"]].append(row["latency_ms"])
    metrics = serving.compute_endpoint_metrics(
        make_df("requests", rows), MultiRun.at(spark, run_times)
    )
    assert_same_rows(
        metrics.select("run_timestamp", "endpoint_name", *LATENCY_COLUMNS).collect(),
        [
            (*group, *expected_latency_metrics(latencies))
            for group, latencies in latencies_by_group.items()
        ],
    )
    plan = metrics._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [
        line for line in plan if "Exchange hash" in line and "run_timestamp" in line
    ]


def test_percentiles_are_exact_for_densely_overlapping_runs(spark):
    rng = random.Random(1)
    edge_case_latencies = (None, -1, 0, 1, 2, 10**12)
    rows = [
        request(
            NOW - rng.randrange(150) * MINUTE,
            rng.choices(("busy", None), (20, 1))[0],
            (
                rng.choice(edge_case_latencies)
                if n % 9 == 0
                else round(rng.lognormvariate(5, 1))
            ),
        )
        for n in range(1500)
    ]
    rows += [request(NOW - n * MINUTE, "untimed", None) for n in range(0, 150, 7)]
    run_times = [NOW - n * MINUTE for n in range(0, 100, 2)]
    runs = MultiRun.at(spark, run_times)
    assert runs.is_dense(HOUR)

    latencies_by_group = defaultdict(list)
    for run_time, row in product(run_times, rows):
        if run_time - HOUR <= row["event_time"] <= run_time:
            latencies_by_group[run_time, row["endpoint_name"]].append(row["latency_ms"])
    metrics = serving.compute_endpoint_metrics(make_df("requests", rows), runs)
    assert_same_rows(
        metrics.select("run_timestamp", "endpoint_name", *LATENCY_COLUMNS).collect(),
        [
            (*group, *expected_latency_metrics(latencies))
            for group, latencies in latencies_by_group.items()
        ],
    )


def test_errors_start_at_status_400_and_exclude_null_status():
    requests = make_df(
        "requests", (request(status=code) for code in (399, 400, 499, 500, None))
    )
    metrics = serving.compute_endpoint_metrics(requests, NOW)
    assert values(metrics, "error_count", "error_rate") == [(3, 0.6)]
    assert values(serving.compute_error_breakdown(requests, NOW), "error_class") == [
        "4xx",
        "4xx",
        "5xx",
    ]


def test_sla_status_uses_rounded_metrics_in_monitor_but_not_dashboard():
    requests = make_df(
        "requests",
        [
            *make_requests("2%", 50, 1),
            *make_requests("5%", 20, 1),
            *make_requests("5.004%", 1199, 60),
            *make_requests("at 1000", 1, latency=1000),
            *make_requests("at 2000", 1, latency=2000),
            *make_requests("untimed", 1, latency=None),
        ],
    )
    metrics = serving.compute_endpoint_metrics(requests, NOW)
    assert dict(
        values(sla.with_sla_status(metrics), "endpoint_name", "sla_status")
    ) == {
        "2%": "HEALTHY",
        "5%": "HEALTHY",
        "5.004%": "HEALTHY",
        "at 1000": "HEALTHY",
        "at 2000": "WARNING",
        "untimed": "HEALTHY",
    }
    assert dict(
        values(
            sla.compute_live_sla_status(requests, NOW), "endpoint_name", "sla_status"
        )
    ) == {
        "2%": "HEALTHY",
        "5%": "WARNING",
        "5.004%": "CRITICAL",
        "at 1000": "HEALTHY",
        "at 2000": "WARNING",
        "untimed": "HEALTHY",
    }
    assert values(sla.detect_sla_violations(metrics), "endpoint_name", "metric") == [
        ("5%", "error_rate_pct"),
        ("5.004%", "error_rate_pct"),
        ("at 1000", "avg_latency_ms"),
        ("at 2000", "avg_latency_ms"),
        ("at 2000", "p95_latency_ms"),
    ]


def test_hour_without_requests_ends_sla_breach_period():
    latency_by_hour = {0: 1000, 1: 1500, 3: 1200, 4: 999, 5: 1100}
    requests = make_df(
        "requests",
        (request(NOW + n * HOUR, latency=ms) for n, ms in latency_by_hour.items()),
    )
    assert values(
        sla.find_sla_breach_periods(requests),
        "episode_start",
        "episode_end",
        "worst_value",
    ) == [
        (NOW, NOW + 2 * HOUR, 1500),
        (NOW + 3 * HOUR, NOW + 4 * HOUR, 1200),
        (NOW + 5 * HOUR, NOW + 6 * HOUR, 1100),
    ]


def test_uptime_target_allows_one_minute_of_downtime_per_thousand():
    requests = make_df(
        "requests",
        (
            request(NOW - n * MINUTE, str(minutes), status=503 if n == 0 else 404)
            for minutes in (999, 1000)
            for n in range(minutes)
        ),
    )
    uptime = serving.compute_endpoint_uptime(requests, NOW)
    assert values(uptime, "active_minutes", "meets_target") == [
        (999, False),
        (1000, True),
    ]


def test_quality_drift_requires_increase_above_50_percent():
    baseline_time = NOW - 8 * DAY
    requests = make_df(
        "requests",
        [
            *make_requests("by half", 2000, 21),
            *make_requests("by half", 1000, 7, at=baseline_time),
            *make_requests("from zero", 10, 1),
            *make_requests("from zero", 1, at=baseline_time),
            *make_requests(None, 10, latency=151),
            *make_requests(None, 1, at=baseline_time),
            *make_requests("new", 10, 5),
            *make_requests("too few", 9, 9),
            *make_requests("too few", 1, at=baseline_time),
        ],
    )
    weekly_metrics = quality.quality_signals(requests, NOW), quality.quality_baseline(
        requests, NOW
    )
    assert_same_rows(
        quality.detect_quality_drift(*weekly_metrics)
        .select("endpoint_name", "metric", "change_pct")
        .collect(),
        [("from zero", "error_rate_pct", None), (None, "avg_latency", 51.0)],
    )
    assert dict(
        values(
            quality.build_quality_findings(*weekly_metrics),
            "endpoint_name",
            "drift_detected",
        )
    ) == {
        "by half": False,
        "from zero": True,
        None: True,
        "new": False,
    }


def test_scores_stay_between_zero_and_one():
    requests = make_df(
        "requests",
        [
            *make_requests("failing", 10, 10),
            *make_requests("failing", 1, 1, latency=9000),
            *make_requests("instant", 20, 1, latency=0),
            *make_requests("untimed", 10, latency=None),
        ],
    )
    scores = quality.with_composite_quality_score(
        quality.quality_signals(requests, NOW)
    )
    assert values(scores, "endpoint_name", "overall_score", "status") == [
        ("failing", 0, "degraded"),
        ("instant", 0.95, "acceptable"),
        ("untimed", 1, "good"),
    ]


def test_eval_scores_ignore_nan_and_tolerate_exactly_10_percent_drop():
    def make_eval_row(age, count, relevance, default_score):
        scores = dict.fromkeys(
            ("faithfulness", "safety", "coherence", "overall"), default_score
        )
        scores["relevance"] = relevance
        row = {f"{name}_score": score for name, score in scores.items()}
        return row | {
            "eval_date": NOW - age * DAY,
            "endpoint_name": "chat",
            "eval_count": count,
        }

    scores = make_df(
        "quality_scores",
        [
            make_eval_row(8, 1, 1.0, 1.0),
            make_eval_row(0, 3, 0.89, 0.9),
            make_eval_row(1, 1, float("nan"), float("nan")),
        ],
    )
    drifted_scores = evaluations.compute_eval_score_drift(scores, NOW).filter("retrain")
    assert values(drifted_scores, "dimension") == ["relevance"]
    scorecard = evaluations.build_eval_scorecard(scores, NOW)
    assert values(scorecard, "pass_rate", "status", "safety_ok") == [
        (0.75, "ACCEPTABLE", False)
    ]
