"""Tests for z-score and threshold anomaly detection, robust baselines and root cause analysis."""

from telemark.functions.periods import DAY, HOUR, MICROSECOND, MINUTE
from telemark.operators import anomalies, root_causes, trends
from telemark.plans.runs import MultiRun
from telemark.sources.telemetry import read_source
from tests.support import (
    NOW,
    TODAY,
    assert_same_rows,
    event,
    make_df,
    request,
    usage_row,
    values,
)


def days(sku, *quantities, **overrides) -> list[dict]:
    """Build one billing row per quantity on consecutive days, ending today."""
    return [
        usage_row(TODAY - age * DAY, n, sku, **overrides)
        for age, n in enumerate(reversed(quantities))
    ]


def make_hourly_requests(hours_ago, latency, rows=5, **overrides) -> list[dict]:
    return [
        request(NOW - hours_ago * HOUR, latency=latency, **overrides)
        for _ in range(rows)
    ]


def test_cost_anomalies_are_two_sided_and_require_baseline_variance():
    billing = make_df(
        "billing",
        [
            *(
                row
                for today_usage in (14, 16, 17, 3)
                for row in days(str(today_usage), 8, 10, 12, today_usage)
            ),
            *days("exactly two", "0.8", "1.0", "1.2", "1.4"),
            *days("flat", *["0.1"] * 7, 99),
            *days("one day", 1, 99),
            *days("zero mean", "0.1", "0.2", "-0.3", 9),
        ],
    )
    result = anomalies.cost_anomalies(billing.repartition(5), NOW)
    assert_same_rows(
        result.select("resource_name", "severity", "deviation_pct").collect(),
        [
            ("16", "MEDIUM", 60.0),
            ("17", "HIGH", 70.0),
            ("3", "HIGH", -70.0),
            ("zero mean", "HIGH", None),
        ],
    )


def test_scores_each_recent_hour_with_enough_requests():
    baseline = (
        make_hourly_requests(48, 80)
        + make_hourly_requests(20, 100)
        + make_hourly_requests(3, 120)
        + make_hourly_requests(10, 9999, rows=4)
        + make_hourly_requests(49, 9999)
    )
    requests = make_df(
        "requests",
        baseline
        + make_hourly_requests(2, 150)
        + make_hourly_requests(1, 999, rows=4)
        + make_hourly_requests(0, 20),
    )
    assert values(
        anomalies.detect_latency_anomalies(requests, NOW), "hour_start", "z_score"
    ) == [
        (NOW - 2 * HOUR, 2.5),
        (NOW, -4),
    ]


def test_multi_run_latency_anomalies_match_single_runs(spark, dirty_folder):
    requests = read_source(spark, "requests", dirty_folder)
    run_times = [NOW, NOW - MICROSECOND, NOW - HOUR + MICROSECOND, NOW - 25 * MINUTE]
    multi_run_df = anomalies.detect_latency_anomalies(
        requests, MultiRun.at(spark, run_times)
    )
    single_run_rows = [
        (t, *row)
        for t in run_times
        for row in values(anomalies.detect_latency_anomalies(requests, t))
    ]
    assert single_run_rows
    assert_same_rows(multi_run_df.collect(), single_run_rows)


def test_audit_volume_and_error_rate_thresholds():
    volumes = (99, 100, 200, 201)
    audit = make_df(
        "audit_events", (event(user=str(n)) for n in volumes for _ in range(n))
    )
    assert values(
        anomalies.detect_audit_volume_anomalies(audit, NOW), "resource_name", "severity"
    ) == [
        ("100", "MEDIUM"),
        ("200", "MEDIUM"),
        ("201", "HIGH"),
    ]
    requests = make_df(
        "requests",
        (
            request(endpoint=str(total), status=500 if n == 0 else 200)
            for total in (20, 19, 10, 9)
            for n in range(total)
        ),
    )
    assert values(
        anomalies.detect_error_rate_anomalies(requests, NOW), "severity", "metric_value"
    ) == [
        ("HIGH", 11.11),
        ("MEDIUM", 5.26),
        ("MEDIUM", 10),
    ]


def test_robust_baseline_iteratively_removes_masked_outliers():
    outliers = [10**power for power in range(3, 15)]
    latencies = [100] * 30 + outliers
    rows = [
        row
        for age, latency in enumerate(latencies)
        for row in make_hourly_requests(age, latency)
    ]
    baselines = trends.robust_latency_baseline(
        make_df("requests", rows + make_hourly_requests(0, 7, endpoint="new"))
    )
    assert values(baselines) == [
        ("chat", 42, 30, 12, 100, 0),
        ("new", 1, 1, 0, 7, None),
    ]


def test_cost_spike_drivers_treat_missing_days_as_zero_usage():
    billing = make_df(
        "billing",
        [
            *days("gpu", 10, 12, 8, 10, workspace_id="steady"),
            *days("gpu", 3, 31, workspace_id="grown"),
            *days("gpu", 30, workspace_id=None),
        ],
    )
    spike_drivers = trends.get_top_cost_spike_drivers(billing)
    assert values(spike_drivers, "position", "workspace_id", "excess_dbus") == [
        (1, "grown", 30),
        (2, None, 30),
    ]


def test_injected_root_causes_rank_first():
    billing = make_df(
        "billing",
        [
            *days("up", 9, 10, 11, 50),
            *days("down", 9, 10, 11, 1),
            *(
                row
                for name in "abc"
                for row in days("served", 9, 10, 11, 50, endpoint=name)
            ),
            *(
                row
                for name in "abc"
                for row in days("shared", 9, 10, 11, 50, workspace_id=name)
            ),
        ],
    )
    requests = [
        *make_hourly_requests(0, 100, endpoint="limited", status=429),
        *(request(NOW, n) for n in "abc"),
    ]
    overrides_by_endpoint = {
        "wordy": {"total_tokens": 900},
        "moved": {"model": "large"},
        "odd": {},
    }
    for endpoint, overrides in overrides_by_endpoint.items():
        defaults = {"endpoint": endpoint, "total_tokens": 100}
        requests += [
            row
            for age in range(3, 48)
            for row in make_hourly_requests(age, 100 + age % 3, **defaults)
        ]
        requests += make_hourly_requests(0, 900, **defaults | overrides)
    audit = make_df(
        "audit_events", (event(status=401, ip=f"192.0.2.{n}") for n in range(100))
    )

    causes = root_causes.rank_root_cause_hypotheses(
        billing, make_df("requests", requests), audit, NOW
    )
    top_causes = causes.filter("position = 1").collect()
    assert {row.resource_name: row.cause for row in top_causes} == {
        "up": "consumer_growth",
        "down": "usage_shortfall",
        "limited": "rate_limiting",
        "wordy": "longer_requests",
        "moved": "model_switch",
        "odd": "unexplained",
        "served": "more_requests",
        "shared": "broad_growth",
        "a@test.example": "failing_automation",
    }
    assert all(row.remedy and 0 <= row.confidence <= 1 for row in top_causes)


def get_top_causes(rows: list[dict]) -> list[tuple]:
    tables = make_df("billing"), make_df("requests", rows), make_df("audit_events")
    causes = root_causes.rank_root_cause_hypotheses(*tables, NOW).filter("position = 1")
    return values(causes, "resource_name", "anomaly_type", "hour_start", "cause")


def test_root_causes_use_anomaly_window_and_endpoint_lifetime():
    def make_uniform_requests(
        endpoint, hours_ago, rows, latency=100, tokens=10, status=200
    ):
        event_times = (
            NOW - hours_ago * HOUR + (n + 0.5) * HOUR / rows for n in range(rows)
        )
        return [
            request(ts, endpoint, latency, status, total_tokens=tokens)
            for ts in event_times
        ]

    young_endpoint_rows = [
        row for age in range(2, 7) for row in make_uniform_requests("young", age, 20)
    ]
    young_endpoint_rows += make_uniform_requests(
        "young", 1, 15, status=503
    ) + make_uniform_requests("young", 1, 5, status=429)
    old_endpoint_rows = [
        row
        for age in range(3, 40)
        for row in make_uniform_requests("old", age, 10, latency=100 + age % 3)
    ]
    old_endpoint_rows += make_uniform_requests(
        "old", 2, 80, latency=900
    ) + make_uniform_requests("old", 1, 10, latency=900, tokens=90)
    future_rows = make_uniform_requests("young", 0, 900) + make_uniform_requests(
        "old", 0, 900
    )
    assert get_top_causes(young_endpoint_rows + old_endpoint_rows + future_rows) == [
        ("old", "latency_spike", NOW - 2 * HOUR, "traffic_surge"),
        ("old", "latency_spike", NOW - HOUR, "longer_requests"),
        ("young", "error_rate_spike", None, "server_faults"),
    ]
