"""Incrementally maintained table definitions. Each applies the same rules as its batch operator."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.measures import percent
from telemark.functions.periods import DAY, HOUR, MINUTE, floor_time, interval
from telemark.operators import anomalies, incidents, security, serving, sla
from telemark.operators.facts import (
    DAILY_USAGE_AGG,
    build_audit_facts,
    build_request_facts,
    build_usage_facts,
)
from telemark.operators.findings import filter_by_monitor
from telemark.operators.serving import ENDPOINT_MODEL_KEYS
from telemark.plans.stacking import union_by_name
from telemark.plans.tally import Tally
from telemark.sources.telemetry import Inputs
from telemark.streaming.rollup import Rollup

# Window slide durations, each matching the run interval of the corresponding monitor.
SLA_SLIDE = 15 * MINUTE
SECURITY_SLIDE = 5 * MINUTE
ANOMALY_SLIDE = 10 * MINUTE

BURST_CHECKS = (security.FAILED_LOGINS, security.TOKEN_BURST, security.HIGH_VOLUME)


def _assign_panes(facts: DataFrame, slide: timedelta) -> DataFrame:
    """Assign each row to a tumbling pane, so it is stored once rather than per sliding window."""
    return facts.withColumn("pane", floor_time("event_time", slide))


def _assign_windows(
    panes: DataFrame, duration: timedelta, slide: timedelta
) -> DataFrame:
    window = F.window("pane", interval(duration), interval(slide))
    return panes.withColumn("window_start", window["start"])


def _aggregate_candidate_windows(
    panes: DataFrame,
    aggregate: Tally,
    duration: timedelta,
    slide: timedelta,
    alarming: Column,
) -> DataFrame:
    """Aggregate by sliding window, only for groups with a pane that satisfies `alarming`.

    A window can only reach a threshold if one of its panes reaches its share of that threshold, so
    other groups are pruned before being exploded into windows. Each group has one row per pane.
    """
    is_candidate = F.bool_or(alarming).over(Window.partitionBy(*aggregate.by))
    candidates = (
        aggregate(panes, ["pane"]).withColumn("watched", is_candidate).filter("watched")
    )
    return aggregate(_assign_windows(candidates, duration, slide), ["window_start"])


def _current_value() -> Column:
    return F.col("metric_value").alias("current_value")


def _compute_sla_windows(panes: DataFrame) -> DataFrame:
    # Co-locate adjacent panes so that most windows are fully aggregated before the shuffle.
    repartitioned = panes.repartition(
        *ENDPOINT_MODEL_KEYS, floor_time("pane", 6 * HOUR)
    )
    histogram = _assign_windows(repartitioned, HOUR, SLA_SLIDE)
    metrics = serving.compute_histogram_metrics(
        histogram, ["window_start", *ENDPOINT_MODEL_KEYS]
    )
    return sla.with_sla_status(metrics).select(
        "window_start",
        *ENDPOINT_MODEL_KEYS,
        "request_count",
        "error_rate",
        "avg_latency_ms",
        "p95_latency_ms",
        "total_tokens",
        "sla_status",
    )


def _detect_security_bursts(panes: DataFrame) -> DataFrame:
    windows = []
    for duration, checks in security.group_checks_by_window(BURST_CHECKS).items():
        check_panes = panes.filter(
            F.col("alert_type").isin([check.alert_type for check in checks])
        )
        is_candidate = security.meets_alert_threshold(
            BURST_CHECKS, F.col("event_count") * (duration // SECURITY_SLIDE)
        )
        windows.append(
            _aggregate_candidate_windows(
                check_panes,
                security.CHECK_COUNTS_AGG,
                duration,
                SECURITY_SLIDE,
                is_candidate,
            )
        )
    return (
        union_by_name(windows)
        .filter(security.meets_alert_threshold(BURST_CHECKS, F.col("event_count")))
        .select(
            "alert_type",
            "window_start",
            "user_email",
            *security.GROUPING_COLUMNS,
            "event_count",
            "first_time",
            "last_time",
        )
    )


def _build_threshold_facts(inputs: Inputs) -> DataFrame:
    facts = union_by_name(
        [
            build_request_facts(inputs["requests"]).select(
                "event_time", *anomalies.ENDPOINT_ERRORS_AGG.columns
            ),
            build_audit_facts(inputs["audit_events"]).select(
                "event_time", *anomalies.USER_ACTIONS_AGG.columns
            ),
        ]
    )
    return _assign_panes(facts, ANOMALY_SLIDE)


def _detect_threshold_anomalies(panes: DataFrame) -> DataFrame:
    errors = _aggregate_candidate_windows(
        panes.filter("request_count > 0"),
        anomalies.ENDPOINT_ERRORS_AGG,
        anomalies.ERROR_RATE_WINDOW,
        ANOMALY_SLIDE,
        alarming=percent("error_count", "request_count")
        >= anomalies.ERROR_RATE_THRESHOLD_PCT,
    )
    panes_per_window = anomalies.AUDIT_VOLUME_WINDOW // ANOMALY_SLIDE
    volumes = _aggregate_candidate_windows(
        panes.filter("event_count > 0"),
        anomalies.USER_ACTIONS_AGG,
        anomalies.AUDIT_VOLUME_WINDOW,
        ANOMALY_SLIDE,
        alarming=F.col("event_count") * panes_per_window
        >= anomalies.AUDIT_VOLUME_THRESHOLD,
    )
    keys = ["window_start"]
    spikes = union_by_name(
        [
            anomalies.filter_error_spikes(errors, keys),
            anomalies.filter_volume_spikes(volumes, keys),
        ]
    )
    return spikes.select(
        "anomaly_type",
        *keys,
        "resource_name",
        "action_name",
        _current_value(),
        "row_count",
    )


def _compute_usage_totals(days: DataFrame) -> DataFrame:
    return DAILY_USAGE_AGG(days).withColumn(
        "total_dbus", F.col("total_dbus").cast("double")
    )


def _detect_cost_outliers(days: DataFrame) -> DataFrame:
    return anomalies.filter_outliers(
        anomalies.score_sku_days(anomalies.SKU_DAILY_AGG(days))
    ).select(
        "sku_name",
        "usage_date",
        _current_value(),
        "baseline_value",
        F.col("baseline_stddev").alias("std_dbus"),
        "z_score",
        "deviation_pct",
        "severity",
    )


def _detect_latency_outliers(hours: DataFrame) -> DataFrame:
    scored = anomalies.score_endpoint_hours(anomalies.ENDPOINT_HOURLY_AGG(hours))
    return anomalies.filter_outliers(scored).select(
        "endpoint_name",
        "hour_start",
        _current_value(),
        "baseline_value",
        "z_score",
        "deviation_pct",
        "severity",
    )


ENDPOINT_SLA = Rollup(
    "endpoint_sla",
    facts=lambda inputs: _assign_panes(
        build_request_facts(inputs["requests"]), SLA_SLIDE
    ),
    tally=serving.MODEL_HISTOGRAM_AGG.per("pane"),
    bucket="pane",
    publish=_compute_sla_windows,
    dated_by="window_start",
    looks_ahead=HOUR,
    subject=ENDPOINT_MODEL_KEYS,
)
SECURITY_BURSTS = Rollup(
    "security_bursts",
    facts=lambda inputs: _assign_panes(
        security.match_events_to_checks(inputs["audit_events"], BURST_CHECKS),
        SECURITY_SLIDE,
    ),
    tally=security.CHECK_COUNTS_AGG.per("pane"),
    bucket="pane",
    publish=_detect_security_bursts,
    dated_by="window_start",
    looks_ahead=HOUR,
    subject=("alert_type", "user_email"),
)
THRESHOLD_ANOMALIES = Rollup(
    "threshold_anomalies",
    facts=_build_threshold_facts,
    tally=Tally(
        by=("pane", *anomalies.ENDPOINT_ERRORS_AGG.by, *anomalies.USER_ACTIONS_AGG.by),
        sums=(*anomalies.ENDPOINT_ERRORS_AGG.sums, *anomalies.USER_ACTIONS_AGG.sums),
    ),
    bucket="pane",
    publish=_detect_threshold_anomalies,
    dated_by="window_start",
    looks_ahead=HOUR,
)
USAGE = Rollup(
    "daily_usage",
    facts=lambda inputs: build_usage_facts(inputs["billing"]),
    tally=DAILY_USAGE_AGG,
    bucket="usage_date",
    publish=_compute_usage_totals,
    dated_by="usage_date",
)
COST_ANOMALIES = Rollup(
    "cost_anomalies",
    facts=lambda inputs: anomalies.get_metered_usage(inputs["billing"]),
    tally=anomalies.SKU_DAILY_AGG,
    bucket="usage_date",
    publish=_detect_cost_outliers,
    dated_by="usage_date",
    looks_back=anomalies.COST_BASELINE_DAYS * DAY,
)
LATENCY_ANOMALIES = Rollup(
    "latency_anomalies",
    facts=lambda inputs: anomalies.get_endpoint_hour_facts(inputs["requests"]),
    tally=anomalies.ENDPOINT_HOURLY_AGG,
    bucket="hour_start",
    publish=_detect_latency_outliers,
    dated_by="hour_start",
    looks_back=anomalies.LATENCY_BASELINE_WINDOW,
)
# An episode can start arbitrarily far back, and a finding shortly after its end extends it.
ALERT_EPISODES = Rollup(
    "alert_episodes",
    facts=lambda inputs: incidents.build_occurrence_facts(
        filter_by_monitor(inputs["past_findings"], "security"), security.SCAN_WINDOW
    ),
    tally=incidents.OCCURRENCES_AGG.per(*incidents.ALERT_KEYS),
    bucket="bucket",
    publish=incidents.alert_episodes,
    dated_by="last_seen",
    looks_back=timedelta.max,
    looks_ahead=security.SCAN_WINDOW,
    as_partials=incidents.as_sightings,
)
SERVING_METRICS = Rollup(
    "serving_metrics",
    facts=lambda inputs: serving.with_hour_start(
        build_request_facts(inputs["requests"])
    ),
    tally=serving.MODEL_HISTOGRAM_AGG.per("hour_start"),
    bucket="hour_start",
    publish=lambda hours: serving.compute_histogram_metrics(
        hours, ["hour_start", *ENDPOINT_MODEL_KEYS]
    ),
    dated_by="hour_start",
    subject=ENDPOINT_MODEL_KEYS,
)
