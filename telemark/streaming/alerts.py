"""Append-only alert streams for sinks that don't support updates, such as a queue or a pager.

Each function turns streaming telemetry into a streaming DataFrame that any `writeStream` sink
accepts. A window is emitted once, when the watermark has passed it, and Spark then evicts its
state. Rows delayed beyond `lateness` may be dropped here; the `rollups` tables still count them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.grades import severity_name, severity_rank
from telemark.functions.periods import HOUR, MINUTE, interval
from telemark.operators import anomalies, security, serving, sla
from telemark.operators.facts import build_audit_facts, build_request_facts
from telemark.operators.findings import filter_by_monitor
from telemark.operators.incidents import ALERT_KEYS
from telemark.plans.stacking import union_by_name
from telemark.streaming.rollups import (
    ANOMALY_SLIDE,
    BURST_CHECKS,
    SECURITY_SLIDE,
    SLA_SLIDE,
)

WATERMARK_DELAY = 10 * MINUTE


def sla_alerts(requests: DataFrame, lateness: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Emit the one-hour windows in which an endpoint and model had an unhealthy SLA status."""
    facts = _with_watermark(build_request_facts(requests), lateness)
    windowed = facts.withColumn("window", _sliding_window(HOUR, SLA_SLIDE))
    metrics = serving.compute_histogram_metrics(
        windowed, ["window", *serving.ENDPOINT_MODEL_KEYS]
    )
    return sla.with_sla_status(metrics).filter(F.col("sla_status") != "HEALTHY")


def burst_alerts(audit: DataFrame, lateness: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Emit the windows with a burst of failed logins, new tokens or a single repeated action."""
    events = _with_watermark(audit, lateness)
    counts = []
    for duration, checks in security.group_checks_by_window(BURST_CHECKS).items():
        matches = security.match_events_to_checks(events, checks)
        counts.append(
            security.CHECK_COUNTS_AGG(
                matches, [_sliding_window(duration, SECURITY_SLIDE)]
            )
        )
    return union_by_name(counts).filter(
        security.meets_alert_threshold(BURST_CHECKS, F.col("event_count"))
    )


def error_rate_alerts(
    requests: DataFrame, lateness: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Emit the windows in which an endpoint's error rate spiked."""
    window = _sliding_window(anomalies.ERROR_RATE_WINDOW, ANOMALY_SLIDE)
    errors = anomalies.ENDPOINT_ERRORS_AGG(
        _with_watermark(build_request_facts(requests), lateness), [window]
    )
    return anomalies.filter_error_spikes(errors, ["window"])


def audit_volume_alerts(
    audit: DataFrame, lateness: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Emit the windows in which a user performed one action abnormally often."""
    window = _sliding_window(anomalies.AUDIT_VOLUME_WINDOW, ANOMALY_SLIDE)
    volumes = anomalies.USER_ACTIONS_AGG(
        _with_watermark(build_audit_facts(audit), lateness), [window]
    )
    return anomalies.filter_volume_spikes(volumes, ["window"])


def ended_episodes(
    findings: DataFrame, lateness: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Emit a resolution event for each security alert once scans stop reporting it."""
    alerts = _with_watermark(
        filter_by_monitor(findings, "security"), lateness, "run_timestamp"
    )
    session_window = F.session_window("run_timestamp", interval(security.SCAN_WINDOW))
    return (
        alerts.groupBy(*ALERT_KEYS, session_window)
        .agg(
            F.min("run_timestamp").alias("first_seen"),
            F.max("run_timestamp").alias("last_seen"),
            F.count("*").alias("report_count"),
            severity_name(F.min(severity_rank())).alias("worst_severity"),
        )
        .drop("session_window")
    )


def _with_watermark(
    df: DataFrame, lateness: timedelta, time_col: str = "event_time"
) -> DataFrame:
    return df.withWatermark(time_col, interval(lateness))


def _sliding_window(duration: timedelta, slide: timedelta) -> Column:
    return F.window("event_time", interval(duration), interval(slide))
