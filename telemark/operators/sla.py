"""Evaluation of serving metrics against service level agreement (SLA) thresholds."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.grades import first_match
from telemark.functions.measures import clamp, exceeds, percent, share
from telemark.functions.periods import HOUR, filter_lookback, shift_time
from telemark.operators.facts import (
    REQUEST_SUM_COLUMNS,
    TOKEN_SUM_COLUMNS,
    mean_latency,
    build_request_facts,
)
from telemark.operators.serving import (
    ENDPOINT_MODEL_KEYS,
    with_hour_start,
    compute_histogram_metrics,
)
from telemark.plans.stacking import explode_variants
from telemark.plans.tally import Tally
from telemark.plans.timelines import sessionize_intervals


@dataclass(frozen=True)
class SlaThresholds:
    """SLA thresholds. The last two apply only to the dashboard's live status."""

    avg_latency_ms: float = 1000
    p95_latency_ms: float = 2000
    error_rate_pct: float = 5
    critical_latency_ms: float = 2000
    warning_error_rate_pct: float = 2


STANDARD_SLA = SlaThresholds()


def with_sla_status(metrics: DataFrame, sla: SlaThresholds = STANDARD_SLA) -> DataFrame:
    """Add the monitor's `sla_status`: CRITICAL on high error rate, WARNING on high mean latency."""
    rules = {
        "CRITICAL": exceeds("error_rate", sla.error_rate_pct / 100),
        "WARNING": exceeds("avg_latency_ms", sla.avg_latency_ms),
    }
    return metrics.withColumn("sla_status", first_match(rules, "HEALTHY"))


def live_status_conditions(
    latency: Column, error_rate: Column, sla: SlaThresholds = STANDARD_SLA
) -> dict[str, Column]:
    """Return the dashboard's CRITICAL and WARNING conditions. Expects unrounded values."""
    return {
        "CRITICAL": exceeds(latency, sla.critical_latency_ms)
        | exceeds(error_rate, sla.error_rate_pct / 100),
        "WARNING": exceeds(latency, sla.avg_latency_ms)
        | exceeds(error_rate, sla.warning_error_rate_pct / 100),
    }


def compute_live_sla_status(
    requests: DataFrame, as_of: datetime, sla: SlaThresholds = STANDARD_SLA
) -> DataFrame:
    """Compute the last hour's latency, error rate and live status per endpoint and workspace."""
    endpoint_agg = Tally(by=("endpoint_name", "workspace_id"), sums=REQUEST_SUM_COLUMNS)
    error_rate = share("error_count", "request_count")
    return endpoint_agg(
        build_request_facts(filter_lookback(requests, "event_time", as_of, HOUR))
    ).select(
        *endpoint_agg.by,
        mean_latency().alias("avg_latency_ms"),
        F.round(error_rate, 4).alias("error_rate"),
        first_match(
            live_status_conditions(mean_latency(), error_rate, sla), "HEALTHY"
        ).alias("sla_status"),
    )


def detect_sla_violations(
    metrics: DataFrame, sla: SlaThresholds = STANDARD_SLA
) -> DataFrame:
    """Return one row per endpoint, model and metric that meets or exceeds its SLA threshold.

    `metrics` is the output of `compute_endpoint_metrics`.
    """
    return _find_breaches(metrics, sla).select(
        *ENDPOINT_MODEL_KEYS, "metric", "current_value", "threshold", "severity"
    )


def find_sla_breach_periods(
    requests: DataFrame, sla: SlaThresholds = STANDARD_SLA
) -> DataFrame:
    """Find periods of consecutive hours in breach of the SLA, per endpoint and metric.

    Of the latencies below the p95 threshold, only the maximum can affect a breaching percentile.
    Collapsing them into one bucket at that value shrinks the histograms without changing results.
    """
    episode_keys = ("endpoint_name", "metric")
    hourly_keys = ("endpoint_name", "hour_start")
    hourly_agg = Tally(
        hourly_keys,
        sums=(*REQUEST_SUM_COLUMNS, *TOKEN_SUM_COLUMNS),
        greatest=("latency_ms",),
    )
    latency_bucket = clamp(F.col("latency_ms"), sla.p95_latency_ms - 1, math.inf)
    histogram = hourly_agg(
        with_hour_start(build_request_facts(requests)), [latency_bucket]
    )
    hourly_breaches = _find_breaches(
        compute_histogram_metrics(histogram, hourly_keys, percentiles=[95]), sla
    )
    episodes = sessionize_intervals(
        hourly_breaches, episode_keys, "hour_start", "hour_start", gap=HOUR
    )
    return (
        episodes.groupBy(*episode_keys, "episode")
        .agg(
            F.min("hour_start").alias("episode_start"),
            shift_time(F.max("hour_start"), HOUR).alias("episode_end"),
            F.count("*").alias("duration_hours"),
            F.max("current_value").alias("worst_value"),
            F.sum("request_count").alias("request_count"),
        )
        .drop("episode")
    )


def _find_breaches(metrics: DataFrame, sla: SlaThresholds) -> DataFrame:
    def build_check(
        value: Column, threshold: float, severity: str
    ) -> dict[str, Column]:
        return {
            "current_value": value,
            "threshold": F.lit(float(threshold)),
            "severity": F.lit(severity),
        }

    error_pct = percent("error_count", "request_count", places=2)
    threshold_checks = explode_variants(
        "metric",
        {
            "avg_latency_ms": build_check(
                F.col("avg_latency_ms"), sla.avg_latency_ms, "HIGH"
            ),
            "p95_latency_ms": build_check(
                F.col("p95_latency_ms"), sla.p95_latency_ms, "HIGH"
            ),
            "error_rate_pct": build_check(error_pct, sla.error_rate_pct, "CRITICAL"),
        },
    )
    return metrics.select("*", threshold_checks).filter(
        ~exceeds("threshold", "current_value")
    )
