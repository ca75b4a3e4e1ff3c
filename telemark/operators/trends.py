"""Telemetry trends: daily time series, period comparisons and cost spike attribution."""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from telemark.functions.grades import first_match
from telemark.functions.measures import (
    exceeds,
    null_to_zero,
    percent,
    percent_change,
    share,
    nan_to_null,
)
from telemark.functions.periods import date_before, utc_date
from telemark.operators import anomalies
from telemark.operators.facts import (
    REQUEST_SUM_COLUMNS,
    mean_latency,
    build_request_facts,
    build_usage_facts,
)
from telemark.operators.usage import FLAT_RATE
from telemark.plans.ordering import desc_sort_keys, top_n_with_row_number
from telemark.plans.stacking import explode_variants, union_by_name
from telemark.plans.tally import Tally

PLATFORM_METRICS = (
    "cost",
    "requests",
    "latency",
    "error_rate",
    "quality",
    "security",
    "anomalies",
)
# Round daily values before comparing them so that summation order doesn't affect the result.
_DECIMAL_PLACES = 6
_SPIKE_KEYS = ["sku_name", "usage_date"]
_CONSUMER_KEYS = ["workspace_id", "endpoint_name"]


def compute_daily_metrics(
    billing: DataFrame,
    requests: DataFrame,
    quality_scores: DataFrame,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute daily cost, latency, error_rate, throughput, tokens and quality in long format.

    Returns one `value` per day and metric. Cost is in billing units. Days without a value are
    omitted.
    """

    def unpivot_metrics(daily_df: DataFrame, **metrics: Column) -> DataFrame:
        values = {
            name: {"value": value.cast("double")} for name, value in metrics.items()
        }
        return daily_df.select(*per, "day", explode_variants("metric", values))

    usage_agg = Tally(tuple(per), sums=("total_dbus",))
    request_agg = Tally(tuple(per), sums=(*REQUEST_SUM_COLUMNS, "total_tokens"))
    daily_quality = quality_scores.groupBy(
        *per, utc_date("eval_date").alias("day")
    ).agg(F.avg(nan_to_null("overall_score")).alias("score"))
    series = union_by_name(
        [
            unpivot_metrics(
                usage_agg(
                    build_usage_facts(billing), [F.col("usage_date").alias("day")]
                ),
                cost=F.col("total_dbus"),
            ),
            unpivot_metrics(
                request_agg(
                    build_request_facts(requests), [utc_date("event_time").alias("day")]
                ),
                latency=mean_latency(),
                error_rate=percent("error_count", "request_count"),
                throughput=F.col("request_count"),
                tokens=F.col("total_tokens"),
            ),
            unpivot_metrics(daily_quality, quality=F.col("score")),
        ]
    )
    return series.dropna(subset=[*per, "day", "value"])


def detect_rolling_anomalies(
    series: DataFrame,
    keys: Sequence[str],
    *,
    days: int = 7,
    z_threshold: float = anomalies.ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Detect outliers in a daily series (`day`, `value`) by z-score against the prior `days`."""
    baseline_window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    )
    scored = anomalies.compute_z_scores(
        series, F.col("value"), F.col("value"), baseline_window, _DECIMAL_PLACES
    )
    deviation = F.round("deviation_pct", _DECIMAL_PLACES)
    severity = first_match(
        {"CRITICAL": deviation > 200, "HIGH": deviation > 100}, "MEDIUM"
    )
    return scored.where(
        F.abs(F.round("z_score", _DECIMAL_PLACES)) > z_threshold
    ).select(
        *keys,
        "day",
        "metric_value",
        "baseline_value",
        "z_score",
        "deviation_pct",
        severity.alias("severity"),
    )


def compute_platform_metrics(
    billing: DataFrame,
    requests: DataFrame,
    quality_scores: DataFrame,
    findings: DataFrame,
) -> DataFrame:
    """Compute `PLATFORM_METRICS` as a daily series, with cost in dollars at the flat rate."""
    metric, value = F.col("metric"), F.col("value")
    daily_metrics = compute_daily_metrics(
        billing, requests, quality_scores
    ).withColumns(
        {
            "metric": F.when(metric == "throughput", "requests").otherwise(metric),
            "value": F.when(metric == "cost", value * float(FLAT_RATE)).otherwise(
                value
            ),
        }
    )
    alert_counts = (
        findings.where(F.col("monitor").isin("security", "anomalies"))
        .groupBy(
            utc_date("run_timestamp").alias("day"), F.col("monitor").alias("metric")
        )
        .agg(F.count("*").cast("double").alias("value"))
    )
    return union_by_name([daily_metrics, alert_counts]).where(
        metric.isin(*PLATFORM_METRICS)
    )


def compare_periods(
    series: DataFrame, as_of: datetime, metrics: Sequence[str] = PLATFORM_METRICS
) -> DataFrame:
    """Compare each metric's daily mean across four pairs of current and reference periods.

    Every metric in `metrics` appears in the output, even if it has no data.
    """
    days_ago = F.datediff(F.lit(date_before(as_of)), "day")
    is_weekend = F.weekday("day") >= 5
    periods = {
        "day_over_day": (days_ago == 0, days_ago == 1),
        "week_over_week": (days_ago.between(0, 6), days_ago.between(7, 13)),
        "today_vs_week": (days_ago == 0, days_ago.between(1, 7)),
        "weekday_vs_weekend": (
            (days_ago >= 0) & ~is_weekend,
            (days_ago >= 0) & is_weekend,
        ),
    }
    modes = explode_variants(
        "mode",
        {
            mode: {
                "now": F.when(is_current, F.col("value")),
                "then": F.when(is_reference, F.col("value")),
            }
            for mode, (is_current, is_reference) in periods.items()
        },
    )
    required_metrics = series.sparkSession.range(1).select(
        F.explode(F.lit(list(metrics))).alias("metric")
    )
    return (
        union_by_name([series, required_metrics])
        .select("metric", modes)
        .groupBy("mode", "metric")
        .agg(
            F.avg("now").alias("current_value"),
            F.avg("then").alias("reference_value"),
            percent_change(F.avg("now"), F.avg("then")).alias("change_pct"),
        )
    )


def find_spike_consumers(billing: DataFrame) -> DataFrame:
    """Find the workspaces and endpoints with above-baseline usage on each day a SKU spiked.

    `scaled_excess` is the excess usage multiplied by the number of baseline days. It avoids
    division, so ties and zeros are exact.
    """

    def baseline_window(*keys: str) -> WindowSpec:
        window = Window.partitionBy("sku_name", *keys).orderBy(
            F.unix_date("usage_date")
        )
        return window.rangeBetween(-anomalies.COST_BASELINE_DAYS, -1)

    daily_consumer_usage = anomalies.SKU_DAILY_AGG(
        anomalies.get_metered_usage(billing), _CONSUMER_KEYS
    )
    spikes = (
        anomalies.score_sku_days(anomalies.SKU_DAILY_AGG(daily_consumer_usage))
        .withColumn("baseline_days", F.count("*").over(baseline_window()))
        .where(exceeds("z_score", anomalies.ANOMALY_Z_THRESHOLD))
        .select(*_SPIKE_KEYS, F.col("baseline_days").cast("decimal(3,0)"))
    )
    baseline_total = null_to_zero(
        F.sum("total_dbus").over(baseline_window(*_CONSUMER_KEYS))
    )
    scaled_excess = F.col("total_dbus") * F.col("baseline_days") - F.col("earlier_dbus")
    return (
        daily_consumer_usage.withColumn("earlier_dbus", baseline_total)
        .join(spikes, _SPIKE_KEYS)
        .withColumn("scaled_excess", scaled_excess)
        .where(F.col("scaled_excess") > 0)
        .withColumn("excess_dbus", share("scaled_excess", "baseline_days"))
    )


def get_top_cost_spike_drivers(billing: DataFrame, *, limit: int = 3) -> DataFrame:
    """Return the top contributors to each spike from `find_spike_consumers`."""
    sort_keys = desc_sort_keys("scaled_excess", *_CONSUMER_KEYS)
    return top_n_with_row_number(
        find_spike_consumers(billing), limit, sort_keys, _SPIKE_KEYS
    ).select(
        *_SPIKE_KEYS,
        "position",
        *_CONSUMER_KEYS,
        F.col("total_dbus").cast("double").alias("driver_dbus"),
        "excess_dbus",
    )


def robust_latency_baseline(
    requests: DataFrame, *, z_threshold: float = 3
) -> DataFrame:
    """Compute each endpoint's baseline hourly latency by sigma clipping until no outliers remain.

    Spark aggregates each endpoint to one value per hour, at most 8,784 a year regardless of
    traffic. Only that small array is clipped in Python, because the number of iterations is not
    known in advance.
    """

    @F.pandas_udf(
        "hours_kept bigint, rounds int, baseline_latency double, baseline_stddev double"
    )
    def sigma_clip_udf(hourly_means: pd.Series) -> pd.DataFrame:
        def sigma_clip(values: np.ndarray) -> tuple:
            iterations = 0
            while len(values) > 1:
                stddev = values.std(ddof=1) if values.max() > values.min() else 0.0
                deviations = np.abs(values - values.mean())
                cutoff = z_threshold * stddev
                inliers = values[
                    (deviations < cutoff) | np.isclose(deviations, cutoff, 1e-12, 0)
                ]
                if stddev == 0 or len(inliers) == len(values):
                    return len(values), iterations, values.mean(), stddev
                values, iterations = inliers, iterations + 1
            return len(values), iterations, values.mean(), None

        columns = ["hours_kept", "rounds", "baseline_latency", "baseline_stddev"]
        return pd.DataFrame(map(sigma_clip, hourly_means), columns=columns)

    hourly_stats = anomalies.ENDPOINT_HOURLY_AGG(
        anomalies.get_endpoint_hour_facts(requests)
    )
    endpoint_latencies = (
        anomalies.filter_hours_by_min_requests(hourly_stats)
        .groupBy("endpoint_name")
        .agg(
            F.count("*").alias("hours_total"),
            F.sort_array(F.collect_list(mean_latency())).alias("hourly_means"),
        )
    )
    baselines = endpoint_latencies.withColumn("settled", sigma_clip_udf("hourly_means"))
    return baselines.select("endpoint_name", "hours_total", "settled.*")
