"""Anomaly detection: z-scores on cost and latency, fixed thresholds on errors and audit volume."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from telemark.functions.grades import first_match, lookup
from telemark.functions.measures import exceeds, is_true, percent, percent_change, share
from telemark.functions.periods import (
    HOUR,
    MINUTE,
    date_before,
    filter_date_range,
    shift_time,
    time_bucket_index,
)
from telemark.operators.facts import (
    build_audit_facts,
    mean_latency,
    build_request_facts,
    build_usage_facts,
)
from telemark.operators.serving import with_hour_start
from telemark.plans.runs import MultiRun, SingleRun, RunSpec, as_runs
from telemark.plans.stacking import union_by_name
from telemark.plans.tally import Tally

ANOMALY_Z_THRESHOLD = 2
HIGH_SEVERITY_Z_THRESHOLD = 3
COST_BASELINE_DAYS = 14
LATENCY_BASELINE_WINDOW = 48 * HOUR
LATENCY_RECENT_WINDOW = 2 * HOUR
MIN_HOURLY_REQUESTS = 5
ERROR_RATE_WINDOW = HOUR
ERROR_RATE_THRESHOLD_PCT = 5
AUDIT_VOLUME_WINDOW = 30 * MINUTE
AUDIT_VOLUME_THRESHOLD = 100

SKU_DAILY_AGG = Tally(by=("sku_name", "usage_date"), sums=("total_dbus",))
ENDPOINT_HOURLY_AGG = Tally(
    by=("endpoint_name", "hour_start"),
    sums=("request_count", "latency_sum", "latency_count"),
)
ENDPOINT_ERRORS_AGG = Tally(
    by=("endpoint_name",), sums=("request_count", "error_count")
)
USER_ACTIONS_AGG = Tally(by=("user_email", "action_name"), sums=("event_count",))

_BASELINE_HOURS = LATENCY_BASELINE_WINDOW // HOUR
_SCORE_COLUMNS = (
    "metric_value",
    "baseline_value",
    "baseline_stddev",
    "z_score",
    "deviation_pct",
    "severity",
)


def compute_z_scores(
    df: DataFrame,
    value: Column,
    baseline: Column,
    window: WindowSpec,
    decimals: int | None = None,
) -> DataFrame:
    """Compute each row's z-score for `value` against the non-null `baseline` values in `window`.

    `z_score` is null unless the baseline has two distinct values, rounded to `decimals` if given.
    This is checked with min and max, as floating-point error can give constants a nonzero stddev.
    """
    comparison_value = baseline if decimals is None else F.round(baseline, decimals)
    has_variance = F.max(comparison_value).over(window) > F.min(comparison_value).over(
        window
    )
    return _with_deviation_metrics(
        df.withColumns(
            {
                "metric_value": value.cast("double"),
                "baseline_value": share(
                    F.sum(baseline).over(window), F.count(baseline).over(window)
                ),
                "baseline_stddev": F.when(
                    has_variance, F.stddev_samp(baseline).over(window)
                ),
            }
        )
    )


def filter_outliers(
    scored: DataFrame, z_threshold: float = ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Keep rows whose absolute z-score exceeds `z_threshold` and assign a severity."""
    abs_z_score = F.abs("z_score")
    severity = first_match(
        {"HIGH": exceeds(abs_z_score, HIGH_SEVERITY_Z_THRESHOLD)}, "MEDIUM"
    )
    # Without `is_true`, Spark infers null checks that recompute every baseline.
    return scored.filter(is_true(exceeds(abs_z_score, z_threshold))).withColumn(
        "severity", severity
    )


def get_metered_usage(billing: DataFrame) -> DataFrame:
    """Return usage facts with a non-null SKU, date and quantity."""
    return build_usage_facts(billing).dropna(
        subset=["sku_name", "usage_date", "total_dbus"]
    )


def get_endpoint_hour_facts(requests: DataFrame) -> DataFrame:
    """Return request facts with an endpoint and an `hour_start`."""
    return with_hour_start(build_request_facts(requests)).filter(
        F.col("endpoint_name").isNotNull()
    )


def filter_hours_by_min_requests(hourly_stats: DataFrame) -> DataFrame:
    """Keep `ENDPOINT_HOURLY_AGG` rows with enough requests for a reliable mean latency."""
    return hourly_stats.filter(
        (F.col("request_count") >= MIN_HOURLY_REQUESTS) & (F.col("latency_count") > 0)
    )


def score_sku_days(daily_usage: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Score `SKU_DAILY_AGG` rows against the SKU's previous two weeks, ignoring missing days."""
    sku_window = Window.partitionBy(*scope, "sku_name").orderBy(
        F.unix_date("usage_date")
    )
    usage = F.col("total_dbus")
    return compute_z_scores(
        daily_usage, usage, usage, sku_window.rangeBetween(-COST_BASELINE_DAYS, -1)
    )


def score_endpoint_hours(hourly_stats: DataFrame) -> DataFrame:
    """Score each `ENDPOINT_HOURLY_AGG` row as a scan at the end of that hour would."""
    endpoint_window = Window.partitionBy("endpoint_name").orderBy(
        time_bucket_index("hour_start", HOUR)
    )
    baseline_window = endpoint_window.rangeBetween(
        1 - _BASELINE_HOURS, -(LATENCY_RECENT_WINDOW // HOUR)
    )
    return compute_z_scores(
        filter_hours_by_min_requests(hourly_stats),
        mean_latency(),
        mean_latency(),
        baseline_window,
    )


def cost_anomalies(
    billing: DataFrame, run_spec: RunSpec, *, z_threshold: float = ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Detect SKUs whose usage on the run date is an outlier against their previous two weeks."""
    runs = as_runs(run_spec)
    start_date = date_before(runs.first, COST_BASELINE_DAYS)
    end_date = date_before(runs.last)
    daily_usage = SKU_DAILY_AGG(
        filter_date_range(
            get_metered_usage(billing), "usage_date", start_date, end_date
        ),
        runs.scope,
    )
    outliers = filter_outliers(score_sku_days(daily_usage, runs.scope), z_threshold)
    return runs.on_date(outliers, "usage_date").select(
        *runs.keys, *_anomaly_key_columns("cost_spike", "sku_name"), *_SCORE_COLUMNS
    )


def detect_latency_anomalies(
    requests: DataFrame, run_spec: RunSpec, *, z_threshold: float = ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Detect recent hours whose mean latency is an outlier against the endpoint's last two days."""
    runs = as_runs(run_spec)
    recent_start = shift_time(runs.time, -LATENCY_RECENT_WINDOW)
    baseline_hours = F.filter("hours", lambda hour: hour["hour_start"] < recent_start)
    endpoints = _build_latency_histories(
        get_endpoint_hour_facts(requests), runs
    ).withColumns(
        {
            "recent": F.filter(
                "hours", lambda hour: hour["hour_start"] >= recent_start
            ),
            "earlier": F.sort_array(baseline_hours["metric_value"]),
        }
    )

    def sum_baseline(transform: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "earlier", F.lit(0.0), lambda acc, value: acc + transform(value)
        )

    sum_of_squares = sum_baseline(lambda value: (value - F.col("baseline_value")) ** 2)
    has_variance = F.array_max("earlier") > F.array_min("earlier")
    count = F.size("earlier")
    recent_hours = (
        endpoints.withColumn(
            "baseline_value", share(sum_baseline(lambda value: value), count)
        )
        .withColumn(
            "baseline_stddev",
            F.when(has_variance, F.sqrt(share(sum_of_squares, count - 1))),
        )
        .select("*", F.inline("recent"))
    )
    return filter_outliers(_with_deviation_metrics(recent_hours), z_threshold).select(
        *runs.keys,
        *_anomaly_key_columns("latency_spike", "endpoint_name"),
        "hour_start",
        *_SCORE_COLUMNS,
    )


def detect_error_rate_anomalies(
    requests: DataFrame, run_spec: RunSpec, *, span: timedelta = ERROR_RATE_WINDOW
) -> DataFrame:
    """Detect endpoints with an error rate above 5% over `span` (default: one hour)."""
    runs = as_runs(run_spec)
    error_counts = runs.trailing(
        build_request_facts(requests), "event_time", span, ENDPOINT_ERRORS_AGG
    )
    return filter_error_spikes(error_counts, runs.keys)


def detect_audit_volume_anomalies(
    audit: DataFrame, run_spec: RunSpec, *, span: timedelta = AUDIT_VOLUME_WINDOW
) -> DataFrame:
    """Detect users who performed one action at least 100 times in `span` (default: 30 minutes)."""
    runs = as_runs(run_spec)
    action_counts = runs.trailing(
        build_audit_facts(audit), "event_time", span, USER_ACTIONS_AGG
    )
    return filter_volume_spikes(action_counts, runs.keys)


def filter_error_spikes(
    error_counts: DataFrame,
    keys: Sequence[str],
    threshold_pct: float = ERROR_RATE_THRESHOLD_PCT,
) -> DataFrame:
    """Keep `ENDPOINT_ERRORS_AGG` rows whose unrounded error percentage exceeds the threshold."""
    error_pct = percent("error_count", "request_count")
    return error_counts.filter(exceeds(error_pct, threshold_pct)).select(
        *keys,
        *_anomaly_key_columns("error_rate_spike", "endpoint_name"),
        F.col("request_count").alias("row_count"),
        *_threshold_score_columns(F.round(error_pct, 2), threshold_pct),
    )


def filter_volume_spikes(
    action_counts: DataFrame,
    keys: Sequence[str],
    threshold: int = AUDIT_VOLUME_THRESHOLD,
) -> DataFrame:
    """Keep `USER_ACTIONS_AGG` rows whose event count is at or above the threshold."""
    return action_counts.filter(F.col("event_count") >= threshold).select(
        *keys,
        *_anomaly_key_columns("audit_volume", "user_email"),
        "action_name",
        F.col("event_count").alias("row_count"),
        *_threshold_score_columns(F.col("event_count").cast("double"), threshold),
    )


def build_zscore_findings(
    billing: DataFrame, requests: DataFrame, run_spec: RunSpec
) -> DataFrame:
    """Return cost and latency anomalies with a `description` column."""
    return with_description(
        union_by_name(
            [
                cost_anomalies(billing, run_spec),
                detect_latency_anomalies(requests, run_spec),
            ]
        )
    )


def detect_all_anomalies(
    billing: DataFrame, requests: DataFrame, audit: DataFrame, run_spec: RunSpec
) -> DataFrame:
    """Union the cost, latency, error rate and audit volume anomalies, with their severities."""
    anomalies = union_by_name(
        [
            cost_anomalies(billing, run_spec),
            detect_latency_anomalies(requests, run_spec),
            detect_error_rate_anomalies(requests, run_spec),
            detect_audit_volume_anomalies(audit, run_spec),
        ]
    )
    return anomalies.select(
        *as_runs(run_spec).keys,
        "anomaly_type",
        "resource_name",
        "hour_start",
        "action_name",
        "metric_value",
        "baseline_value",
        "z_score",
        "deviation_pct",
        "severity",
    )


def with_description(anomalies: DataFrame) -> DataFrame:
    """Add the `description` column stored with each anomaly."""
    descriptions = {
        "cost_spike": F.format_string("Cost anomaly: z-score=%.2f", "z_score"),
        "latency_spike": F.format_string("Latency anomaly: z-score=%.2f", "z_score"),
        "error_rate_spike": F.format_string(
            "%.2f%% of requests failed", "metric_value"
        ),
    }
    if "action_name" in anomalies.columns:
        audit_description = F.format_string(
            "%.0f calls of %s", "metric_value", "action_name"
        )
        descriptions["audit_volume"] = audit_description
    return anomalies.withColumn("description", lookup("anomaly_type", descriptions))


def _build_latency_histories(facts: DataFrame, runs: SingleRun | MultiRun) -> DataFrame:
    """Collect the mean latencies of up to 49 qualifying hours into `hours`, per run and endpoint.

    Runs within the same clock hour differ only in their first and last hour, so the full hours
    in between are collected once and shared.
    """
    latency_point = F.struct("hour_start", mean_latency().alias("metric_value"))
    if isinstance(runs, SingleRun):
        hours = filter_hours_by_min_requests(
            runs.trailing(
                facts, "event_time", LATENCY_BASELINE_WINDOW, ENDPOINT_HOURLY_AGG
            )
        )
        return hours.groupBy("endpoint_name").agg(
            F.collect_list(latency_point).alias("hours")
        )

    # A run only needs endpoints whose latest qualifying hour falls in its recent window.
    hour = time_bucket_index("hour_start", HOUR)
    run_hour = time_bucket_index(runs.time, HOUR)
    endpoint_window = Window.partitionBy(*runs.scope, "endpoint_name").orderBy("hour")
    valid_until = F.least(
        F.lead("hour").over(endpoint_window) - 1, hour + LATENCY_RECENT_WINDOW // HOUR
    )
    history = F.collect_list(latency_point).over(
        endpoint_window.rangeBetween(1 - _BASELINE_HOURS, 0)
    )

    def is_full_hour(point: Column) -> Column:
        age_hours = F.col("run_hour") - time_bucket_index(point["hour_start"], HOUR)
        return age_hours.between(1, _BASELINE_HOURS - 1)

    full_hours = (
        filter_hours_by_min_requests(
            ENDPOINT_HOURLY_AGG(
                runs.visible(facts, "event_time", LATENCY_BASELINE_WINDOW), runs.scope
            )
        )
        .withColumn("hour", hour)
        .withColumns({"history": history, "serves_until": valid_until})
        .withColumn("run_hour", F.explode(F.sequence("hour", "serves_until")))
        .withColumn("hours", F.filter("history", is_full_hour))
    )
    boundary_hours = filter_hours_by_min_requests(
        runs.at_both_ends(
            facts, "event_time", LATENCY_BASELINE_WINDOW, HOUR, ENDPOINT_HOURLY_AGG
        )
    )
    parts = [
        runs.matching(full_hours, "run_hour", run_hour),
        boundary_hours.withColumn("hours", F.array(latency_point)),
    ]
    hours = F.flatten(F.collect_list("hours"))
    return (
        union_by_name(parts)
        .groupBy(*runs.keys, "endpoint_name")
        .agg(hours.alias("hours"))
    )


def _with_deviation_metrics(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "z_score": share(
                F.col("metric_value") - F.col("baseline_value"), "baseline_stddev"
            ),
            "deviation_pct": percent_change("metric_value", "baseline_value"),
        }
    )


def _anomaly_key_columns(anomaly_type: str, resource_col: str) -> tuple[Column, Column]:
    return F.lit(anomaly_type).alias("anomaly_type"), F.col(resource_col).alias(
        "resource_name"
    )


def _threshold_score_columns(value: Column, threshold: float) -> list[Column]:
    return [
        value.alias("metric_value"),
        F.lit(float(threshold)).alias("baseline_value"),
        percent_change(value, F.lit(threshold)).alias("deviation_pct"),
        first_match({"HIGH": exceeds(value, 2 * threshold)}, "MEDIUM").alias(
            "severity"
        ),
    ]
