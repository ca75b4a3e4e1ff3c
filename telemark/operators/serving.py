"""Latency, error, throughput and availability metrics for serving endpoints.

Percentiles are exact. To mitigate skew, requests are pre-aggregated into 1 ms histogram buckets.
This distributes a hot endpoint across tasks and bounds the final aggregation's input by the latency
range. Batched runs skip the pre-aggregation unless an endpoint has enough traffic to need it.
"""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.grades import first_match
from telemark.functions.measures import (
    FIRST_ERROR_STATUS,
    FIRST_SERVER_ERROR_STATUS,
    clamp,
    exceeds,
    is_error,
    percent,
    percent_change,
    share,
)
from telemark.functions.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    is_recent,
    filter_lookback,
    shift_time,
    utc,
)
from telemark.operators.facts import (
    REQUEST_SUM_COLUMNS,
    TOKEN_SUM_COLUMNS,
    mean_latency,
    mean_latency_where,
    build_request_facts,
    sum_where,
)
from telemark.plans.runs import (
    MultiRun,
    RunTimestamps,
    RunSpec,
    evaluate_batched_runs,
    as_runs,
)
from telemark.plans.stacking import union_by_name
from telemark.plans.tally import Tally
from telemark.session import materialize

PERCENTILES = (50, 95, 99)
LATENCY_HISTOGRAM_AGG = Tally(
    by=("latency_ms",), sums=("request_count", "error_count", *TOKEN_SUM_COLUMNS)
)
ENDPOINT_MODEL_KEYS = ("endpoint_name", "model_name")
MODEL_HISTOGRAM_AGG = LATENCY_HISTOGRAM_AGG.per(*ENDPOINT_MODEL_KEYS)


def compute_histogram_metrics(
    histogram: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Aggregate a latency histogram into request, error, latency and token metrics per `keys`."""
    latency = F.col("latency_ms")
    request_count = F.col("request_count")
    latency_percentiles = F.percentile(
        latency, [p / 100 for p in percentiles], request_count
    )
    latency_sum = (
        F.col("latency_sum")
        if "latency_sum" in histogram.columns
        else latency * request_count
    )
    latency_count = sum_where("request_count", latency.isNotNull())
    return histogram.groupBy(*dict.fromkeys(keys)).agg(
        F.sum(request_count).alias("request_count"),
        F.sum("error_count").alias("error_count"),
        share(F.sum("error_count"), F.sum(request_count), places=4).alias("error_rate"),
        share(F.sum(latency_sum), latency_count).alias("avg_latency_ms"),
        *(
            latency_percentiles[i].alias(f"p{p}_latency_ms")
            for i, p in enumerate(percentiles)
        ),
        *(
            F.sum(name).alias(name)
            for name in TOKEN_SUM_COLUMNS
            if name in histogram.columns
        ),
    )


def compute_request_metrics(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a latency histogram from raw requests and apply `compute_histogram_metrics`."""
    return compute_histogram_metrics(
        LATENCY_HISTOGRAM_AGG(build_request_facts(requests), keys), keys
    )


def with_hour_start(requests: DataFrame) -> DataFrame:
    """Add `hour_start` by truncating `event_time` to the hour, dropping null timestamps."""
    timestamped_requests = requests.filter(F.col("event_time").isNotNull())
    return timestamped_requests.withColumn("hour_start", floor_time("event_time", HOUR))


def compute_endpoint_metrics(
    requests: DataFrame,
    run_spec: RunSpec,
    *,
    span: timedelta = HOUR,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute metrics per endpoint and model over each run's lookback window."""
    runs = as_runs(run_spec)
    facts = build_request_facts(requests)
    if runs.is_dense(span):
        histogram = _build_adaptive_histogram(facts, runs, span, percentiles)
        return compute_histogram_metrics(
            histogram, [*runs.keys, *ENDPOINT_MODEL_KEYS], percentiles
        )
    histogram = runs.gathered(
        facts, "event_time", span, ENDPOINT_MODEL_KEYS, MODEL_HISTOGRAM_AGG
    )
    metrics = compute_histogram_metrics(
        histogram, [*runs.gathered_keys, *ENDPOINT_MODEL_KEYS], percentiles
    )
    return metrics.select(*runs.keys, *metrics.drop(*runs.gathered_keys).columns)


def compute_hourly_latency(
    requests: DataFrame, as_of: datetime, *, span: timedelta = DAY
) -> DataFrame:
    """Compute mean and p95 latency per hour, endpoint and workspace over the lookback window."""
    keys = ("hour_start", "endpoint_name", "workspace_id")
    metrics = compute_request_metrics(
        with_hour_start(filter_lookback(requests, "event_time", as_of, span)), keys
    )
    return metrics.select(*keys, "avg_latency_ms", "p95_latency_ms")


def performance_vs_baseline(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each endpoint's last hour with a baseline of the preceding 23 hours.

    `baseline_throughput_per_hour` divides by the nominal 24 hours, whereas
    `throughput_change_pct` uses the 23 hours that the baseline actually covers.
    """
    is_current = is_recent("event_time", as_of, HOUR)

    def error_pct(in_period: Column) -> Column:
        return percent(
            sum_where("error_count", in_period), F.count_if(in_period), places=2
        )

    recent_requests = build_request_facts(
        filter_lookback(requests, "event_time", as_of, DAY)
    )
    latency_change = percent_change(
        mean_latency_where(is_current), mean_latency_where(~is_current)
    )
    return recent_requests.groupBy("endpoint_name").agg(
        F.count_if(is_current).alias("current_requests"),
        mean_latency_where(is_current).alias("current_latency"),
        error_pct(is_current).alias("current_error_rate"),
        mean_latency_where(~is_current).alias("baseline_latency"),
        error_pct(~is_current).alias("baseline_error_rate"),
        share(F.count_if(~is_current), 24).alias("baseline_throughput_per_hour"),
        latency_change.alias("latency_change_pct"),
        percent_change(F.count_if(is_current) * 23, F.count_if(~is_current)).alias(
            "throughput_change_pct"
        ),
    )


def compute_endpoint_baseline(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compute endpoint latency, error rate and throughput for the 23 hours before the last hour."""
    return compute_endpoint_baselines(requests, [as_of]).drop("run_timestamp")


def compute_endpoint_baselines(
    requests: DataFrame, run_timestamps: RunTimestamps
) -> DataFrame:
    """Compute the `compute_endpoint_baseline` metrics for each `run_timestamp` in a single scan."""
    offset = HOUR + MICROSECOND
    endpoint_agg = Tally(("endpoint_name",), REQUEST_SUM_COLUMNS)

    def aggregate_window(run_spec: RunSpec) -> DataFrame:
        return as_runs(run_spec).trailing(
            build_request_facts(requests), "event_time", DAY - offset, endpoint_agg
        )

    return evaluate_batched_runs(
        requests, [utc(ts) - offset for ts in run_timestamps], aggregate_window
    ).select(
        shift_time("run_timestamp", offset).alias("run_timestamp"),
        "endpoint_name",
        mean_latency().alias("baseline_latency"),
        percent("error_count", "request_count", places=2).alias("baseline_error_rate"),
        share("request_count", 24).alias("baseline_throughput_per_hour"),
    )


def throughput_profile(
    requests: DataFrame, as_of: datetime, *, span: timedelta = DAY
) -> DataFrame:
    """Compute each endpoint's request rate and its highest- and lowest-traffic active minutes."""
    minute_counts = (
        filter_lookback(requests, "event_time", as_of, span)
        .groupBy("endpoint_name", floor_time("event_time", MINUTE).alias("minute"))
        .agg(F.count("*").alias("requests"))
    )
    return minute_counts.groupBy("endpoint_name").agg(
        F.sum("requests").alias("total_requests"),
        share(F.sum("requests"), span / MINUTE).alias("avg_per_minute"),
        F.count("*").alias("active_minutes"),
        F.min_by("minute", F.struct(-F.col("requests"), "minute")).alias("peak_minute"),
        F.max("requests").alias("peak_requests"),
        F.min_by("minute", F.struct("requests", "minute")).alias("low_minute"),
        F.min("requests").alias("low_requests"),
    )


def compute_error_breakdown(
    requests: DataFrame, as_of: datetime, *, span: timedelta = DAY
) -> DataFrame:
    """Count errors per endpoint and status code, with their percentage of the endpoint's total."""
    status = F.col("status_code")
    errors = filter_lookback(requests, "event_time", as_of, span).filter(
        status >= FIRST_ERROR_STATUS
    )
    error_counts = errors.groupBy("endpoint_name", "status_code").agg(
        F.count("*").alias("error_count")
    )
    total_errors = F.sum("error_count").over(Window.partitionBy("endpoint_name"))
    return error_counts.select(
        "endpoint_name",
        "status_code",
        first_match({"4xx": status < FIRST_SERVER_ERROR_STATUS}, "5xx").alias(
            "error_class"
        ),
        "error_count",
        percent("error_count", total_errors).alias("share_pct"),
    )


def compute_endpoint_uptime(
    requests: DataFrame,
    as_of: datetime,
    *,
    span: timedelta = 30 * DAY,
    target_pct: float = 99.9,
) -> DataFrame:
    """Compute each endpoint's uptime as a percentage of its active minutes.

    A minute counts as downtime if every request in it returned a 5xx status.
    """
    minute_status = (
        filter_lookback(requests, "event_time", as_of, span)
        .groupBy("endpoint_name", floor_time("event_time", MINUTE))
        .agg(
            F.bool_and(is_error("status_code", FIRST_SERVER_ERROR_STATUS)).alias("down")
        )
    )
    uptime = percent(F.count_if(~F.col("down")), F.count("*"))
    return minute_status.groupBy("endpoint_name").agg(
        F.count("*").alias("active_minutes"),
        F.count_if("down").alias("down_minutes"),
        uptime.alias("uptime_pct"),
        (~exceeds(target_pct, uptime)).alias("meets_target"),
    )


def _build_adaptive_histogram(
    facts: DataFrame, runs: MultiRun, span: timedelta, percentiles: Sequence[int]
) -> DataFrame:
    """Build each run's latency histogram, with 1 ms resolution only around the percentiles.

    Requests are first counted in log-scale bands, two per power of two. A band that contains no
    percentile stays a single row. It covers the same ranks, so the percentiles remain exact.
    """
    band_keys = (*ENDPOINT_MODEL_KEYS, "band")
    sum_columns = (*REQUEST_SUM_COLUMNS, *TOKEN_SUM_COLUMNS)
    facts = facts.withColumn(
        "band", F.floor(2 * F.log2(clamp(F.col("latency_ms"), 1, math.inf)))
    )
    bands = runs.trailing(
        facts, "event_time", span, Tally(band_keys, sum_columns, least=("latency_ms",))
    )

    window = Window.partitionBy(*runs.keys, *ENDPOINT_MODEL_KEYS)
    max_rank = F.sum("latency_count").over(window) - 1
    cumulative_count = F.sum("latency_count").over(window.orderBy("band"))
    contains_percentile = (
        (cumulative_count - F.col("latency_count") <= F.ceil(max_rank * (p / 100)))
        & (cumulative_count > F.floor(max_rank * (p / 100)))
        for p in percentiles
    )
    bands = materialize(bands.withColumn("decisive", reduce(or_, contains_percentile)))

    bands_to_refine = bands.filter("decisive").select(
        *dict.fromkeys((*runs.keys, *band_keys))
    )
    refined_histogram = runs.trailing_for(
        bands_to_refine,
        facts,
        "event_time",
        span,
        Tally((*band_keys, "latency_ms"), sum_columns),
    )
    return union_by_name([bands.filter("NOT decisive"), refined_histogram])
