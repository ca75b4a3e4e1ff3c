"""Response quality metrics derived from requests: errors, latency consistency and token usage."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.grades import first_match
from telemark.functions.measures import (
    FIRST_SERVER_ERROR_STATUS,
    clamp,
    exceeds,
    is_true,
    is_error,
    null_to_zero,
    percent,
    percent_change,
    share,
)
from telemark.functions.periods import (
    DAY,
    WEEK,
    is_recent,
    filter_lookback,
    utc,
    utc_date,
)
from telemark.operators.facts import build_request_facts
from telemark.operators.serving import ENDPOINT_MODEL_KEYS, compute_histogram_metrics
from telemark.plans.runs import RunSpec, as_runs
from telemark.plans.stacking import explode_variants
from telemark.plans.tally import Tally

MIN_WEEKLY_REQUESTS = 10
MIN_SCORED_REQUESTS = 5
DRIFT_FACTOR = 1.5
GOOD_ERROR_THRESHOLD_PCT = 2
DEGRADED_ERROR_THRESHOLD_PCT = 5
# Score penalty per unit of latency coefficient of variation (stddev / mean).
INCONSISTENCY_PENALTY = 0.1

# Maps each metric monitored for drift to its baseline column.
_DRIFT_METRICS = {
    "error_rate_pct": "baseline_error_rate",
    "avg_latency": "baseline_latency",
}
_OUTCOME_COLUMNS = ("request_count", "error_count")
# Maps each metric whose standard deviation is reported to its source column in the requests.
_VARIANCE_COLUMNS = {"latency": "latency_ms", "output": "output_tokens"}


def build_quality_rollup(
    requests: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Pre-aggregate requests into a latency histogram per day, endpoint and model.

    For any of the `run_times`, which must be ascending, `quality_signals`, `quality_baseline` and
    `daily_quality` accept this rollup in place of raw requests and so share one scan. No rollup
    row crosses a lookback window boundary.
    """
    recent_requests = _filter_lookback_with_day(
        requests, run_times[-1], run_times[-1] - run_times[0] + 2 * WEEK
    )
    start_flags = [
        is_recent("event_time", as_of, span)
        for as_of in run_times
        for span in (WEEK, 2 * WEEK)
    ]
    end_flags = [F.col("event_time") > F.lit(utc(as_of)) for as_of in run_times]
    period = sum(flag.cast("int") for flag in start_flags + end_flags).alias("period")
    partial_aggs = _compute_partial_aggregates(
        recent_requests, *ENDPOINT_MODEL_KEYS, "day", period, "latency_ms"
    )
    return partial_aggs.drop("day", "period")


def quality_signals(
    requests: DataFrame, as_of: datetime, *, min_requests: int = MIN_WEEKLY_REQUESTS
) -> DataFrame:
    """Compute the last week's error, latency and token metrics per endpoint and model."""
    partial_aggs = _compute_partial_aggregates(
        filter_lookback(requests, "event_time", as_of, WEEK), *ENDPOINT_MODEL_KEYS
    )
    pooled = partial_aggs.withColumns(
        {f"{name}_scatter": _pooled_sum_of_squares(name) for name in _VARIANCE_COLUMNS}
    )
    signals = pooled.groupBy(*ENDPOINT_MODEL_KEYS).agg(
        F.sum("request_count").alias("total_requests"),
        _outcome_pct("error_count").alias("error_rate_pct"),
        _outcome_pct("server_error_count").alias("server_error_pct"),
        _mean("latency").alias("avg_latency"),
        _stddev("latency").alias("latency_stddev"),
        _mean("output").alias("avg_output_tokens"),
        _stddev("output").alias("output_token_stddev"),
        _mean("ratio").alias("input_output_ratio"),
    )
    return signals.filter(F.col("total_requests") >= min_requests)


def quality_baseline(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each endpoint's error rate, latency and output length for the week before last."""
    prior_week = _compute_partial_aggregates(
        filter_lookback(requests, "event_time", as_of, 2 * WEEK, until=WEEK),
        "endpoint_name",
    )
    return prior_week.groupBy("endpoint_name").agg(
        _outcome_pct("error_count").alias("baseline_error_rate"),
        _mean("latency").alias("baseline_latency"),
        _mean("output").alias("baseline_output_tokens"),
    )


def daily_quality(
    requests: DataFrame, as_of: datetime, *, span: timedelta = 2 * WEEK
) -> DataFrame:
    """Compute error rate and latency per day and endpoint."""
    keys = ("day", "endpoint_name")
    histogram = _compute_partial_aggregates(
        _filter_lookback_with_day(requests, as_of, span), *keys, "latency_ms"
    )
    return compute_histogram_metrics(histogram, keys).select(
        *keys,
        "request_count",
        percent("error_count", "request_count", places=4).alias("error_rate_pct"),
        F.col("avg_latency_ms").alias("avg_latency"),
        F.col("p95_latency_ms").alias("p95_latency"),
    )


def compute_error_quality_score(
    requests: DataFrame, run_spec: RunSpec, *, min_requests: int = MIN_WEEKLY_REQUESTS
) -> DataFrame:
    """Score each endpoint and model on its weekly error rate; `drift_detected` is always false."""
    runs = as_runs(run_spec)
    outcomes_agg = Tally(by=ENDPOINT_MODEL_KEYS, sums=_OUTCOME_COLUMNS)
    outcomes = runs.trailing(
        build_request_facts(requests), "event_time", WEEK, outcomes_agg
    )
    return outcomes.filter(F.col("request_count") >= min_requests).select(
        *runs.keys,
        *ENDPOINT_MODEL_KEYS,
        (1 - percent("error_count", "request_count", places=4) / 100).alias(
            "overall_score"
        ),
        F.lit(False).alias("drift_detected"),
    )


def compute_live_quality_score(
    requests: DataFrame, as_of: datetime, *, min_requests: int = MIN_SCORED_REQUESTS
) -> DataFrame:
    """Compute the last week's request success rate per endpoint and workspace."""
    recent_requests = filter_lookback(requests, "event_time", as_of, WEEK)
    return _compute_success_rate(
        recent_requests, ("endpoint_name", "workspace_id"), min_requests
    )


def compute_daily_quality_score(
    requests: DataFrame,
    as_of: datetime,
    *,
    span: timedelta = 30 * DAY,
    min_requests: int = MIN_SCORED_REQUESTS,
) -> DataFrame:
    """Compute the request success rate per day, endpoint and workspace."""
    keys = ("day", "endpoint_name", "workspace_id")
    return _compute_success_rate(
        _filter_lookback_with_day(requests, as_of, span), keys, min_requests
    )


def with_composite_quality_score(signals: DataFrame) -> DataFrame:
    """Add a status and a score penalizing errors and latency variation to `quality_signals`."""
    error_pct = F.col("error_rate_pct")
    latency_variation = share("latency_stddev", "avg_latency")
    score = (
        1 - error_pct / 100 - INCONSISTENCY_PENALTY * null_to_zero(latency_variation)
    )
    status_rules = {
        "good": error_pct < GOOD_ERROR_THRESHOLD_PCT,
        "degraded": error_pct > DEGRADED_ERROR_THRESHOLD_PCT,
    }
    return signals.withColumns(
        {
            "latency_variation": latency_variation,
            "output_token_variation": share("output_token_stddev", "avg_output_tokens"),
            "overall_score": clamp(score, 0.0, 1.0),
            "status": first_match(status_rules, "acceptable"),
        }
    )


def detect_quality_drift(
    signals: DataFrame, baseline: DataFrame, *, factor: float = DRIFT_FACTOR
) -> DataFrame:
    """Return one row per endpoint, model and metric that exceeds `factor` times its baseline."""
    metrics = explode_variants(
        "metric",
        {
            metric: {
                "current_value": F.col(metric),
                "baseline_value": F.col(baseline_col),
            }
            for metric, baseline_col in _DRIFT_METRICS.items()
        },
    )
    return (
        _join_baseline(signals, baseline)
        .select(*ENDPOINT_MODEL_KEYS, metrics)
        .filter(has_drifted(F.col("current_value"), F.col("baseline_value"), factor))
        .withColumn("change_pct", percent_change("current_value", "baseline_value"))
    )


def build_quality_findings(
    signals: DataFrame, baseline: DataFrame, *, factor: float = DRIFT_FACTOR
) -> DataFrame:
    """Join quality signals to their baseline and add a score, status and drift flag."""
    drift_flags = (
        has_drifted(F.col(metric), F.col(baseline_col), factor)
        for metric, baseline_col in _DRIFT_METRICS.items()
    )
    report = _join_baseline(with_composite_quality_score(signals), baseline)
    return report.withColumn("drift_detected", F.greatest(*drift_flags))


def has_drifted(
    current: Column, baseline: Column, factor: float = DRIFT_FACTOR
) -> Column:
    """Check whether a metric exceeds `factor` times its baseline; false if either is null."""
    return is_true(exceeds(current, baseline * factor))


def _compute_partial_aggregates(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute mergeable aggregates per `keys`; return `build_quality_rollup` output unchanged.

    The `*_scatter` columns hold the sum of squared deviations from the group mean.
    """
    if "latency_scatter" in requests.columns:
        return requests
    metrics = {
        name: F.col(column).cast("double") for name, column in _VARIANCE_COLUMNS.items()
    }
    metrics["ratio"] = F.when(
        F.col("output_tokens") > 0, share("input_tokens", "output_tokens")
    )
    return (
        build_request_facts(requests)
        .groupBy(*keys)
        .agg(
            F.min("event_time").alias("event_time"),
            *(F.sum(name).alias(name) for name in _OUTCOME_COLUMNS),
            F.count_if(is_error("status_code", FIRST_SERVER_ERROR_STATUS)).alias(
                "server_error_count"
            ),
            *(F.sum(value).alias(f"{name}_sum") for name, value in metrics.items()),
            *(F.count(value).alias(f"{name}_count") for name, value in metrics.items()),
            *(
                F.regr_sxx(value, value).alias(f"{name}_scatter")
                for name, value in _VARIANCE_COLUMNS.items()
            ),
        )
    )


def _pooled_sum_of_squares(metric: str) -> Column:
    """Return a partial aggregate's sum of squared deviations from its endpoint and model mean."""
    total = F.col(f"{metric}_sum")
    count = F.col(f"{metric}_count")
    window = Window.partitionBy(*ENDPOINT_MODEL_KEYS)
    mean_diff = share(total, count) - share(
        F.sum(total).over(window), F.sum(count).over(window)
    )
    return F.col(f"{metric}_scatter") + count * mean_diff * mean_diff


def _outcome_pct(count_col: str) -> Column:
    return percent(F.sum(count_col), F.sum("request_count"), places=4)


def _mean(metric: str) -> Column:
    return share(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count"))


def _stddev(metric: str) -> Column:
    return F.sqrt(share(F.sum(f"{metric}_scatter"), F.sum(f"{metric}_count") - 1))


def _filter_lookback_with_day(
    requests: DataFrame, as_of: datetime, span: timedelta
) -> DataFrame:
    return filter_lookback(requests, "event_time", as_of, span).withColumn(
        "day", utc_date("event_time")
    )


def _compute_success_rate(
    requests: DataFrame, keys: Sequence[str], min_requests: int
) -> DataFrame:
    outcomes = Tally(by=tuple(keys), sums=_OUTCOME_COLUMNS)(
        build_request_facts(requests)
    )
    success_count = F.col("request_count") - F.col("error_count")
    return outcomes.filter(F.col("request_count") >= min_requests).select(
        *keys, share(success_count, "request_count", places=4).alias("overall_score")
    )


def _join_baseline(signals: DataFrame, baseline: DataFrame) -> DataFrame:
    renamed_baseline = baseline.withColumnRenamed("endpoint_name", "baseline_endpoint")
    same_endpoint = F.col("endpoint_name").eqNullSafe(F.col("baseline_endpoint"))
    return signals.join(renamed_baseline, same_endpoint, "left").drop(
        "baseline_endpoint"
    )
