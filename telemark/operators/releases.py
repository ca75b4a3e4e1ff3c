"""Impact of each release on its endpoint's latency, error rate and input size."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.grades import first_match
from telemark.functions.measures import null_to_zero, percent_change, share
from telemark.functions.periods import HOUR, floor_time
from telemark.operators.facts import REQUEST_SUM_COLUMNS, build_request_facts
from telemark.plans.ordering import compute_running_values
from telemark.plans.tally import Tally
from telemark.plans.timelines import as_of_join
from telemark.session import materialize, materialize_as_table

_DEPLOYMENT_COLUMNS = (
    "deployment_id",
    "endpoint_name",
    "deployed_at",
    "model_name",
    "version",
)
_TRAFFIC_AGG = Tally(by=(), sums=(*REQUEST_SUM_COLUMNS, "input_tokens", "input_count"))
# Each metric is a ratio of two sums, given as (numerator, denominator) columns.
_MEAN_LATENCY_COLUMNS = ("latency_sum", "latency_count")
_MEAN_INPUT_TOKENS_COLUMNS = ("input_tokens", "input_count")
_ERROR_RATE_COLUMNS = ("error_count", "request_count")


def deployment_impact(
    deployments: DataFrame,
    requests: DataFrame,
    *,
    min_requests: int = 10,
    regression_factor: float = 1.5,
    roll_back_factor: float = 3,
) -> DataFrame:
    """Compare each release with its endpoint's previous release and assign a `verdict`.

    Requests are attributed to the release active at the time. The verdict is `unknown` unless
    both releases have at least `min_requests`. It is `roll_back` if mean latency or error rate
    exceeds `roll_back_factor` times a positive previous value, and `regressed` if either exceeds
    `regression_factor` times the previous value, even if that was zero.
    """
    valid_deployments = (
        deployments.select(*_DEPLOYMENT_COLUMNS)
        .dropna(subset=["endpoint_name", "deployed_at"])
        .distinct()
    )
    releases = materialize(
        compute_running_values(
            valid_deployments.withColumn("number", F.lit(1)),
            ["deployed_at", "deployment_id"],
            ["endpoint_name"],
            sums=["number"],
        )
    )
    join_keys = ["endpoint_name", "number"]
    release_metrics = materialize(
        releases.join(
            _aggregate_traffic_by_release(releases, requests), join_keys, "left"
        ).select(
            *_DEPLOYMENT_COLUMNS,
            "number",
            F.struct("deployment_id", *_TRAFFIC_AGG.sums).alias("now"),
        )
    )
    previous_metrics = release_metrics.selectExpr(
        "endpoint_name", "number + 1 AS number", "now AS before"
    )

    def exceeds_previous(metric_cols: tuple[str, str], factor: float) -> Column:
        # Cross-multiply so that rounding can't flag a mean that is exactly at the threshold.
        factor_num, factor_den = Fraction(str(factor)).as_integer_ratio()
        sum_col, count_col = metric_cols
        current_sum, previous_sum = (
            F.col(struct_col)[sum_col].cast("decimal(38,0)")
            for struct_col in ("now", "before")
        )
        return (
            current_sum * F.col(f"before.{count_col}") * factor_den
            > previous_sum * F.col(f"now.{count_col}") * factor_num
        )

    def needs_rollback(metric_cols: tuple[str, str]) -> Column:
        return exceeds_previous(metric_cols, roll_back_factor) & (
            _mean("before", metric_cols) > 0
        )

    smaller_request_count = F.least(
        null_to_zero("now.request_count"), null_to_zero("before.request_count")
    )
    verdict_rules = {
        "unknown": smaller_request_count < min_requests,
        "roll_back": needs_rollback(_MEAN_LATENCY_COLUMNS)
        | needs_rollback(_ERROR_RATE_COLUMNS),
        "regressed": exceeds_previous(_MEAN_LATENCY_COLUMNS, regression_factor)
        | exceeds_previous(_ERROR_RATE_COLUMNS, regression_factor),
    }
    return release_metrics.join(previous_metrics, join_keys, "left").select(
        *_DEPLOYMENT_COLUMNS,
        F.col("before.deployment_id").alias("previous_id"),
        null_to_zero("now.request_count").alias("request_count"),
        _mean("now", _MEAN_LATENCY_COLUMNS).alias("avg_latency_ms"),
        _mean("now", _MEAN_INPUT_TOKENS_COLUMNS).alias("avg_input_tokens"),
        _mean("now", _ERROR_RATE_COLUMNS).alias("error_rate"),
        _mean_change_pct(_MEAN_LATENCY_COLUMNS).alias("latency_change_pct"),
        _mean_change_pct(_MEAN_INPUT_TOKENS_COLUMNS).alias("input_change_pct"),
        first_match(verdict_rules, "ok").alias("verdict"),
    )


def _aggregate_traffic_by_release(
    releases: DataFrame, requests: DataFrame
) -> DataFrame:
    """Sum request metrics per release.

    Requests are pre-aggregated by hour, except in hours when their endpoint had a release. Only
    the reduced rows enter the as-of join, which splits high-traffic endpoints into time ranges
    to limit skew.
    """
    # Materialize as a table so Spark knows its size and can broadcast it if it is small.
    release_hours = materialize_as_table(
        releases.select(
            "endpoint_name",
            floor_time("deployed_at", HOUR).alias("hour"),
            F.lit(True).alias("is_cut"),
        ).distinct()
    )
    facts = build_request_facts(
        requests.dropna(subset=["endpoint_name", "event_time"])
    ).withColumns(
        {
            "input_count": F.isnotnull("input_tokens").cast("int"),
            "hour": floor_time("event_time", HOUR),
        }
    )
    bucket_start = (
        F.when(F.col("is_cut"), F.col("event_time"))
        .otherwise(F.col("hour"))
        .alias("since")
    )
    flagged_facts = facts.join(release_hours, ["endpoint_name", "hour"], "left")
    partial_aggs = materialize(
        _TRAFFIC_AGG(flagged_facts, ["endpoint_name", bucket_start])
    )
    effective_releases = releases.groupBy("endpoint_name", "deployed_at").agg(
        F.max("number").alias("number")
    )
    attributed_traffic = as_of_join(
        partial_aggs,
        effective_releases,
        ["endpoint_name"],
        "since",
        "deployed_at",
        "request_count",
    )
    return _TRAFFIC_AGG(attributed_traffic, ["endpoint_name", "number"])


def _mean(struct_col: str, metric_cols: tuple[str, str]) -> Column:
    return share(*(f"{struct_col}.{name}" for name in metric_cols))


def _mean_change_pct(metric_cols: tuple[str, str]) -> Column:
    previous_mean = _mean("before", metric_cols)
    return F.when(
        previous_mean > 0, percent_change(_mean("now", metric_cols), previous_mean)
    )
