"""Cost optimization recommendations, ranked by estimated savings over the last week."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.grades import lookup
from telemark.functions.measures import null_to_zero, percent, share
from telemark.functions.periods import (
    WEEK,
    date_before,
    filter_lookback,
    filter_date_range,
    utc,
)
from telemark.functions.statements import SUGGESTIONS, detect_statement_issue
from telemark.operators import quality, spend, usage, workload
from telemark.operators.facts import build_request_facts
from telemark.operators.serving import ENDPOINT_MODEL_KEYS
from telemark.plans.ordering import desc_sort_keys, with_row_number
from telemark.plans.stacking import union_with_label
from telemark.plans.tally import Tally
from telemark.session import materialize

_TRAFFIC_AGG = Tally(
    by=("endpoint_name",), sums=("request_count", "error_count", "total_tokens")
)


def build_savings_recommendations(
    billing: DataFrame,
    requests: DataFrame,
    query_history: DataFrame,
    prices: DataFrame,
    as_of: datetime,
    *,
    movable_share: float = 0.5,
    rewrite_gain: float = 0.5,
) -> DataFrame:
    """Return recommended actions ranked by estimated weekly savings in dollars, highest first.

    The estimates assume that `movable_share` of an expensive model's traffic can be routed to a
    cheaper one, and that a rewrite saves `rewrite_gain` of a statement's runtime. Actions on the
    same target may overlap, so their savings are not additive. For statements, `target` is the
    full SQL text and `statement_id` identifies one of its executions.
    """
    recent_requests = filter_date_range(
        requests, "event_time", date_before(as_of, 7), date_before(as_of)
    )
    recent_requests = recent_requests.filter(F.col("event_time") <= F.lit(utc(as_of)))
    model_traffic = materialize(
        _TRAFFIC_AGG(build_request_facts(recent_requests), ["model_name"])
    )
    endpoints = (
        spend.aggregate_cost(
            usage.get_recent_usage(billing, as_of),
            prices,
            "endpoint_name",
            "usage_date",
        )
        .filter(F.col("endpoint_name").isNotNull())
        .groupBy("endpoint_name")
        .agg(
            F.sum("cost").alias("cost"),
            F.count_if(F.col("cost") > 0).alias("billed_days"),
        )
        .join(_TRAFFIC_AGG(model_traffic), "endpoint_name", "left")
    )
    statements = filter_lookback(query_history, "start_time", as_of, WEEK)
    actions = union_with_label(
        "action",
        {
            "stop_idle_endpoint": _recommend_for_idle_endpoints(endpoints),
            "fix_failing_requests": _recommend_for_failing_endpoints(endpoints),
            "route_to_cheaper_model": _recommend_cheaper_models(
                model_traffic, prices, movable_share
            ),
            "review_usage_rise": _recommend_for_rising_sku_costs(
                billing, prices, as_of
            ),
            "rewrite_statement": _recommend_query_rewrites(statements, rewrite_gain),
            "cache_statement": _recommend_query_caching(statements),
        },
    )
    recommendations = materialize(actions.filter(F.col("estimated_saving") > 0))
    sort_keys = desc_sort_keys("estimated_saving", "action", "target", "recommendation")
    return with_row_number(recommendations, sort_keys).select(
        "position", *recommendations.columns
    )


def _format_recommendations(
    df: DataFrame, target_col: str, saving: Column, template: str, *values
) -> DataFrame:
    return df.select(
        F.col(target_col).alias("target"),
        saving.cast("double").alias("estimated_saving"),
        F.format_string(template, *values).alias("recommendation"),
        *({"statement_id"} & set(df.columns)),
    )


def _recommend_for_idle_endpoints(endpoints: DataFrame) -> DataFrame:
    idle = endpoints.filter(F.col("request_count").isNull())
    template = (
        "It was billed on %d day(s) of a week without a request: scale it to zero."
    )
    return _format_recommendations(
        idle, "endpoint_name", F.col("cost"), template, "billed_days"
    )


def _recommend_for_failing_endpoints(endpoints: DataFrame) -> DataFrame:
    error_pct = percent("error_count", "request_count")
    avoidable_cost = (
        F.col("cost") * (error_pct - quality.GOOD_ERROR_THRESHOLD_PCT) / 100
    )
    failing = endpoints.filter(error_pct > quality.GOOD_ERROR_THRESHOLD_PCT)
    template = "%.1f%% of its requests fail and are still paid for: fix the most frequent error."
    return _format_recommendations(
        failing, "endpoint_name", avoidable_cost, template, error_pct
    )


def _recommend_cheaper_models(
    model_traffic: DataFrame, prices: DataFrame, movable_share: float
) -> DataFrame:
    """Recommend routing traffic to each endpoint's cheapest eligible model.

    A model must already serve the endpoint, with enough requests and an acceptable error rate.
    """
    is_eligible = (F.col("request_count") >= quality.MIN_WEEKLY_REQUESTS) & (
        percent("error_count", "request_count") <= quality.DEGRADED_ERROR_THRESHOLD_PCT
    )
    cheapest = F.min(F.when(is_eligible, F.struct("unit_price", "model_name")))
    priced_models = (
        model_traffic.dropna(subset=list(ENDPOINT_MODEL_KEYS))
        .join(spend.get_unit_prices(prices, "model"), "model_name")
        .withColumn("cheapest", cheapest.over(Window.partitionBy("endpoint_name")))
    )
    price_diff = F.col("unit_price") - F.col("cheapest.unit_price")
    saving = (
        share("total_tokens", spend.TOKENS_PER_PRICE_UNIT) * price_diff * movable_share
    )
    template = (
        "Send its simpler requests from %s to %s, which already serves it for less."
    )
    return _format_recommendations(
        priced_models,
        "endpoint_name",
        saving,
        template,
        "model_name",
        "cheapest.model_name",
    )


def _recommend_for_rising_sku_costs(
    billing: DataFrame, prices: DataFrame, as_of: datetime
) -> DataFrame:
    usage_alerts = usage.compare_usage_week_over_week(
        billing, as_of, equal_periods=True
    ).filter("alert")
    extra_usage = usage_alerts.withColumn(
        "total_dbus", F.col("current_dbus") - F.col("previous_dbus")
    )
    extra_cost = spend.aggregate_cost(
        extra_usage, prices, "sku_name", "cost_change_pct"
    )
    template = (
        "Usage rose by %.0f%% in a week: find out whether the new load is wanted."
    )
    return _format_recommendations(
        extra_cost, "sku_name", F.col("cost"), template, "cost_change_pct"
    )


def _recommend_query_rewrites(statements: DataFrame, rewrite_gain: float) -> DataFrame:
    # Aggregate executions first so that each distinct SQL text is checked for issues only once.
    statement_stats = (
        statements.dropna(subset="statement_text")
        .groupBy("statement_text")
        .agg(
            null_to_zero(F.sum("total_duration_ms")).alias("duration_ms"),
            F.max("spilled_local_bytes").alias("spilled_local_bytes"),
            F.min("statement_id").alias("statement_id"),
        )
    )
    with_issues = statement_stats.withColumn(
        "issue", F.explode(F.array_compact(F.array(detect_statement_issue())))
    )
    saving = F.col("duration_ms") * workload.COST_PER_MS * rewrite_gain
    return _format_recommendations(
        with_issues, "statement_text", saving, "%s", lookup("issue", SUGGESTIONS)
    )


def _recommend_query_caching(statements: DataFrame) -> DataFrame:
    sum_cols = ("avoidable_count", "avoidable_ms")
    avoidable_reads_agg = Tally(("statement_text",), sum_cols, least=("statement_id",))
    statement_stats = avoidable_reads_agg(workload.find_avoidable_reads(statements))
    saving = F.col("avoidable_ms") * workload.COST_PER_MS
    template = "Cache the result. Repeats of an identical read within the hour: %d."
    return _format_recommendations(
        statement_stats, "statement_text", saving, template, "avoidable_count"
    )
