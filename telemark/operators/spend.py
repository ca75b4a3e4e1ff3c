"""Cost calculation, attribution and forecasting from usage records.

Usage is aggregated per SKU before joining the price list, and costs remain exact decimals until
they are ranked or returned.
"""

import calendar
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.grades import first_match
from telemark.functions.measures import null_to_zero, percent, share
from telemark.functions.periods import (
    DAY,
    WEEK,
    date_before,
    filter_lookback,
    filter_date_range,
    utc_date,
)
from telemark.operators.facts import (
    TOKEN_SUM_COLUMNS,
    build_request_facts,
    build_usage_facts,
)
from telemark.operators.usage import FLAT_RATE, get_recent_usage
from telemark.plans.ordering import with_rank
from telemark.plans.stacking import union_with_label
from telemark.session import materialize

ATTRIBUTION_LEVELS = {
    "endpoint": ("endpoint_name",),
    "sku": ("sku_name",),
    "product": ("billing_origin_product",),
    "date": ("usage_date",),
    "endpoint_sku": ("endpoint_name", "sku_name"),
}
TOKENS_PER_PRICE_UNIT = 1_000_000


def get_unit_prices(prices: DataFrame, kind: str) -> DataFrame:
    """Return `unit_price` per `sku_name` or `model_name`, depending on `kind`."""
    matching_prices = prices.filter(F.col("item_kind") == kind)
    return matching_prices.select(
        F.col("item_name").alias(f"{kind}_name"), "unit_price"
    )


def aggregate_cost(usage: DataFrame, prices: DataFrame, *keys: str) -> DataFrame:
    """Sum the exact `cost` of usage facts per `keys`. Unpriced SKUs fall back to `FLAT_RATE`."""
    sku_usage = usage.groupBy(*dict.fromkeys((*keys, "sku_name"))).agg(
        null_to_zero(F.sum("total_dbus")).alias("total_dbus")
    )
    # These precisions keep the product's scale at 12; higher ones would make Spark round it.
    quantity = F.col("total_dbus").cast("decimal(24,6)")
    price = F.coalesce("unit_price", F.lit(FLAT_RATE)).cast("decimal(13,6)")
    priced_usage = sku_usage.join(get_unit_prices(prices, "sku"), "sku_name", "left")
    return priced_usage.groupBy(*keys).agg(
        F.sum(quantity * price).cast("decimal(32,12)").alias("cost")
    )


def compute_cost_attribution(
    billing: DataFrame,
    prices: DataFrame,
    as_of: datetime,
    *,
    levels: Mapping[str, Sequence[str]] = ATTRIBUTION_LEVELS,
    days: int = 7,
) -> DataFrame:
    """Compute recent cost per level and group, with its share of total and rank in the level."""
    dimensions = list(
        dict.fromkeys(name for grouping_set in levels.values() for name in grouping_set)
    )
    level = first_match(
        {
            label: F.grouping_id() == _grouping_id(dimensions, grouping_set)
            for label, grouping_set in levels.items()
        }
    )
    # The empty grouping set adds a grand total row with a null level.
    grouped_costs = materialize(
        aggregate_cost(get_recent_usage(billing, as_of, days), prices, *dimensions)
        .groupingSets([*map(list, levels.values()), []], *dimensions)
        .agg(level.alias("level"), F.sum("cost").alias("cost"))
    )
    total_cost = grouped_costs.filter(F.col("level").isNull()).select("cost").scalar()
    attributed_costs = grouped_costs.filter(F.col("level").isNotNull())
    return with_rank(attributed_costs, "cost", ["level"], "cost_rank").select(
        "level",
        *dimensions,
        F.col("cost").cast("double").alias("cost"),
        percent("cost", total_cost).alias("share_pct"),
        "cost_rank",
    )


def daily_spend_profile(
    billing: DataFrame, prices: DataFrame, as_of: datetime, *, days: int = 7
) -> DataFrame:
    """Compute each endpoint's mean daily cost, highest- and lowest-cost dates, and trend."""
    endpoint_usage = get_recent_usage(billing, as_of, days).filter(
        F.col("endpoint_name").isNotNull()
    )
    daily_cost = F.col("cost").cast("double")
    slope = F.round(F.regr_slope(daily_cost, F.unix_date("usage_date")), 6)
    return (
        aggregate_cost(endpoint_usage, prices, "endpoint_name", "usage_date")
        .groupBy("endpoint_name")
        .agg(
            F.count("*").alias("active_days"),
            share(F.sum("cost"), F.count("*")).alias("avg_daily_cost"),
            F.min_by("usage_date", F.struct(-F.col("cost"), "usage_date")).alias(
                "peak_date"
            ),
            F.max(daily_cost).alias("peak_cost"),
            F.min_by("usage_date", F.struct("cost", "usage_date")).alias("low_date"),
            F.min(daily_cost).alias("low_cost"),
            first_match({"up": slope > 0, "down": slope < 0}, "flat").alias("trend"),
        )
    )


def token_usage_by_model(
    requests: DataFrame, prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the last week's token usage and cost per model. Cost is null for unpriced models."""
    recent_requests = build_request_facts(
        filter_lookback(requests, "event_time", as_of, WEEK)
    )
    model_usage = recent_requests.groupBy("model_name").agg(
        F.count("*").alias("request_count"),
        *(null_to_zero(F.sum(name)).alias(name) for name in TOKEN_SUM_COLUMNS),
    )
    return model_usage.join(
        get_unit_prices(prices, "model"), "model_name", "left"
    ).select(
        *model_usage.columns,
        share("total_tokens", "request_count").alias("tokens_per_request"),
        (share("total_tokens", TOKENS_PER_PRICE_UNIT) * F.col("unit_price")).alias(
            "cost"
        ),
    )


def project_monthly_spend(
    billing: DataFrame, prices: DataFrame, as_of: datetime, budget: float
) -> DataFrame:
    """Project monthly cost from the month-to-date run rate, per endpoint and platform-wide."""
    today = date_before(as_of)
    days_in_month = calendar.monthrange(today.year, today.month)[1]
    endpoint_costs = aggregate_cost(
        get_recent_usage(billing, as_of, today.day - 1), prices, "endpoint_name"
    )
    avg_daily_cost = share("cost", today.day)
    budget_variance = avg_daily_cost * days_in_month - budget
    return _append_platform_total(endpoint_costs, "cost").select(
        "scope",
        "endpoint_name",
        F.col("cost").cast("double").alias("month_to_date_cost"),
        avg_daily_cost.alias("avg_daily_cost"),
        (avg_daily_cost * days_in_month).alias("projected_cost"),
        percent("cost", budget).alias("budget_used_pct"),
        F.when(F.col("scope") == "platform", budget_variance).alias("budget_variance"),
    )


def forecast_cost(
    billing: DataFrame,
    prices: DataFrame,
    as_of: datetime,
    *,
    history: int = 14,
    horizon: int = 7,
) -> DataFrame:
    """Forecast daily cost for the `horizon` days after today using linear regression.

    The fit uses the last `history` complete days, with dates centered on their midpoint. It then
    needs only two sums, to which missing days correctly add zero, so no date spine is required.
    """
    start_date = date_before(as_of, history)

    def half_days_from_midpoint(date_column: str) -> Column:
        return (2 * F.datediff(date_column, F.lit(start_date)) - (history - 1)).cast(
            "decimal(5,0)"
        )

    usage = get_recent_usage(billing, as_of, since=history, until=1)
    endpoint_sums = (
        aggregate_cost(usage, prices, "endpoint_name", "usage_date")
        .groupBy("endpoint_name")
        .agg(
            F.sum("cost").alias("cost"),
            F.sum(F.col("cost") * half_days_from_midpoint("usage_date")).alias(
                "moment"
            ),
        )
    )
    slope = share("moment", history * (history**2 - 1) / 6)
    forecast_dates = [
        date_before(as_of) + offset * DAY for offset in range(1, horizon + 1)
    ]
    forecast = (
        share("cost", history) + slope * half_days_from_midpoint("forecast_date") / 2
    )
    regression_sums = _append_platform_total(endpoint_sums, "cost", "moment")
    return regression_sums.withColumn(
        "forecast_date", F.explode(F.lit(forecast_dates))
    ).select(
        "scope",
        "endpoint_name",
        "forecast_date",
        forecast.alias("forecast_cost"),
        slope.alias("daily_slope"),
    )


def cost_per_request(
    billing: DataFrame,
    requests: DataFrame,
    prices: DataFrame,
    as_of: datetime,
    *,
    days: int = 7,
) -> DataFrame:
    """Compute cost per request by endpoint, keeping endpoints with only costs or only requests."""
    has_endpoint = F.col("endpoint_name").isNotNull()
    endpoint_costs = aggregate_cost(
        get_recent_usage(billing, as_of, days).filter(has_endpoint),
        prices,
        "endpoint_name",
    )
    recent_requests = filter_date_range(
        requests, "event_time", date_before(as_of, days), date_before(as_of)
    )
    request_counts = (
        recent_requests.filter(has_endpoint)
        .groupBy("endpoint_name")
        .agg(F.count("*").alias("request_count"))
    )
    return endpoint_costs.join(request_counts, "endpoint_name", "full").select(
        "endpoint_name",
        F.col("cost").cast("double").alias("cost"),
        null_to_zero("request_count").alias("request_count"),
        share("cost", "request_count").alias("cost_per_request"),
    )


def allocate_cost_by_agent_and_model(
    billing: DataFrame, requests: DataFrame, prices: DataFrame
) -> DataFrame:
    """Allocate each endpoint's daily cost to its models in proportion to that day's token usage.

    Days without tokens are allocated to a null model, so an endpoint's rows sum to its total cost.
    """
    join_keys = ["endpoint_name", "usage_date"]
    daily_costs = aggregate_cost(
        build_usage_facts(billing).dropna(subset=join_keys), prices, *join_keys
    )
    daily_tokens = (
        build_request_facts(requests)
        .filter(F.col("model_name").isNotNull() & (F.col("total_tokens") > 0))
        .groupBy(
            "endpoint_name", utc_date("event_time").alias("usage_date"), "model_name"
        )
        .agg(F.sum("total_tokens").alias("tokens"))
    )
    total_tokens = F.sum("tokens").over(Window.partitionBy(*join_keys))
    token_shares = daily_tokens.withColumn("share", share("tokens", total_tokens))
    allocated_cost = F.col("cost").cast("double") * F.coalesce("share", F.lit(1.0))
    return (
        daily_costs.join(token_shares, join_keys, "left")
        .groupBy("endpoint_name", "model_name")
        .agg(
            F.sum(allocated_cost).alias("cost"),
            null_to_zero(F.sum("tokens")).alias("tokens"),
            F.count("*").alias("billed_days"),
        )
    )


def _grouping_id(dimensions: Sequence[str], grouping_set: Sequence[str]) -> int:
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(dimensions))
        if name not in grouping_set
    )


def _append_platform_total(endpoint_totals: DataFrame, *sum_columns: str) -> DataFrame:
    """Append a platform total row to the per-endpoint totals, even if the input is empty."""
    platform_total = endpoint_totals.agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in sum_columns)
    )
    return union_with_label(
        "scope", {"endpoint": endpoint_totals, "platform": platform_total}
    )
