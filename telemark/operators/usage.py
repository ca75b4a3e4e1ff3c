"""Usage reports in billing units, and the week-over-week comparison stored by the cost monitor.

The current billing week covers today and the preceding 7 days; the previous week covers the 7 days
before that. `per` groups a report by additional columns, such as the workspace.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.measures import exceeds, is_true, null_to_zero, percent_change
from telemark.functions.periods import date_before, filter_date_range
from telemark.operators.facts import sum_where, build_usage_facts
from telemark.plans.ordering import desc_sort_keys, top_n
from telemark.plans.stacking import union_with_label

# Fallback rate in dollars per billing unit, used when there is no list price.
FLAT_RATE = Decimal("0.07")
INCREASE_ALERT_THRESHOLD_PCT = 50


def get_recent_usage(
    billing: DataFrame, as_of: datetime, since: int = 7, until: int = 0
) -> DataFrame:
    """Return usage from `since` to `until` days before `as_of`, inclusive."""
    start_date = date_before(as_of, since)
    end_date = date_before(as_of, until)
    return filter_date_range(
        build_usage_facts(billing), "usage_date", start_date, end_date
    )


def usage_by_sku_endpoint(
    billing: DataFrame, as_of: datetime, *, limit: int = 50, per: Sequence[str] = ()
) -> DataFrame:
    """Return the current week's top combinations of SKU, product and endpoint by usage."""
    group_cols = ("sku_name", "billing_origin_product", "endpoint_name")
    totals = (
        get_recent_usage(billing, as_of)
        .groupBy(*per, *group_cols)
        .agg(
            F.sum("total_dbus").alias("total_dbus"),
            F.sum("record_count").alias("record_count"),
        )
    )
    return _get_top_by_usage(totals, limit, group_cols, per)


def serving_usage(
    billing: DataFrame, as_of: datetime, *, limit: int = 30, per: Sequence[str] = ()
) -> DataFrame:
    """Return the current week's top pairs of serving endpoint and SKU by usage."""
    group_cols = ("endpoint_name", "sku_name")
    endpoint_usage = get_recent_usage(billing, as_of).filter(
        F.col("endpoint_name").isNotNull()
    )
    totals = endpoint_usage.groupBy(*per, *group_cols).agg(
        F.sum("total_dbus").alias("total_dbus")
    )
    return _get_top_by_usage(totals, limit, group_cols, per)


def compute_usage_by_sku(billing: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the current week's usage per SKU."""
    return get_recent_usage(billing, as_of).groupBy("sku_name").agg(_sum_dbus())


def previous_week_usage(
    billing: DataFrame, as_of: datetime, *, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the previous week's usage per SKU."""
    return (
        get_recent_usage(billing, as_of, since=14, until=8)
        .groupBy(*per, "sku_name")
        .agg(_sum_dbus())
    )


def usage_by_product(
    billing: DataFrame, as_of: datetime, *, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the current week's usage and distinct SKU count per billing product."""
    by_product = get_recent_usage(billing, as_of).groupBy(
        *per, "billing_origin_product"
    )
    return by_product.agg(_sum_dbus(), F.count_distinct("sku_name").alias("sku_count"))


def daily_usage(
    billing: DataFrame, as_of: datetime, *, days: int = 14, per: Sequence[str] = ()
) -> DataFrame:
    """Compute daily usage for today and the preceding `days`, omitting dates without records."""
    return (
        get_recent_usage(billing, as_of, days)
        .groupBy(*per, "usage_date")
        .agg(_sum_dbus("daily_dbus"))
    )


def compute_daily_usage_by_product(
    billing: DataFrame, as_of: datetime, *, days: int = 14
) -> DataFrame:
    """Compute daily usage per billing product."""
    usage = get_recent_usage(billing, as_of, days)
    return usage.groupBy("usage_date", "billing_origin_product").agg(_sum_dbus())


def compare_usage_week_over_week(
    billing: DataFrame,
    as_of: datetime,
    *,
    key: str = "sku_name",
    rate: Decimal = FLAT_RATE,
    equal_periods: bool = False,
) -> DataFrame:
    """Compare weekly usage per `key`, adding current cost and an alert for increases above 50%.

    The current week is one day longer than the previous week; `equal_periods` excludes today.
    """
    return _with_week_over_week_metrics(
        _aggregate_current_and_previous_week(billing, as_of, key, equal_periods), rate
    )


def build_weekly_cost_summary(
    billing: DataFrame,
    as_of: datetime,
    *,
    key: str = "sku_name",
    rate: Decimal = FLAT_RATE,
    equal_periods: bool = False,
) -> DataFrame:
    """Build one platform-wide `compare_usage_week_over_week` row, with the top `key` by usage."""
    usage_sort_key = F.when(
        F.col(key).isNotNull(), F.struct(-F.col("current_dbus"), key)
    )
    platform_totals = _aggregate_current_and_previous_week(
        billing, as_of, key, equal_periods
    ).agg(
        null_to_zero(F.sum("current_dbus")).alias("current_dbus"),
        null_to_zero(F.sum("previous_dbus")).alias("previous_dbus"),
        F.min_by(key, usage_sort_key).alias("top_spender"),
    )
    return _with_week_over_week_metrics(platform_totals, rate)


def build_cost_findings(
    billing: DataFrame, as_of: datetime, *, rate: Decimal = FLAT_RATE
) -> DataFrame:
    """Build the weekly summary and one finding per SKU, each with a human-readable description."""
    summary = build_weekly_cost_summary(billing, as_of, rate=rate)
    per_sku = compare_usage_week_over_week(billing, as_of, rate=rate)
    findings = union_with_label(
        "analysis_type",
        {
            "weekly_summary": summary.withColumn("agent_name", F.lit("ALL")),
            "agent_finding": per_sku.withColumnRenamed("sku_name", "agent_name"),
        },
    )
    trend_text = F.when(
        F.col("cost_change_pct").isNull(), "No usage to compare with."
    ).otherwise(
        F.format_string("Usage moved %+.1f%% from last week.", "cost_change_pct")
    )
    summary_text = F.concat_ws(
        " ",
        F.format_string("Spent $%.2f this week.", "total_cost"),
        trend_text,
        F.concat(F.lit("Top spender: "), "top_spender", F.lit(".")),
    )
    return findings.select(
        "analysis_type",
        "agent_name",
        "current_dbus",
        "previous_dbus",
        "total_cost",
        "cost_change_pct",
        "alert",
        "top_spender",
        summary_text.alias("summary"),
    )


def _sum_dbus(output_col: str = "total_dbus") -> Column:
    return F.sum("total_dbus").cast("double").alias(output_col)


def _get_top_by_usage(
    totals: DataFrame, limit: int, tiebreakers: Sequence[str], per: Sequence[str]
) -> DataFrame:
    """Return the top rows by usage, ranking on exact decimal sums before casting to double."""
    top_usage = top_n(totals, limit, desc_sort_keys("total_dbus", *tiebreakers), per)
    return top_usage.withColumn("total_dbus", F.col("total_dbus").cast("double"))


def _aggregate_current_and_previous_week(
    billing: DataFrame, as_of: datetime, key: str, equal_periods: bool
) -> DataFrame:
    is_current_week = F.col("usage_date") >= date_before(as_of, 7)
    usage = get_recent_usage(billing, as_of, since=14, until=1 if equal_periods else 0)
    return usage.groupBy(key).agg(
        null_to_zero(sum_where("total_dbus", is_current_week)).alias("current_dbus"),
        null_to_zero(sum_where("total_dbus", ~is_current_week)).alias("previous_dbus"),
    )


def _with_week_over_week_metrics(weekly_totals: DataFrame, rate: Decimal) -> DataFrame:
    change_pct = F.when(
        F.col("previous_dbus") > 0, percent_change("current_dbus", "previous_dbus")
    )
    return weekly_totals.withColumns(
        {
            "current_dbus": F.col("current_dbus").cast("double"),
            "previous_dbus": F.col("previous_dbus").cast("double"),
            "total_cost": F.col("current_dbus").cast("double") * float(rate),
            "cost_change_pct": change_pct,
            "alert": is_true(exceeds(change_pct, INCREASE_ALERT_THRESHOLD_PCT)),
        }
    )
