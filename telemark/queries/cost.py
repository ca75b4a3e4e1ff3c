"""Usage and spend queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.operators import savings, spend, usage
from telemark.queries import AS_OF
from telemark.sources.telemetry import read_source, read_sources


def usage_by_sku_endpoint(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return this week's top 50 combinations of SKU, product and endpoint by usage."""
    return usage.usage_by_sku_endpoint(read_source(spark, "billing", location), as_of)


def serving_usage(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return this week's top 30 pairs of serving endpoint and SKU by usage."""
    return usage.serving_usage(read_source(spark, "billing", location), as_of)


def usage_by_sku(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return this week's usage per SKU."""
    billing_df = read_source(spark, "billing", location)
    return usage.compute_usage_by_sku(billing_df, as_of).orderBy(F.desc("total_dbus"))


def previous_week_usage(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the previous week's usage per SKU."""
    return usage.previous_week_usage(read_source(spark, "billing", location), as_of)


def usage_by_product(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return this week's usage and SKU count per billing product."""
    billing_df = read_source(spark, "billing", location)
    return usage.usage_by_product(billing_df, as_of).orderBy(F.desc("total_dbus"))


def daily_usage(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """The platform's usage per date over two weeks."""
    billing_df = read_source(spark, "billing", location)
    return usage.daily_usage(billing_df, as_of).orderBy("usage_date")


def daily_usage_by_product(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily usage per billing product for the last two weeks."""
    billing_df = read_source(spark, "billing", location)
    return usage.compute_daily_usage_by_product(billing_df, as_of).orderBy("usage_date")


def weekly_cost_summary(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return this week's cost, the week-over-week change and the top SKU by usage."""
    return usage.build_weekly_cost_summary(
        read_source(spark, "billing", location), as_of
    )


def usage_week_over_week(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each SKU's usage week over week, flagging increases above 50%."""
    return usage.compare_usage_week_over_week(
        read_source(spark, "billing", location), as_of
    )


def cost_attribution(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank this week's spend by endpoint, SKU, product, date and endpoint-SKU pair."""
    tables = read_sources(spark, location, "billing", "prices")
    return spend.compute_cost_attribution(*tables, as_of)


def daily_spend_profile(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each endpoint's mean daily spend, highest- and lowest-cost dates, and trend."""
    tables = read_sources(spark, location, "billing", "prices")
    return spend.daily_spend_profile(*tables, as_of)


def token_usage_by_model(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one week of token usage and cost per model."""
    tables = read_sources(spark, location, "requests", "prices")
    return spend.token_usage_by_model(*tables, as_of)


def budget_projection(
    spark: SparkSession, location: str, as_of: datetime = AS_OF, budget: float = 40_000
) -> DataFrame:
    """Compare month-to-date and projected month-end spend with the monthly budget."""
    tables = read_sources(spark, location, "billing", "prices")
    return spend.project_monthly_spend(*tables, as_of, budget)


def cost_forecast(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast platform and per-endpoint cost for the next seven days using a linear trend."""
    tables = read_sources(spark, location, "billing", "prices")
    return spend.forecast_cost(*tables, as_of)


def cost_per_request(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return this week's cost per request for each endpoint."""
    tables = read_sources(spark, location, "billing", "requests", "prices")
    return spend.cost_per_request(*tables, as_of)


def cost_by_agent_and_model(spark: SparkSession, location: str) -> DataFrame:
    """Allocate each endpoint's cost to its models in proportion to token usage."""
    tables = read_sources(spark, location, "billing", "requests", "prices")
    return spend.allocate_cost_by_agent_and_model(*tables)


def savings_recommendations(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return cost-saving actions and query rewrites, ranked by estimated weekly savings."""
    tables = read_sources(
        spark, location, "billing", "requests", "query_history", "prices"
    )
    return savings.build_savings_recommendations(*tables, as_of)
