"""SQL workload analysis based on query history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from telemark.operators import sketches, workload
from telemark.queries import AS_OF
from telemark.sources.telemetry import read_source


def expensive_queries(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's 20 slowest queries."""
    return workload.get_expensive_queries(
        read_source(spark, "query_history", location), as_of
    )


def slow_query_findings(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's five slowest queries as high-priority findings."""
    return workload.build_slow_query_findings(
        read_source(spark, "query_history", location), as_of
    )


def query_patterns(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 15 query patterns that read the most data in the last day."""
    return workload.query_patterns(read_source(spark, "query_history", location), as_of)


def failed_queries(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's 10 most frequent query failures."""
    return workload.failed_queries(read_source(spark, "query_history", location), as_of)


def top_query_users(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 10 users whose queries read the most data in the last day."""
    return workload.top_query_users(
        read_source(spark, "query_history", location), as_of
    )


def query_cost_by_user(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the weekly query cost and failure rate per user."""
    return workload.query_cost_by_user(
        read_source(spark, "query_history", location), as_of
    )


def query_advice(spark: SparkSession, location: str) -> DataFrame:
    """Return cost drivers and optimization recommendations for each logged query."""
    return workload.build_query_recommendations(
        read_source(spark, "query_history", location)
    )


def query_cache_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return uncached read queries repeated within an hour, and the resources they wasted."""
    return workload.find_query_cache_candidates(
        read_source(spark, "query_history", location)
    )


def approx_frequent_query_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Return the most frequent query patterns across all history, with approximate counts."""
    return sketches.approx_frequent_query_patterns(
        read_source(spark, "query_history", location)
    )
