"""Approximate aggregations over the full history, using fixed-size mergeable sketches.

Raw rows are scanned once to build sketches at the finest grain, which are then merged for rollups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.periods import utc_date
from telemark.operators.facts import build_audit_facts
from telemark.operators.workload import query_pattern

# A KLL sketch of this size has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2048
# 2^14 HyperLogLog buckets have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Number of intermediate tasks that merge the partial frequency sketches before the final merge.
_NUM_MERGE_TASKS = 64


def approx_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate latency percentiles per endpoint and day, per endpoint, and platform-wide."""
    daily_sketches = (
        requests.dropna(subset=["event_time", "latency_ms"])
        .groupBy("endpoint_name", utc_date("event_time").alias("day"))
        .agg(
            F.kll_sketch_agg_bigint("latency_ms", QUANTILE_SKETCH_SIZE).alias("sketch")
        )
    )
    rollups = daily_sketches.rollup("endpoint_name", "day").agg(
        _rollup_level_name(("endpoint_day", "endpoint", "platform")),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", F.lit([0.5, 0.95, 0.99]))
    return rollups.withColumn("quantiles", quantiles.cast("array<double>")).select(
        "level",
        "endpoint_name",
        "day",
        F.kll_sketch_get_n_bigint("sketch").alias("value_count"),
        F.col("quantiles")[0].alias("p50_latency_ms"),
        F.col("quantiles")[1].alias("p95_latency_ms"),
        F.col("quantiles")[2].alias("p99_latency_ms"),
    )


def approx_active_principals(audit: DataFrame) -> DataFrame:
    """Estimate distinct users and IPs per service and day, per service, and platform-wide."""
    distinct_columns = {"user_count": "user_email", "ip_count": "source_ip_address"}

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        hashed_value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed_value, DISTINCT_SKETCH_BITS)

    events = build_audit_facts(audit).filter(F.col("event_time").isNotNull())
    daily_sketches = events.groupBy(
        "service_name", utc_date("event_time").alias("day")
    ).agg(
        F.count("*").alias("event_count"),
        *(
            build_hll_sketch(column).alias(name)
            for name, column in distinct_columns.items()
        ),
    )
    rollups = daily_sketches.rollup("service_name", "day").agg(
        _rollup_level_name(("service_day", "service", "platform")),
        F.sum("event_count").alias("event_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_columns
        ),
    )
    return rollups.select(
        "level", "service_name", "day", "event_count", *distinct_columns
    )


def approx_frequent_query_patterns(
    query_history: DataFrame, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate counts for query patterns that make up at least `min_share` of all statements.

    The estimation error is below `0.25 * min_share` and the cutoff is `0.75 * min_share`, so there
    are no false negatives and no pattern with a share below `0.5 * min_share` is reported.
    """
    # The sketch's maximum error is 3.5 / map size of the row count, and its load factor is 0.75.
    max_items_tracked = F.lit(round(12 / min_share))
    partial_sketches = (
        query_history.filter(F.col("statement_text").isNotNull())
        .select(query_pattern().alias("item"), F.spark_partition_id().alias("task"))
        .groupBy(F.col("task") % _NUM_MERGE_TASKS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("item"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("statements"),
        )
    )
    # Group by a constant so that empty input produces no group, and therefore no sketch to merge.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("statements").alias("total_statements"),
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), max_items_tracked)
    )
    return merged_sketch.select(
        estimates.alias("query_pattern", "estimated_count"), "total_statements"
    ).filter(F.col("estimated_count") >= F.col("total_statements") * (0.75 * min_share))


def _rollup_level_name(level_names: Sequence[str]) -> Column:
    """Return the rollup level's name, given `level_names` ordered from finest to coarsest."""
    return F.lit(list(level_names))[F.bit_count(F.grouping_id())].alias("level")
