"""Top-N, running values and ranks that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from telemark.session import materialize

SortKeys = Sequence[Column | str]


def asc_sort_keys(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def desc_sort_keys(metric_col: str, *tiebreakers: str) -> list[Column]:
    """Return sort keys for `metric_col` descending, then `tiebreakers` ascending, with nulls last."""
    return [F.desc_nulls_last(metric_col), *asc_sort_keys(*tiebreakers)]


def top_n(
    df: DataFrame, limit: int, sort_keys: SortKeys, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows, overall or per group, limiting each task before the shuffle."""
    if not per:
        return df.orderBy(*sort_keys).limit(limit)
    return top_n_with_row_number(df, limit, sort_keys, per, "_place").drop("_place")


def top_n_with_row_number(
    df: DataFrame,
    limit: int,
    sort_keys: SortKeys,
    per: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Return the `top_n` rows with a 1-based row number within each group."""
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*sort_keys))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def compute_running_values(
    df: DataFrame,
    sort_keys: SortKeys,
    per: Sequence[str] = (),
    *,
    sums: Sequence[str] = (),
    fill_forward: Sequence[str] = (),
    fill_backward: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running sums, or forward-fill or backward-fill their nulls.

    Equivalent to a window partitioned by `per` and ordered by `sort_keys`, but scales to groups
    of any size. Rows are split into roughly equal range partitions that are scanned independently,
    then values are carried over for groups that span partitions. `sort_keys` must be ascending
    if `fill_backward` is used.
    """
    partitioned = df.repartitionByRange(*per, *sort_keys).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both passes below the same partitioning.
    partitioned = materialize(partitioned).withColumn(
        "_group", F.struct("_range", *per)
    )

    def cumulative_window(*keys: Column | str) -> WindowSpec:
        return (
            Window.partitionBy("_group")
            .orderBy(*keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    local_values = {
        name: F.sum(name).over(cumulative_window(*sort_keys)) for name in sums
    }
    local_values |= {
        name: F.last(name, True).over(cumulative_window(*sort_keys))
        for name in fill_forward
    }
    for name in fill_backward:
        local_values[name] = F.last(name, True).over(
            cumulative_window(*map(F.desc, sort_keys))
        )

    merged_values = {
        name: F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0)) for name in sums
    }
    for name in (*fill_forward, *fill_backward):
        merged_values[name] = F.coalesce(name, f"_carried.{name}")

    # Safe to broadcast: at most two rows per partition, since only its first and last groups
    # can cross a partition boundary.
    carryover = F.broadcast(
        _compute_range_carryover(
            partitioned, sort_keys, per, sums, fill_forward, fill_backward
        )
    )
    joined = partitioned.withColumns(local_values).join(carryover, "_group", "left")
    return joined.withColumns(merged_values).select(*df.columns)


def _compute_range_carryover(
    partitioned: DataFrame,
    sort_keys: SortKeys,
    per: Sequence[str],
    sums: Sequence[str],
    fill_forward: Sequence[str],
    fill_backward: Sequence[str],
) -> DataFrame:
    """Compute the values to carry into each range partition for groups that span partitions."""

    def sort_key_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(*sort_keys))

    partial_aggs = partitioned.groupBy("_range", *per).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.max_by(name, sort_key_if_not_null(name)).alias(name)
            for name in fill_forward
        ),
        *(
            F.min_by(name, sort_key_if_not_null(name)).alias(name)
            for name in fill_backward
        ),
    )
    group_window = Window.partitionBy(*per)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = group_window.orderBy(F.desc("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(
            F.last(name, True).over(preceding_window).alias(name)
            for name in fill_forward
        ),
        *(
            F.last(name, True).over(following_window).alias(name)
            for name in fill_backward
        ),
    )
    return partial_aggs.select(
        F.struct("_range", *per).alias("_group"),
        carryover.alias("_carried"),
        F.count("*").over(group_window).alias("_parts"),
    ).filter(F.col("_parts") > 1)


def with_row_number(
    df: DataFrame, sort_keys: SortKeys, per: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as `position`. Scales to groups of any size."""
    numbered = compute_running_values(
        df.withColumn("position", F.lit(1)), sort_keys, per, sums=["position"]
    )
    return numbered.withColumn("position", F.col("position").cast("int"))


def with_rank(
    df: DataFrame, metric_col: str, per: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's rank within its group by `metric_col` descending, with gaps after ties.

    Ties are aggregated first so that they don't skew a range partition. The `metric_col` and
    `per` columns must not contain nulls. `df` is scanned twice.
    """
    value_counts = df.groupBy(*per, metric_col).agg(
        F.count("*").alias("_tied"), F.count("*").alias(output_col)
    )
    value_counts = compute_running_values(
        value_counts, [F.desc(metric_col)], per, sums=[output_col]
    )
    ranks = value_counts.select(
        *per, metric_col, (F.col(output_col) - F.col("_tied") + 1).alias(output_col)
    )
    return df.join(ranks, [*per, metric_col])
