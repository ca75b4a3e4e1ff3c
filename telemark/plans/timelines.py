"""Sort-based time-series lookups that avoid the row explosion of range joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.measures import is_true
from telemark.functions.periods import shift_time
from telemark.plans.ordering import compute_running_values
from telemark.plans.stacking import explode_variants, union_by_name


def as_of_join(
    probes_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    probe_ts_col: str,
    state_ts_col: str,
    probe_id_col: str,
) -> DataFrame:
    """Add the latest non-null value of each state column at or before each probe row's timestamp.

    Key matching is null-safe. `probe_id_col` distributes rows with equal timestamps across tasks.
    """
    value_cols = [
        name for name in states_df.columns if name not in (*keys, state_ts_col)
    ]
    timeline_df = union_by_name(
        [
            states_df.withColumnRenamed(state_ts_col, probe_ts_col).withColumn(
                "_is_probe", F.lit(False)
            ),
            probes_df.withColumn("_is_probe", F.lit(True)),
        ]
    )
    filled_df = compute_running_values(
        timeline_df,
        [probe_ts_col, "_is_probe", probe_id_col],
        keys,
        fill_forward=value_cols,
    )
    return filled_df.filter("_is_probe").select(*probes_df.columns, *value_cols)


def count_events_in_range(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    start: timedelta,
    end: timedelta,
) -> DataFrame:
    """Count events with matching keys in `[ts_col + start, ts_col + end)` per distinct probe row.

    Adds `nearby_count` and `nearby_first`, the earliest matching timestamp. The count is the
    difference in a running total between the two bounds, so dense ranges add no cost.
    Key matching is null-safe.
    """
    event_counts_df = events_df.groupBy(*keys, F.col(ts_col).alias("_at")).agg(
        F.count("*").alias("_seen")
    )
    bounds = {
        "start": {"_at": shift_time(ts_col, start)},
        "end": {"_at": shift_time(ts_col, end)},
    }
    bounds_df = probes_df.select("*", explode_variants("_bound", bounds))
    timeline_df = union_by_name(
        [
            bounds_df.withColumns({"_is_event": F.lit(False), "_seen": F.lit(0)}),
            event_counts_df.withColumns(
                {"_is_event": F.lit(True), "_next": F.col("_at")}
            ),
        ]
    )
    sort_cols = [
        "_at",
        "_is_event",
        *(name for name in probes_df.columns if name not in keys),
    ]
    timeline_df = compute_running_values(
        timeline_df, sort_cols, keys, sums=["_seen"], fill_backward=["_next"]
    )

    is_start = F.col("_bound") == "start"
    event_count = F.sum(F.when(is_start, -F.col("_seen")).otherwise(F.col("_seen")))
    first_event_ts = F.when(event_count > 0, F.min(F.when(is_start, F.col("_next"))))
    return (
        timeline_df.filter(~F.col("_is_event"))
        .groupBy(*probes_df.columns)
        .agg(event_count.alias("nearby_count"), first_event_ts.alias("nearby_first"))
    )


def sessionize_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Add a per-key session ID, `episode`, grouping intervals that overlap or are within `gap`.

    `intervals_df` must have one row per key and time bucket. This bounds each window partition by
    the number of time buckets, regardless of the key's raw row count.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = is_true(F.col(start_col) <= shift_time(prev_max_end, gap))
    flagged_df = intervals_df.withColumn("episode", (~is_same_session).cast("int"))
    return flagged_df.withColumn("episode", F.sum("episode").over(window))
