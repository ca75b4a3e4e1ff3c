"""Evaluate a lookback-window rule at one timestamp, or at thousands with a shared scan.

Operators that take `at: RunSpec` need only one implementation. Given a datetime they filter and
aggregate. Given `MultiRun` they return that result for each run, prefixed with its key columns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.functions.periods import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    from_micros,
    filter_lookback,
    to_micros,
    shift_time,
    time_bucket_index,
    utc,
    utc_date,
)
from telemark.plans.stacking import union_by_name

# Reduces rows by the given keys and can be reapplied to its own output, e.g. a Tally or a top-k.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]

# Row limit for broadcasting tables derived from the runs (about 40 MB).
MAX_BROADCAST_ROWS = 500_000
# Above this many overlapping windows, it is cheaper to pre-aggregate full panes and reuse them.
DENSE_OVERLAP = 16
# Maximum time bucket width per scope when raw rows have to be shuffled.
_SHUFFLE_STEP = 15 * MINUTE
# Shuffled rows are also salted into this many buckets to reduce skew from hot scopes.
_NUM_SALT_BUCKETS = 16
# Length of a block of runs, in windows. Rows in its last window are replicated to the next block.
_SPANS_PER_BLOCK = 8
# Target number of replicated rows per task, small enough to sort without spilling.
_COPIES_PER_TASK = 1_000_000
# Pre-aggregate the whole input if a single task would receive more raw rows than this.
MAX_GATHERED_ROWS = 2_000_000


@dataclass(frozen=True)
class SingleRun:
    """A single platform-wide run."""

    as_of: datetime
    scope = ()
    keys = ()
    gathered_keys = ()

    @property
    def first(self) -> datetime:
        """The run timestamp in UTC."""
        return utc(self.as_of)

    last = first

    @property
    def time(self) -> Column:
        """The run timestamp as a literal column."""
        return F.lit(self.first)

    def trailing(
        self, rows: DataFrame, ts_col: str, span: timedelta, reduce: Reducer
    ) -> DataFrame:
        """Aggregate the rows in `[run - span, run]`."""
        return reduce(filter_lookback(rows, ts_col, self.as_of, span), ())

    trailing_parts = trailing

    def gathered(
        self,
        rows: DataFrame,
        ts_col: str,
        span: timedelta,
        _by: Sequence[str],
        reduce: Reducer,
    ) -> DataFrame:
        """Delegate to `trailing`, since a single window needs no row replication."""
        return self.trailing(rows, ts_col, span, reduce)

    def is_dense(self, _span: timedelta) -> bool:
        """Return False, since a single run has no overlapping windows."""
        return False

    def on_date(self, rows: DataFrame, date: str) -> DataFrame:
        """Filter rows to the run's UTC date."""
        return rows.filter(F.col(date) == self.first.date())


@dataclass(frozen=True)
class MultiRun:
    """Distinct runs, each with a `run_timestamp` and limited to rows matching its `scope` columns.

    Time is split into fixed panes, and panes into slices (`_piece`) at every window boundary.
    Each row belongs to one slice, so only per-slice aggregates are replicated to overlapping runs.

        panes     |           |           |           |
        run A           [-----------------------]
        run B                [-----------------------]
        slices          |    ||           |     |    |
    """

    table: DataFrame
    scope: tuple[str, ...]
    first: datetime
    last: datetime
    count: int
    # Maximum number of runs for any scope in one clock hour and in one day.
    hourly_peak: int
    daily_peak: int

    @classmethod
    def at(cls, spark: SparkSession, times: Sequence[datetime]) -> MultiRun:
        """Create platform-wide runs at the given timestamps."""
        times = sorted({utc(ts) for ts in times})
        iso_strings = F.split(F.lit(",".join(ts.isoformat() for ts in times)), ",")
        timestamps = F.explode(iso_strings.cast("array<timestamp>")).alias(
            "run_timestamp"
        )
        runs_df = spark.range(1, numPartitions=1).select(timestamps)
        peaks = (
            max(Counter((t - EPOCH) // unit for t in times).values())
            for unit in (HOUR, DAY)
        )
        return cls(runs_df, (), times[0], times[-1], len(times), *peaks)

    @classmethod
    def listed_in(cls, df: DataFrame, scope: Sequence[str] = ()) -> MultiRun:
        """Create runs from a DataFrame, collecting only one row of statistics to the driver."""
        runs_df = df.select(*scope, "run_timestamp").distinct()
        micros = F.unix_micros("run_timestamp")
        day = time_bucket_index("run_timestamp", DAY).alias("day")
        hour = time_bucket_index("run_timestamp", HOUR)
        hourly_df = runs_df.groupBy(*scope, day, hour).agg(
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
            F.count("*").alias("hourly"),
        )
        daily_count = F.sum("hourly").over(Window.partitionBy(*scope, "day"))
        stats_df = hourly_df.withColumn("daily", daily_count).agg(
            F.min("first"),
            F.max("last"),
            F.sum("hourly"),
            F.max("hourly"),
            F.max("daily"),
        )
        first, last, *counts = (stat or 0 for stat in stats_df.first())
        return cls(
            runs_df, tuple(scope), from_micros(first), from_micros(last), *counts
        )

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a run."""
        return (*self.scope, "run_timestamp")

    @property
    def gathered_keys(self) -> tuple[str, ...]:
        """`keys` plus the partition columns of `gathered`, timestamp first for faster sorting."""
        return ("run_timestamp", *self.scope, "_block", "_salt")

    @property
    def time(self) -> Column:
        """The run timestamp column."""
        return F.col("run_timestamp")

    def is_dense(self, span: timedelta) -> bool:
        """Return whether too many windows overlap to replicate every slice to each efficiently."""
        return self._overlap(span) > DENSE_OVERLAP

    def visible(self, rows: DataFrame, ts_col: str, span: timedelta) -> DataFrame:
        """Filter to rows between the start of the first run's window and the last run."""
        return filter_lookback(rows, ts_col, self.last, self.last - self.first + span)

    def trailing(
        self, rows: DataFrame, ts_col: str, span: timedelta, reduce: Reducer
    ) -> DataFrame:
        """Aggregate the rows in `[run - span, run]` for each run."""
        return reduce(self.trailing_parts(rows, ts_col, span, reduce), self.keys)

    def trailing_parts(
        self, rows: DataFrame, ts_col: str, span: timedelta, reduce: Reducer
    ) -> DataFrame:
        """Return each run's partial aggregates, before the final merge in `trailing`."""
        width = self._pane_width(span)
        run_panes = self._covered(span, width)
        partials_df = self._reduce_pieces(
            self.visible(rows, ts_col, span), ts_col, width, run_panes, reduce
        )
        join_keys = [*self.scope, "_pane"]
        if self.is_dense(span):
            join_keys.append("_whole")
            pane_start = F.when(F.col("_whole"), F.col("_pane") * to_micros(width))
            exploded_df = partials_df.withColumn(
                "_whole", F.explode(F.lit([True, False]))
            )
            exploded_df = exploded_df.withColumn(
                "_piece", F.coalesce(pane_start, "_piece")
            )
            partials_df = reduce(exploded_df, [*join_keys, "_piece"])
        return _join_parts_to_runs(partials_df, run_panes, join_keys)

    def gathered(
        self,
        rows: DataFrame,
        ts_col: str,
        span: timedelta,
        by: Sequence[str],
        reduce: Reducer,
    ) -> DataFrame:
        """Return each run's raw or pre-aggregated rows, partitioned for grouping.

        Grouping the result by `gathered_keys` and `by` needs no further shuffle. This suits
        metrics that gain little from partial aggregation, such as exact percentiles. Rows are
        shuffled to a block of adjacent runs before being replicated to the runs that include them.
        """
        width = _SPANS_PER_BLOCK * span
        partition_keys = [*self.scope, "_block", "_salt"]

        def add_partition_keys(df: DataFrame) -> DataFrame:
            blocks = F.explode(
                F.sequence(
                    time_bucket_index(ts_col, width),
                    time_bucket_index(shift_time(ts_col, span), width),
                )
            )
            salt = F.pmod(F.xxhash64(*by), F.lit(_NUM_SALT_BUCKETS))
            return df.withColumn("_block", blocks).withColumn("_salt", salt)

        rows = self.visible(rows, ts_col, span)
        sizes_df = (
            add_partition_keys(rows)
            .groupBy(*partition_keys)
            .count()
            .agg(F.sum("count"), F.max("count"))
        )
        total_rows, max_group_rows = (size or 0 for size in sizes_df.first())
        if max_group_rows > MAX_GATHERED_ROWS:
            partials_df = self._reduce_pieces(
                rows, ts_col, span, self._covered(span, span), reduce
            )
            rows = partials_df.withColumn(ts_col, F.timestamp_micros("_piece"))

        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, total_rows * self._overlap(span) // _COPIES_PER_TASK
        )
        run_times_df = self.table.groupBy(
            *self.scope, time_bucket_index(self.time, width).alias("_block")
        ).agg(F.collect_list(self.time).alias("_times"))
        partitioned_df = add_partition_keys(rows).repartition(
            num_partitions, *partition_keys
        )
        if self.count <= MAX_BROADCAST_ROWS:
            joined_df = partitioned_df.join(
                F.broadcast(run_times_df), [*self.scope, "_block"]
            )
        else:
            salts = F.explode(
                F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1).cast("long"))
            )
            salted_df = run_times_df.withColumn("_salt", salts).repartition(
                num_partitions, *partition_keys
            )
            joined_df = partitioned_df.join(
                salted_df.hint("shuffle_hash"), partition_keys
            )
        exploded_df = joined_df.withColumn("run_timestamp", F.explode("_times")).drop(
            "_times"
        )
        return exploded_df.filter(
            F.col(ts_col).between(shift_time(self.time, -span), self.time)
        )

    def trailing_for(
        self,
        keys_df: DataFrame,
        rows: DataFrame,
        ts_col: str,
        span: timedelta,
        reduce: Reducer,
    ) -> DataFrame:
        """Like `trailing`, but limit each run to rows matching its non-run columns in `keys_df`."""
        width = self._pane_width(span)
        run_panes = self._covered(span, width)
        partials_df = self._reduce_pieces(
            self.visible(rows, ts_col, span), ts_col, width, run_panes, reduce
        )
        partials_df = partials_df.withColumn(
            "_pane", time_bucket_index(F.timestamp_micros("_piece"), span)
        )
        # Wrap the keys in a struct to make the join null-safe.
        key_struct = F.struct(*keys_df.drop(*self.keys).columns).alias("_names")
        key_panes_df = (
            replace(self, table=keys_df.select(*self.keys, key_struct))
            ._covered(span, span)
            .rows
        )
        join_keys = [*self.scope, "_pane", "_names"]
        matched_df = _join_parts_to_runs(
            partials_df.select("*", key_struct),
            _SizeBoundedFrame(key_panes_df, math.inf),
            join_keys,
        )
        return reduce(matched_df, self.keys)

    def at_both_ends(
        self,
        rows: DataFrame,
        ts_col: str,
        span: timedelta,
        width: timedelta,
        reduce: Reducer,
    ) -> DataFrame:
        """Like `trailing`, but use only each window's first and last bucket of size `width`."""
        run_panes = self._covered(span, width, only_ends=True)
        partials_df = self._reduce_pieces(
            self.visible(rows, ts_col, span), ts_col, width, run_panes, reduce
        )
        return reduce(
            _join_parts_to_runs(partials_df, run_panes, [*self.scope, "_pane"]),
            self.keys,
        )

    def on_date(self, rows: DataFrame, date: str) -> DataFrame:
        """Join rows to runs on scope and the run's UTC date."""
        return self.matching(rows, date, utc_date(self.time))

    def matching(self, rows: DataFrame, join_col: str, run_expr: Column) -> DataFrame:
        """Join rows to runs in the same scope where `join_col` equals the run's `run_expr`."""
        runs = _SizeBoundedFrame(self.table.withColumn(join_col, run_expr), self.count)
        return rows.join(runs.for_join, [*self.scope, join_col])

    def with_details(self, rows: DataFrame, details: DataFrame) -> DataFrame:
        """Join `rows` on the run keys to `details`, which has one narrow row per run."""
        return rows.join(
            _SizeBoundedFrame(details, self.count).for_join, list(self.keys)
        )

    def _overlap(self, span: timedelta) -> int:
        hours = math.ceil(span / HOUR)
        days = math.ceil(span / DAY)
        return min(self.hourly_peak * hours, self.daily_peak * days)

    def _pane_width(self, span: timedelta) -> timedelta:
        """Choose a pane width that balances full panes against edge slices when runs are dense."""
        return span / math.isqrt(self._overlap(span)) if self.is_dense(span) else span

    def _covered(
        self, span: timedelta, width: timedelta, only_ends: bool = False
    ) -> _SizeBoundedFrame:
        """Return one row per run and pane, with `[_from, _to)` clipped to the run's window."""
        start = shift_time(self.time, -span)
        bounds = time_bucket_index(start, width), time_bucket_index(self.time, width)
        panes = F.explode(
            F.array_distinct(F.array(*bounds)) if only_ends else F.sequence(*bounds)
        )
        lower = F.greatest(F.unix_micros(start), F.col("_pane") * to_micros(width))
        upper = F.least(
            F.unix_micros(self.time) + 1, (F.col("_pane") + 1) * to_micros(width)
        )
        run_panes_df = self.table.withColumn("_pane", panes).withColumns(
            {"_from": lower, "_to": upper, "_whole": upper - lower == to_micros(width)}
        )
        return _SizeBoundedFrame(
            run_panes_df, self.count * (2 if only_ends else span // width + 2)
        )

    def _reduce_pieces(
        self,
        rows: DataFrame,
        ts_col: str,
        width: timedelta,
        run_panes: _SizeBoundedFrame,
        reduce: Reducer,
    ) -> DataFrame:
        pane_keys = [*self.scope, "_pane"]
        boundaries_df = run_panes.rows.select(
            *pane_keys, F.explode(F.array("_from", "_to")).alias("_piece")
        )
        next_boundary = F.lead("_piece").over(
            Window.partitionBy(*pane_keys).orderBy("_piece")
        )
        slices_df = boundaries_df.withColumn("_piece_end", next_boundary).filter(
            "_piece < _piece_end"
        )
        if 2 * run_panes.max_rows <= MAX_BROADCAST_ROWS:
            step, join_keys = width, [*self.scope, "_step"]
            slices_df = F.broadcast(slices_df.withColumn("_step", F.col("_pane")))
        else:
            step, join_keys = min(width, _SHUFFLE_STEP), [*self.scope, "_step", "_salt"]
            bounds = (
                F.timestamp_micros(F.expr(bound))
                for bound in ("_piece", "_piece_end - 1")
            )
            steps = F.explode(
                F.sequence(*(time_bucket_index(bound, step) for bound in bounds))
            )
            salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
            slices_df = (
                slices_df.withColumn("_step", steps)
                .withColumn("_salt", salts)
                .hint("merge")
            )
            rows = rows.withColumn(
                "_salt", F.pmod(F.hash(ts_col), F.lit(_NUM_SALT_BUCKETS))
            )
        event_micros = F.unix_micros(ts_col)
        joined_df = (
            rows.withColumn("_step", time_bucket_index(ts_col, step))
            .join(slices_df, join_keys)
            .filter(
                (event_micros >= F.col("_piece")) & (event_micros < F.col("_piece_end"))
            )
        )
        return reduce(joined_df, [*pane_keys, "_piece"])


RunSpec = datetime | MultiRun
RunTimestamps = Sequence[datetime]


def as_runs(at: RunSpec) -> SingleRun | MultiRun:
    """Wrap a datetime in a `SingleRun`, or return a `MultiRun` unchanged."""
    return SingleRun(at) if isinstance(at, datetime) else at


def evaluate_per_run(
    times: RunTimestamps, rule: Callable[[datetime], DataFrame]
) -> DataFrame:
    """Evaluate `rule` at each of a few timestamps and union the results, adding `run_timestamp`."""
    return union_by_name(
        rule(as_of).withColumn("run_timestamp", F.lit(as_of)) for as_of in times
    )


def evaluate_batched_runs(
    source: DataFrame, times: RunTimestamps, rule: Callable[[RunSpec], DataFrame]
) -> DataFrame:
    """Like `evaluate_per_run`, but share scans of `source` across any number of timestamps."""
    if len(times) == 1:
        return evaluate_per_run(times, rule)
    return rule(MultiRun.at(source.sparkSession, times))


@dataclass(frozen=True)
class _SizeBoundedFrame:
    """A DataFrame with a known maximum row count; Spark's estimate ignores rows from `explode`."""

    rows: DataFrame
    max_rows: float

    @property
    def for_join(self) -> DataFrame:
        return self.rows.hint(
            "broadcast" if self.max_rows <= MAX_BROADCAST_ROWS else "merge"
        )


def _join_parts_to_runs(
    partials_df: DataFrame, run_panes: _SizeBoundedFrame, join_keys: list[str]
) -> DataFrame:
    in_window = (F.col("_piece") >= F.col("_from")) & (F.col("_piece") < F.col("_to"))
    return partials_df.join(run_panes.for_join, join_keys).filter(in_window)
