"""Incrementally maintain a result table that matches its batch definition for out-of-order input.

A watermark would drop late rows, and a state store without one would grow unbounded. Instead,
each batch is reduced to mergeable partial aggregates, partitioned by day and batch. Only the keys
and hours of the result that the batch can affect are then recomputed from them. Both steps
overwrite the output of any interrupted attempt, so every row is counted exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.periods import DAY, EPOCH, HOUR, midnight, time_bucket_index
from telemark.plans.runs import MAX_BROADCAST_ROWS
from telemark.plans.stacking import union_by_name
from telemark.plans.tally import Tally
from telemark.session import materialize
from telemark.sources.store import Store, Table
from telemark.sources.telemetry import Inputs
from telemark.streaming.partials import PartialAggregates
from telemark.streaming.stretches import RangeSet


@dataclass(frozen=True)
class Rollup:
    """The table `name`, defined as `publish(tally(facts(inputs)))`.

    `facts` is a row-wise transform, and `bucket` is the time column in the grouping keys of
    `tally`. A result row depends on buckets from `looks_back` before to `looks_ahead` after its
    `dated_by` value. If `subject` lists key columns, it depends only on partials with the same key.
    If results can be merged in place of their underlying partials, `as_partials` converts them
    back, so a batch doesn't need to read older partials.
    """

    name: str
    facts: Callable[[Inputs], DataFrame]
    tally: Tally
    bucket: str
    publish: Callable[[DataFrame], DataFrame]
    dated_by: str
    looks_back: timedelta = timedelta(0)
    looks_ahead: timedelta = timedelta(0)
    subject: tuple[str, ...] = ()
    as_partials: Callable[[DataFrame], DataFrame] | None = None

    def open(self, inputs: Inputs, store: Store) -> RollupTable:
        """Open this rollup's table in `store`, reading from batch or streaming `inputs`."""
        return RollupTable(self, inputs, store)


class RollupTable:
    """A materialized `Rollup`. Pass each micro-batch of its input, `rows`, to `absorb`."""

    def __init__(self, rollup: Rollup, inputs: Inputs, store: Store):
        self.rollup, self.store = rollup, store
        facts = rollup.facts(inputs).filter(F.col(rollup.bucket).isNotNull())
        self.rows = facts.select(*rollup.tally.columns)
        table = Table.like(
            f"{rollup.name}_partials", rollup.tally(self.rows), rollup.bucket
        )
        self.partials = PartialAggregates(store, table, rollup.tally)
        empty_results = rollup.publish(store.read(table, days=()))
        self.results = Table.like(rollup.name, empty_results, rollup.dated_by)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of `rows` into the table. Idempotent for the same batch and ID."""
        is_retry = not self.partials.begin(batch_id)
        new_partials = materialize(self.rollup.tally(batch_df))
        hours, row_count = new_partials.agg(
            F.collect_set(_hour_index(self.partials.table)), F.count("*")
        ).first()
        if not hours:
            return
        hour_starts = [EPOCH + hour * HOUR for hour in hours]
        days = {start.date() for start in hour_starts}
        self.partials.add(new_partials, batch_id)
        # A failed attempt may have partially overwritten a day, so a retry rebuilds whole days.
        if (
            is_retry
            or self.results.has_dates_only
            or not self.store.exists(self.results)
        ):
            self._rebuild_days(days)
        else:
            self._revise(
                new_partials, row_count, self._stale(RangeSet.of(hour_starts, HOUR))
            )
        self.partials.compact(days, batch_id)

    def read(self) -> DataFrame:
        """Return the current results."""
        return self.store.read(self.results)

    def _rebuild_days(self, changed_days: set[date]) -> None:
        days = self._stale(RangeSet.of(map(midnight, changed_days), DAY)).days
        stale = RangeSet.of(map(midnight, days), DAY)
        rebuilt = self.rollup.publish(self._partials_behind(stale))
        self.store.replace_days(
            self.results, rebuilt.filter(stale.covers(self.results)), stale.days
        )

    def _revise(self, new_partials: DataFrame, row_count: int, stale: RangeSet) -> None:
        rollup = self.rollup
        existing = self.store.read(self.results, stale.days)
        is_stale = stale.covers(self.results)
        if rollup.as_partials:
            partials = union_by_name(
                [new_partials, rollup.as_partials(existing.filter(is_stale))]
            )
        else:
            partials = self._partials_behind(stale)
        if rollup.subject:
            updated = self._with_touched_rebuilt(
                existing, partials, new_partials, row_count
            )
        else:
            updated = union_by_name(
                [rollup.publish(partials).filter(is_stale), existing.filter(~is_stale)]
            )
        self.store.replace_days(self.results, updated, stale.days)

    def _with_touched_rebuilt(
        self,
        existing: DataFrame,
        partials: DataFrame,
        new_partials: DataFrame,
        row_count: int,
    ) -> DataFrame:
        """Return `existing` with only the keys and hours affected by `new_partials` recomputed."""
        rollup, source = self.rollup, self.partials.table
        join_key = F.struct(*rollup.subject)
        lookahead, lookback = (
            math.ceil(duration / HOUR)
            for duration in (rollup.looks_ahead, rollup.looks_back)
        )

        def join_affected_keys(
            df: DataFrame, table: Table, hours_before: int, hours_after: int, how: str
        ) -> DataFrame:
            hours = F.explode(
                F.sequence(
                    _hour_index(source) - hours_before,
                    _hour_index(source) + hours_after,
                )
            )
            affected_keys = new_partials.select(
                join_key.alias("_subject"), hours.alias("_hour")
            ).distinct()
            can_broadcast = (
                row_count * (hours_before + 1 + hours_after) <= MAX_BROADCAST_ROWS
            )
            condition = (join_key == F.col("_subject")) & (
                _hour_index(table) == F.col("_hour")
            )
            return df.join(
                affected_keys.hint("broadcast" if can_broadcast else "merge"),
                condition,
                how,
            )

        rebuilt = rollup.publish(
            join_affected_keys(
                partials, source, lookahead + lookback, lookahead + lookback, "semi"
            )
        )
        return union_by_name(
            [
                join_affected_keys(rebuilt, self.results, lookahead, lookback, "semi"),
                join_affected_keys(existing, self.results, lookahead, lookback, "anti"),
            ]
        )

    def _stale(self, changed: RangeSet) -> RangeSet:
        return changed.widened(self.rollup.looks_ahead, self._looks_back())

    def _partials_behind(self, stale: RangeSet) -> DataFrame:
        input_ranges = stale.widened(self._looks_back(), self.rollup.looks_ahead)
        return self.partials.read(input_ranges.days).filter(
            input_ranges.covers(self.partials.table)
        )

    def _looks_back(self) -> timedelta:
        stored_days = self.partials.days()
        return min(self.rollup.looks_back, max(stored_days) - min(stored_days) + DAY)


def _hour_index(table: Table) -> Column:
    """Return the `dated_by` column of `table` as whole hours since the epoch."""
    if table.has_dates_only:
        return F.unix_date(table.dated_by) * (DAY // HOUR)
    return time_bucket_index(table.dated_by, HOUR)
