"""A rollup's partial aggregates, compacted to bound the number of directories read per day.

Each batch adds one directory to every day partition it touches. Once a day has enough of them, they
are compacted with its previous snapshot into a new snapshot that supersedes them. Each day
alternates between two snapshot slots, so one stays intact while the other is written. A snapshot
is valid only once a commit marker records its last batch ID, so a failure never loses data.
"""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from telemark.plans.stacking import union_by_name
from telemark.plans.tally import Tally
from telemark.sources.folders import read_marker_file, write_note
from telemark.sources.store import Store, Table

MAX_LOOSE_BATCHES = 8

_THROUGH = "_through"


class _DayPartition(NamedTuple):
    """A day's snapshot and uncompacted batch paths, and the `spare` slot for its next snapshot."""

    merged: list[str]
    loose: list[str]
    spare: int


class PartialAggregates:
    """The partial aggregates of `tally`, stored in `table` and partitioned by day and batch."""

    def __init__(self, store: Store, table: Table, tally: Tally):
        self.store = store
        self.table = table
        self.tally = tally
        self._mergers = Table(
            f"{table.name}_merged", table.columns, dated_by=table.dated_by
        )

    def begin(self, batch_id: int) -> bool:
        """Mark `batch_id` as started. Return True only if this is definitely its first attempt."""
        marker_path = f"{self.store.root}/_begun/{self.table.name}"
        last_batch_id = read_marker_file(self.store.spark, marker_path)
        write_note(self.store.spark, marker_path, str(batch_id))
        return last_batch_id is None or (
            last_batch_id != "" and int(last_batch_id) < batch_id
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write `rows` for `batch_id`, overwriting any previous attempt."""
        self.store.replace_batch(self.table, rows, batch_id)

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the partial aggregates for `days`, including each batch exactly once."""
        return self._rows([self._day(day) for day in self.days() & set(days)])

    def days(self) -> set[date]:
        """Return the days that have partial aggregates."""
        return self.store.days(self.table)

    def compact(self, days: Collection[date], latest_batch_id: int) -> None:
        """Compact each of `days` that has at least `MAX_LOOSE_BATCHES` uncompacted batches."""
        partitions = {day: self._day(day) for day in days}
        for slot in (0, 1):
            to_compact = {
                day: partition
                for day, partition in partitions.items()
                if partition.spare == slot and len(partition.loose) >= MAX_LOOSE_BATCHES
            }
            if to_compact:
                self.store.replace_batch(
                    self._mergers, self.tally(self._rows(to_compact.values())), slot
                )
            for day in to_compact:
                snapshot_path = self.store.batches(self._mergers, day)[slot]
                write_note(
                    self.store.spark,
                    f"{snapshot_path}/{_THROUGH}",
                    str(latest_batch_id),
                )

    def _day(self, day: date) -> _DayPartition:
        snapshot_paths, last_compacted_id, next_slot = [], -1, 0
        for slot, path in self.store.batches(self._mergers, day).items():
            marker = read_marker_file(self.store.spark, f"{path}/{_THROUGH}")
            if marker and int(marker) > last_compacted_id:
                snapshot_paths, last_compacted_id, next_slot = (
                    [path],
                    int(marker),
                    1 - slot,
                )
        batches = self.store.batches(self.table, day)
        return _DayPartition(
            snapshot_paths,
            [
                path
                for batch_id, path in batches.items()
                if batch_id > last_compacted_id
            ],
            next_slot,
        )

    def _rows(self, days: Collection[_DayPartition]) -> DataFrame:
        uncompacted = self.store.read_folders(
            self.table, [path for day in days for path in day.loose]
        )
        snapshot_paths = [path for day in days for path in day.merged]
        return (
            union_by_name(
                [uncompacted, self.store.read_folders(self._mergers, snapshot_paths)]
            )
            if snapshot_paths
            else uncompacted
        )
