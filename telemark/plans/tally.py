"""Mergeable aggregates that support partial aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tally:
    """Grouped sum, min and max aggregations that keep their input column names.

    Merging partial aggregates gives the same result as aggregating the raw rows, so one definition
    works for a single report, many overlapping runs and streaming micro-batches.
    """

    by: tuple[str, ...]
    sums: tuple[str, ...] = ()
    least: tuple[str, ...] = ()
    greatest: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that the aggregation reads and returns."""
        return (*self.by, *self.sums, *self.least, *self.greatest)

    def per(self, *keys: str) -> "Tally":
        """Return a copy with `keys` prepended to the grouping columns."""
        return replace(self, by=(*keys, *self.by))

    def __call__(self, rows: DataFrame, keys: Sequence[Column | str] = ()) -> DataFrame:
        """Aggregate `rows`, grouping by `keys` and `self.by`."""
        key_names = {key for key in keys if isinstance(key, str)}
        return rows.groupBy(
            *keys, *(name for name in self.by if name not in key_names)
        ).agg(
            *(F.sum(name).alias(name) for name in self.sums),
            *(F.min(name).alias(name) for name in self.least),
            *(F.max(name).alias(name) for name in self.greatest),
        )
