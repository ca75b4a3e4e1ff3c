"""Time ranges for tracking what a batch affects and what must be recomputed."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemark.functions.periods import DAY, MICROSECOND
from telemark.sources.store import Table

# Above this limit, the closest ranges are merged to keep the filter predicate small.
MAX_RANGES = 32


@dataclass(frozen=True)
class RangeSet:
    """Sorted, disjoint `[start, end)` ranges that cover a superset of the input ranges."""

    ranges: tuple[tuple[datetime, datetime], ...]

    @classmethod
    def of(cls, starts: Iterable[datetime], duration: timedelta) -> RangeSet:
        """Build a range set from buckets of `duration` that begin at `starts`."""
        return cls._joined([(start, start + duration) for start in sorted(starts)])

    def widened(self, before: timedelta, after: timedelta) -> RangeSet:
        """Return the ranges extended by `before` at the start and `after` at the end."""
        return self._joined(
            [(start - before, end + after) for start, end in self.ranges]
        )

    @property
    def days(self) -> set[date]:
        """The UTC dates that the ranges overlap."""
        dates = (
            (start.date(), (end - MICROSECOND).date()) for start, end in self.ranges
        )
        return {
            first + n * DAY
            for first, last in dates
            for n in range((last - first).days + 1)
        }

    def covers(self, table: Table) -> Column:
        """Build a filter for rows of `table` in any range, allowing Parquet predicate pushdown."""
        time_col = F.col(table.dated_by)
        predicate = F.lit(False)
        for bounds in self.ranges:
            start, end = (
                F.lit(ts.date() if table.has_dates_only else ts) for ts in bounds
            )
            predicate |= (time_col >= start) & (time_col < end)
        return predicate

    @classmethod
    def _joined(cls, ranges: list[tuple[datetime, datetime]]) -> RangeSet:
        gaps = [
            (end, start)
            for (_, end), (start, _) in zip(ranges, ranges[1:])
            if end < start
        ]
        longest = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        bounds = [
            ranges[0][0],
            *(bound for gap in sorted(longest) for bound in gap),
            ranges[-1][1],
        ]
        return cls(tuple(zip(bounds[::2], bounds[1::2])))
