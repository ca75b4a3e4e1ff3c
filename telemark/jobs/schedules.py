"""Monitor schedule definitions. Runs must be triggered by an external scheduler."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta
from zoneinfo import ZoneInfo

from telemark.functions.periods import DAY, EPOCH, utc


@dataclass(frozen=True)
class IntervalSchedule:
    """A fixed-interval schedule aligned to the epoch, so it starts on the hour."""

    interval: timedelta

    def due(self, after: datetime, until: datetime) -> list[datetime]:
        """Return the scheduled run times in `(after, until]`."""
        start_index, end_index = (
            (utc(bound) - EPOCH) // self.interval for bound in (after, until)
        )
        return [
            EPOCH + index * self.interval
            for index in range(start_index + 1, end_index + 1)
        ]


@dataclass(frozen=True)
class DailySchedule:
    """A daily schedule at a fixed local time, adjusted for daylight saving time."""

    at: time
    zone: str = "America/New_York"

    def due(self, after: datetime, until: datetime) -> list[datetime]:
        """Return the scheduled run times in `(after, until]`."""
        zone = ZoneInfo(self.zone)
        start_date, end_date = (
            utc(bound).astimezone(zone).date() for bound in (after, until)
        )
        dates = (
            start_date + offset * DAY
            for offset in range((end_date - start_date).days + 1)
        )
        run_times = (utc(datetime.combine(date, self.at, zone)) for date in dates)
        return [
            run_time for run_time in run_times if utc(after) < run_time <= utc(until)
        ]
