"""Time ranges and buckets. Days and hours are in UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The partition column of stored tables: the UTC date of the table's own time column.
DAY_PARTITION = "utc_day"


def utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def date_before(as_of: datetime, days: int = 0) -> date:
    """Return the UTC date of `as_of` minus `days`."""
    return utc(as_of).date() - days * DAY


def midnight(day: date) -> datetime:
    """Return the start of `day` as a UTC datetime."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def from_micros(epoch_micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + epoch_micros * MICROSECOND


def floor_time(time_column: Column | str, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    epoch_micros = F.unix_micros(time_column)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(bucket_size)))
    )


def time_bucket_index(time_column: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of a timestamp's time bucket, counted from the Unix epoch."""
    return F.call_function(
        "div",
        F.unix_micros(floor_time(time_column, bucket_size)),
        F.lit(to_micros(bucket_size)),
    )


def utc_date(time_column: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(time_column, DAY).cast("int"))


def format_utc(time_column: Column | str) -> Column:
    """Format a timestamp as a human-readable UTC string with minute precision."""
    return F.format_string(
        "%.16s UTC", F.convert_timezone(None, F.lit("UTC"), time_column).cast("string")
    )


def shift_time(time_column: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by exactly `offset`. Interval arithmetic isn't exact across DST changes."""
    return F.timestamp_micros(F.unix_micros(time_column) + to_micros(offset))


def is_recent(time_column: str, as_of: datetime, lookback: timedelta) -> Column:
    """Check whether a timestamp is at or after `as_of - lookback`."""
    return F.col(time_column) >= F.lit(utc(as_of) - lookback)


def filter_lookback(
    df: DataFrame,
    time_column: str,
    as_of: datetime,
    since: timedelta,
    until: timedelta | None = None,
) -> DataFrame:
    """Filter to `[as_of - since, as_of]`, or `[as_of - since, as_of - until)` if `until` is set."""
    as_of = utc(as_of)
    start = as_of - since
    end = as_of if until is None else as_of - until
    before_end = (
        F.col(time_column) <= F.lit(end)
        if until is None
        else F.col(time_column) < F.lit(end)
    )
    pruned = _prune_partitions(df, start.date(), end.date())
    return pruned.filter((F.col(time_column) >= F.lit(start)) & before_end)


def filter_date_range(
    df: DataFrame, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter to an inclusive range of UTC dates, using a date or timestamp column."""
    start, end = start_date, end_date + DAY
    if dict(df.dtypes)[column] != "date":
        start, end = midnight(start), midnight(end)
    in_range = (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))
    return _prune_partitions(df, start_date, end_date).filter(in_range)


def _prune_partitions(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    if DAY_PARTITION not in df.columns:
        return df
    return df.filter(F.col(DAY_PARTITION).between(start_date, end_date))
