"""Load hourly serving metrics incrementally by `ingest_time`, updating past hours for late data."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.functions.periods import from_micros, utc
from telemark.sources.store import Store, Table
from telemark.streaming.rollups import SERVING_METRICS

PROGRESS_TABLE = Table(
    "serving_metrics_progress",
    {
        "number": "bigint",
        "after": "timestamp",
        "until": "timestamp",
        "finished": "boolean",
    },
)

_METRIC_INPUT_COLUMNS = (
    "request_id",
    "event_time",
    "endpoint_name",
    "destination_name",
    "latency_ms",
    "status_code",
    "input_tokens",
    "output_tokens",
    "total_tokens",
)


class Increment(NamedTuple):
    """A batch of requests ingested in `(after, until]`. The first batch has no lower bound."""

    number: int
    after: datetime | None
    until: datetime
    finished: bool = False


def load_increment(requests: DataFrame, store: Store, until: datetime) -> None:
    """Load the requests ingested since the last increment, up to `until`.

    `requests` must be complete up to `until`, so use an earlier cutoff if files arrive out of
    order. An increment's bounds are checkpointed before it is loaded. After an interruption, the
    same increment is reprocessed, overwriting any partial output.
    """
    last_increment = get_last_increment(store)
    if last_increment and not last_increment.finished:
        _process_increment(requests, store, last_increment)
    if last_increment is None:
        increment = Increment(0, None, utc(until))
    elif utc(until) > last_increment.until:
        increment = Increment(
            last_increment.number + 1, last_increment.until, utc(until)
        )
    else:
        return
    store.append_row(PROGRESS_TABLE, **increment._asdict())
    _process_increment(requests, store, increment)


def load_all(requests: DataFrame, store: Store, *, increments: int = 1) -> DataFrame:
    """Load all pending requests in `increments` equal time ranges and return the metrics table."""
    ingest_micros = F.unix_micros("ingest_time")
    last = get_last_increment(store)
    pending = _ingested_after(
        requests, last and (last.until if last.finished else last.after)
    )
    min_micros, max_micros = pending.agg(
        F.min(ingest_micros), F.max(ingest_micros)
    ).first()
    if max_micros is not None:
        for step in range(1, increments + 1):
            until_micros = min_micros + (max_micros - min_micros) * step // increments
            load_increment(requests, store, from_micros(until_micros))
    return SERVING_METRICS.open({"requests": requests}, store).read()


def get_last_increment(store: Store) -> Increment | None:
    """Return the latest increment in the progress table, or None if no load has started."""
    progress = store.read(PROGRESS_TABLE).orderBy(F.desc("number"), F.desc("finished"))
    bounds = F.unix_micros("after"), F.unix_micros("until")
    row = progress.select("number", *bounds, "finished").first()
    if row is None:
        return None
    number, after, until, finished = row
    after = None if after is None else from_micros(after)
    return Increment(number, after, from_micros(until), finished)


def _ingested_after(requests: DataFrame, after: datetime | None) -> DataFrame:
    return (
        requests
        if after is None
        else requests.filter(F.col("ingest_time") > F.lit(after))
    )


def _process_increment(requests: DataFrame, store: Store, increment: Increment) -> None:
    batch = _ingested_after(requests, increment.after)
    batch = batch.filter(F.col("ingest_time") <= F.lit(increment.until))
    # Duplicates share the original row's ingest time, so deduplicating per increment is sufficient.
    table = SERVING_METRICS.open(
        {"requests": batch.select(*_METRIC_INPUT_COLUMNS).distinct()}, store
    )
    table.absorb(table.rows, increment.number)
    store.append_row(PROGRESS_TABLE, **increment._replace(finished=True)._asdict())
