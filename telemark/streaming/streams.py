"""Start the streaming queries. Each checkpoints to the store and resumes from its checkpoint."""

from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from telemark.functions.periods import interval
from telemark.sources.store import Store
from telemark.sources.telemetry import Inputs
from telemark.streaming import rollups
from telemark.streaming.forwarding import SecurityEventLog


class StreamingTable(Protocol):
    """A stored table that is updated incrementally from the `rows` stream."""

    rows: DataFrame

    def absorb(self, batch_df: DataFrame, batch_id: int, /) -> None:
        """Merge a micro-batch of `rows` into the table idempotently."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""


STREAMS: Mapping[str, Callable[[Inputs, Store], StreamingTable]] = {
    SecurityEventLog.name: SecurityEventLog,
    **{
        rollup.name: rollup.open
        for rollup in (
            rollups.ENDPOINT_SLA,
            rollups.SECURITY_BURSTS,
            rollups.THRESHOLD_ANOMALIES,
            rollups.USAGE,
            rollups.COST_ANOMALIES,
            rollups.LATENCY_ANOMALIES,
            rollups.ALERT_EPISODES,
        )
    },
}


def start_stream(
    name: str, inputs: Inputs, store: Store, every: timedelta
) -> StreamingQuery:
    """Start one of the `STREAMS` on streaming `inputs`, with `every` as the trigger interval."""
    table = STREAMS[name](inputs, store)
    return _start_query(name, table, store, processingTime=interval(every))


def run_stream_once(name: str, inputs: Inputs, store: Store) -> DataFrame:
    """Process all data available since the last run, then stop the stream and return its table."""
    table = STREAMS[name](inputs, store)
    query = _start_query(name, table, store, availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def _start_query(
    name: str, table: StreamingTable, store: Store, **trigger
) -> StreamingQuery:
    writer = table.rows.writeStream.foreachBatch(table.absorb).trigger(**trigger)
    return writer.option("checkpointLocation", store.checkpoint_path(name)).start()
