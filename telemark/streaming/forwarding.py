"""Forward each permission change, deletion and secret change exactly once."""

from pyspark.sql import DataFrame

from telemark.operators.security import get_sensitive_events
from telemark.sources.store import Store, Table
from telemark.sources.telemetry import Inputs


class SecurityEventLog:
    """The `security_events` table. Pass each micro-batch of its input, `rows`, to `absorb`.

    Events are deduplicated against the table itself, so duplicates are caught however late they
    arrive. A duplicate has the original's timestamp, so only the batch's day partitions are read.
    """

    name = "security_events"

    def __init__(self, inputs: Inputs, store: Store):
        self.store = store
        self.rows = get_sensitive_events(inputs["audit_events"])
        self._table = Table(
            self.name, dict(self.rows.dtypes), ("event_id",), "event_time"
        )

    def absorb(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Deduplicate a micro-batch and append the events not already in the table."""
        self.store.append_new(self._table, batch_df.dropDuplicates(["event_id"]))

    def read(self) -> DataFrame:
        """Return the events forwarded so far."""
        return self.store.read(self._table)
