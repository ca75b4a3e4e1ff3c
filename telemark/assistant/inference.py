"""Run batch inference on the executors with user-supplied models."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from logging import getLogger
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from telemark.sources.schemas import to_ddl
from telemark.sources.store import Days, Store, Table

MAX_TOKENS = 4000
MONITOR_TEMPERATURE = 0.3
CHAT_TEMPERATURE = 0.5

REPLY_COLUMNS = {"raw_response": "string", "model_used": "string", "attempts": "int"}


class Model(NamedTuple):
    """A named model with a picklable `call(system_text, user_text, max_tokens, temperature)`."""

    name: str
    call: Callable[[str, str, int, float], str | None]


def batch_infer(
    prompts: DataFrame,
    models: Sequence[Model],
    *,
    temperature: float = MONITOR_TEMPERATURE,
    max_tokens: int = MAX_TOKENS,
    tasks: int | None = None,
    calls_per_task: int = 4,
) -> DataFrame:
    """Run inference on each prompt, replacing `system_text` and `user_text` with `REPLY_COLUMNS`.

    Models are tried in order, falling back to the next if one raises or returns a non-text value.
    If all fail, the row is kept with a null response. Concurrency is limited to
    `tasks * calls_per_task` calls.
    """
    passthrough_columns = {
        name: dtype
        for name, dtype in prompts.dtypes
        if name not in ("system_text", "user_text")
    }
    # Use plain tuples and lists so executors can unpickle them without this package installed.
    candidates = [tuple(model) for model in models]
    reply_columns = list(REPLY_COLUMNS)

    def call_with_fallback(system_text: str, user_text: str) -> tuple:
        for attempt, (name, call) in enumerate(candidates, start=1):
            try:
                reply = call(system_text, user_text, max_tokens, temperature)
                return pa.scalar(reply, pa.string()).as_py(), name, attempt
            except Exception as error:
                getLogger("telemark").info("Model %s failed: %r", name, error)
        return None, None, len(candidates)

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                texts = batch["system_text"].to_pylist(), batch["user_text"].to_pylist()
                replies = zip(*pool.map(call_with_fallback, *texts))
                reply_arrays = map(
                    pa.array, replies, (pa.string(), pa.string(), pa.int32())
                )
                passthrough_arrays = [batch[name] for name in passthrough_columns]
                yield pa.record_batch(
                    [*passthrough_arrays, *reply_arrays],
                    names=[*passthrough_columns, *reply_columns],
                )

    # Set the partition count explicitly: rows are small but model calls are slow, so Spark's
    # size-based partitioning would give too little parallelism.
    repartitioned_prompts = prompts.repartition(
        tasks or prompts.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_prompts.mapInArrow(
        infer_partition, to_ddl(passthrough_columns | REPLY_COLUMNS)
    )


def infer_with_cache(
    prompts: DataFrame,
    models: Sequence[Model],
    store: Store,
    table: Table,
    days: Days | None = None,
    *,
    temperature: float = MONITOR_TEMPERATURE,
) -> DataFrame:
    """Return responses to `prompts`, caching them in `table`. Only cache misses call a model."""
    uncached_prompts = store.unstored(table, prompts, days)
    store.append(table, batch_infer(uncached_prompts, models, temperature=temperature))
    return store.read(table, days).join(
        prompts.select(*table.key), list(table.key), "left_semi"
    )
