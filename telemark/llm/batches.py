"""Utilities for applying vectorised functions to a DataFrame in size-bounded Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from telemark.llm.scaling import checkpoint

Columns = Mapping[str, Any]

BATCH_BYTES = 2**20

_ROWS_PER_BUNDLE = 1024
_TEXT_TYPES = (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of text each."""
    for batch in batches:
        row_bytes = np.full(batch.num_rows, 64)
        for column in batch.columns:
            if column.type in _TEXT_TYPES:
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_bytes) // target_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each size-bounded batch of `df` and return its output as a DataFrame."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_pydict(func(batch), output_schema)

    return df.mapInArrow(process_partition, schema)


def map_and_materialize(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence[Columns]], *schemas: str
) -> list[DataFrame]:
    """Apply `func` to each batch in a single pass and return one checkpointed DataFrame per schema.

    Intended for outputs with very many narrow numeric rows. Rows are stored in bundles of arrays,
    since the per-row checkpoint overhead would otherwise exceed the cost of the values.
    """
    part_schemas = {
        f"part{index}": StructType.fromDDL(schema)
        for index, schema in enumerate(schemas)
    }
    output_schemas = [arrow_schema(schema) for schema in schemas]

    def map_and_bundle(batch: pa.RecordBatch) -> Columns:
        outputs = list(map(pa.RecordBatch.from_pydict, func(batch), output_schemas))
        num_bundles = math.ceil(sum(map(len, outputs)) / _ROWS_PER_BUNDLE)
        return {
            part: _split_into_bundles(output, num_bundles)
            for part, output in zip(part_schemas, outputs)
        }

    def to_array_fields_ddl(fields: StructType) -> str:
        return ", ".join(
            f"{field.name}: array<{field.dataType.simpleString()}>" for field in fields
        )

    bundle_schema = ", ".join(
        f"{part} struct<{to_array_fields_ddl(fields)}>"
        for part, fields in part_schemas.items()
    )
    bundles_df = checkpoint(map_batches(df, map_and_bundle, bundle_schema))
    return [
        bundles_df.select(f"{part}.*").select(F.inline(F.arrays_zip(*fields.names)))
        for part, fields in part_schemas.items()
    ]


def _split_into_bundles(batch: pa.RecordBatch, num_bundles: int) -> pa.Array:
    """Split `batch` evenly into `num_bundles` structs, each with one list per column."""
    offsets = np.linspace(0, len(batch), num_bundles + 1, dtype=np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column) for column in batch.columns
    ]
    return pa.StructArray.from_arrays(list_arrays, batch.schema.names)


def to_flat_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from `data` and `offsets`. Inverse of `to_flat_buffer`."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def find_run_bounds(values: np.ndarray, breaks: np.ndarray | None = None) -> np.ndarray:
    """Return the boundary offsets of runs of equal `values`, also splitting runs at `breaks`."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    if breaks is not None:
        is_boundary[breaks] = True
    return np.flatnonzero(is_boundary)


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the boundary offsets of contiguous groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
