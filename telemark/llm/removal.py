"""Remove marked bytes from a batch of texts and report what was removed."""

import numpy as np
import pyarrow as pa

from telemark.llm.batches import (
    Columns,
    from_flat_buffer,
    bounds_to_group_ids,
    find_run_bounds,
)

REMOVAL_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)


def remove_marked(
    data: np.ndarray, bounds: np.ndarray, removal_mask: np.ndarray
) -> Columns:
    """Remove the bytes flagged in `removal_mask` from a buffer of concatenated texts.

    Returns every `REMOVAL_SCHEMA` column except `doc_id`.
    """
    run_bounds = find_run_bounds(removal_mask, bounds)
    is_removed = removal_mask[run_bounds[:-1]]
    starts = run_bounds[:-1][is_removed]
    ends = run_bounds[1:][is_removed]
    span_bounds = np.searchsorted(starts, bounds)
    doc_starts = bounds[bounds_to_group_ids(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    cumulative_removed = np.concatenate([[0], np.cumsum(ends - starts)])[span_bounds]
    return {
        "n_bytes": np.diff(bounds),
        "n_removed": np.diff(cumulative_removed),
        "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
        "kept": from_flat_buffer(data[~removal_mask], bounds - cumulative_removed),
    }
