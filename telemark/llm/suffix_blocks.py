"""Sparse suffix sorting for one block of documents.

Every window of `width` bytes has an anchor: the position of its minimiser, the seed with the
smallest hash. A seed is a substring about half a window long. Identical windows have their anchor
at the same offset, and about a dozen adjacent windows share one anchor. Sorting only the suffixes
at anchors, each with its preceding bytes, is therefore enough to find every duplicate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from telemark.llm.batches import to_flat_buffer, bounds_to_group_ids, find_run_bounds
from telemark.llm.sliding import (
    LOW_32_BITS_MASK,
    hash_pairs,
    find_minimisers,
    mix64,
    reduce_sliding_windows,
)

# Seed states, based on how often the seed occurs as an anchor across the corpus.
UNIQUE, SHARED, CROWDED = range(3)

_WINDOWS_PER_PASS = 2**15
_SUFFIXES_PER_SORT = 2**18


@dataclass(frozen=True)
class WindowLayout:
    """Sizes derived from the window `width`."""

    width: int

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor in its window, capped so an offset bitmask fits 32 bits."""
        return min(self.width // 2, 31)

    @property
    def seed(self) -> int:
        """Seed length: the number of bytes common to all windows that share an anchor."""
        return self.width - self.reach

    @property
    def context(self) -> np.dtype:
        """Dtype for the bytes `before` an anchor and the start offsets of its windows.

        The windows start between `near` and `far` bytes before the anchor.
        """
        return np.dtype(
            [("before", "u1", (self.reach,)), ("near", "u1"), ("far", "u1")]
        )


@dataclass(frozen=True)
class SortedSuffixes:
    """Distinct suffixes with their contexts, sorted by range and then by their bytes."""

    entries: np.ndarray
    """Structured array with `range`, `suffix` and `context` fields."""
    first_documents: np.ndarray
    """For each entry, the smallest id of the documents that contain it."""
    places: np.ndarray
    documents: np.ndarray
    entry_numbers: np.ndarray
    """For each occurrence, its position in the block, its document id and its entry index."""


class Block:
    """Whole documents concatenated in id order, with their anchors."""

    def __init__(self, documents: pa.Table, layout: WindowLayout) -> None:
        documents = documents.sort_by("doc_id")
        self.shape = layout
        self.ids = documents["doc_id"].to_numpy()
        self.data, self.bounds = to_flat_buffer(documents["text"])
        anchor_chunks = [np.empty((4, 0), np.int64), *self._anchors()]
        self._places, self._near, self._far, self._hashes = np.concatenate(
            anchor_chunks, axis=1
        )

    def seed_keys(self, num_ranges: int) -> np.ndarray:
        """Return a key per anchor: its range id in the high 32 bits and seed hash in the low 32."""
        hashes = mix64(self._hashes.view(np.uint64))
        return ((hashes >> 32) % num_ranges << 32) | (hashes & LOW_32_BITS_MASK)

    def sorted_suffixes(
        self, seed_states: np.ndarray, num_ranges: int
    ) -> Iterator[SortedSuffixes]:
        """Yield the sorted suffixes of non-unique anchors in parts of bounded size.

        Suffixes are partitioned into ranges by seed. A hot (`CROWDED`) seed would overload its
        range, so each of its windows becomes a separate suffix, partitioned by all of its bytes.
        """
        shared_anchors = np.flatnonzero(seed_states == SHARED)
        hot_anchors = np.flatnonzero(seed_states == CROWDED)
        for anchors in _iter_chunks(shared_anchors, _SUFFIXES_PER_SORT):
            min_offsets = self._near[anchors]
            max_offsets = self._far[anchors]
            yield self._sorted(
                self._places[anchors],
                min_offsets,
                max_offsets,
                self.shape.seed,
                num_ranges,
            )
        for anchors in _iter_chunks(
            hot_anchors, _SUFFIXES_PER_SORT // (self.shape.reach + 1)
        ):
            min_offsets = self._near[anchors]
            max_offsets = self._far[anchors]
            bounds = np.concatenate([[0], np.cumsum(max_offsets - min_offsets + 1)])
            shifts = self._places[anchors] - max_offsets - bounds[:-1]
            positions = np.arange(bounds[-1]) + shifts[bounds_to_group_ids(bounds)]
            zero_offsets = np.zeros_like(positions)
            yield self._sorted(
                positions, zero_offsets, zero_offsets, self.shape.width, num_ranges
            )

    def _anchors(self) -> Iterator[np.ndarray]:
        width = self.shape.width
        cross_doc_starts = (self.bounds[1:, None] - np.arange(1, width)).reshape(-1)
        crosses_boundary = np.zeros(len(self.data), bool)
        crosses_boundary[cross_doc_starts[cross_doc_starts >= 0]] = True
        for chunk_start in range(0, len(self.data) - width + 1, _WINDOWS_PER_PASS):
            chunk = self.data[chunk_start : chunk_start + _WINDOWS_PER_PASS + width - 1]
            hashes = reduce_sliding_windows(
                chunk.astype(np.uint64), self.shape.seed, hash_pairs
            )
            minimisers = find_minimisers(hashes, self.shape.reach + 1)
            minimisers[
                crosses_boundary[chunk_start : chunk_start + len(minimisers)]
            ] = -1
            run_bounds = find_run_bounds(minimisers)
            is_within_doc = minimisers[run_bounds[:-1]] >= 0
            first_windows = run_bounds[:-1][is_within_doc]
            last_windows = run_bounds[1:][is_within_doc] - 1
            positions = minimisers[first_windows]
            seed_hashes = hashes[positions].view(np.int64)
            yield np.stack(
                [
                    chunk_start + positions,
                    positions - last_windows,
                    positions - first_windows,
                    seed_hashes,
                ]
            )

    def _sorted(
        self,
        positions: np.ndarray,
        min_offsets: np.ndarray,
        max_offsets: np.ndarray,
        key_length: int,
        num_ranges: int,
    ) -> SortedSuffixes:
        width = self.shape.width
        lookback = self.shape.reach
        segments = sliding_window_view(
            np.pad(self.data, (lookback, width)), lookback + width
        )[positions]
        # Zero the bytes outside an anchor's windows so that they don't affect deduplication.
        columns = np.arange(-lookback, width)
        offsets = np.arange(lookback + 1)[:, None]
        segments *= (columns >= -offsets)[max_offsets] & (columns < width - offsets)[
            min_offsets
        ]
        weights = mix64(np.arange(1, key_length + 1, dtype=np.uint64))
        partition_hashes = mix64(
            np.einsum("ij,j", segments[:, lookback : lookback + key_length], weights)
        )
        entry_dtype = [
            ("range", ">u4"),
            ("suffix", "u1", (width,)),
            ("context", self.shape.context),
        ]
        entries = np.empty(len(positions), entry_dtype)
        entries["range"] = partition_hashes % num_ranges
        entries["suffix"] = segments[:, lookback:]
        context = entries["context"]
        context["before"], context["near"], context["far"] = (
            segments[:, :lookback],
            min_offsets,
            max_offsets,
        )
        _, first_indices, entry_indices = np.unique(
            entries.view(f"S{entries.itemsize}"), return_index=True, return_inverse=True
        )
        doc_ids = self.ids[np.searchsorted(self.bounds, positions, side="right") - 1]
        return SortedSuffixes(
            entries.take(first_indices),
            doc_ids[first_indices],
            positions,
            doc_ids,
            entry_indices,
        )


def _iter_chunks(values: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )
