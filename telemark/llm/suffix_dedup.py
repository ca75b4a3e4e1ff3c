"""Deduplicate substrings across documents with a distributed suffix merge sort.

The corpus is shuffled into blocks once and then read three times:

1. Each block emits hashes of its suffixes' leading bytes (seeds) for counting. A suffix with a
   unique seed cannot be a duplicate and is never shuffled.
2. Each block sorts its remaining suffixes and sends a front-coded run to each range (a partition of
   the sort). Each range merges its runs with a loser tree and identifies duplicates from the
   longest common prefix (LCP) lengths.
3. Each block receives the duplicate bitmasks in the order of its runs and removes the duplicates.

Hashes are used only for pruning and partitioning. Every removal is based on a byte comparison.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from telemark.llm.batches import (
    arrow_schema,
    from_flat_buffer,
    to_flat_buffer,
    find_run_bounds,
)
from telemark.llm.corpus import texts
from telemark.llm.removal import REMOVAL_SCHEMA, remove_marked
from telemark.llm.sliding import reduce_sliding_windows
from telemark.llm.suffix_blocks import (
    CROWDED,
    SHARED,
    UNIQUE,
    Block,
    WindowLayout,
    SortedSuffixes,
)
from telemark.llm.suffix_runs import front_encode, merge_runs, decode_run

_SEEDS_SCHEMA = "block int, range int, hashes binary, counts binary"
_RUNS_SCHEMA = "block int, part int, range int, records binary, tails binary"
_REPLIES_SCHEMA = "block int, part int, range int, reply binary"

# Sentinel `part` for seed state replies. Parts of sorted suffixes are numbered from 0.
_SEED_PART = -1


def dedup_substrings(
    docs: DataFrame,
    width: int = 50,
    block_bytes: int = 4 * 2**20,
    crowd: int = 20_000,
    max_tasks: int = 50_000,
) -> DataFrame:
    """Remove every window of `width` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are all evaluated
    against the original input. Each row has `n_bytes`, `n_removed`, the maximal removed `spans` and
    the `kept` bytes, which may be cut mid-character. Duplicates within a document are kept, as are
    texts shorter than `width`. See `telemark.llm` for how irregular rows are handled.

    A task holds about `block_bytes` of text at a time, or one longer document, and processes
    several blocks sequentially if there are more than `max_tasks`. Suffixes whose seed occurs more
    than `crowd` times are distributed over all ranges. These three settings never change the result.
    """
    corpus = texts(docs)
    total_bytes = corpus.agg(F.sum(F.octet_length("text") + width)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    steps = _DedupSteps(
        WindowLayout(width),
        math.ceil(num_blocks / 2),
        crowd,
        *map(
            arrow_schema, (_SEEDS_SCHEMA, _RUNS_SCHEMA, _REPLIES_SCHEMA, REMOVAL_SCHEMA)
        ),
    )

    def repartition_and_group(
        rows: DataFrame, id_col: str, num_groups: int
    ) -> GroupedData:
        # Hash partitioning would give some tasks several groups and others none.
        return rows.repartitionById(min(num_groups, max_tasks), id_col).groupBy(id_col)

    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")
    blocks = repartition_and_group(
        corpus.withColumn("block", block_id), "block", num_blocks
    )

    def apply_by_range(
        requests: DataFrame, step: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        ranges = repartition_and_group(requests, "range", steps.ranges)
        return ranges.applyInArrow(lambda rows: step(rows), _REPLIES_SCHEMA)

    def apply_by_block(
        replies: DataFrame, step: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = blocks.cogroup(repartition_and_group(replies, "block", num_blocks))
        return cogrouped.applyInArrow(
            lambda documents, rows: step(documents, rows), schema
        )

    seeds = blocks.applyInArrow(
        lambda documents: steps.send_seeds(documents), _SEEDS_SCHEMA
    )
    seed_states = apply_by_range(seeds, steps.count_seeds)
    duplicate_masks = apply_by_range(
        apply_by_block(seed_states, steps.send_runs, _RUNS_SCHEMA), steps.merge
    )
    return apply_by_block(seed_states.union(duplicate_masks), steps.cut, REMOVAL_SCHEMA)


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side steps. Each depends only on its set of input rows, so it is safe to retry."""

    shape: WindowLayout
    ranges: int
    crowd: int
    seed_schema: pa.Schema
    run_schema: pa.Schema
    reply_schema: pa.Schema
    result_schema: pa.Schema

    @property
    def record(self) -> np.dtype:
        """Dtype of the metadata that a run stores alongside each suffix's bytes."""
        return np.dtype(
            [("shared", "<u2"), ("document", "<i8"), ("context", self.shape.context)]
        )

    def send_seeds(self, documents: pa.Table) -> pa.Table:
        keys = np.sort(Block(documents, self.shape).seed_keys(self.ranges))
        key_bounds = find_run_bounds(keys)
        keys = keys[key_bounds[:-1]]
        range_bounds = find_run_bounds(keys >> 32)
        return pa.table(
            {
                "block": pa.repeat(documents["block"][0], len(range_bounds) - 1),
                "range": keys[range_bounds[:-1]] >> 32,
                "hashes": from_flat_buffer(keys.astype("<u4"), range_bounds),
                "counts": from_flat_buffer(
                    np.diff(key_bounds).astype("<u4"), range_bounds
                ),
            },
            self.seed_schema,
        )

    def count_seeds(self, seeds: pa.Table) -> pa.Table:
        hashes, bounds = to_flat_buffer(seeds["hashes"])
        seed_indices, _ = pd.factorize(hashes.view("<u4"))
        seed_counts = np.bincount(
            seed_indices, to_flat_buffer(seeds["counts"])[0].view("<u4")
        )
        seed_states = np.select(
            [seed_counts == 1, seed_counts <= self.crowd], [UNIQUE, SHARED], CROWDED
        )
        part_ids = pa.repeat(_SEED_PART, len(seeds))
        return self._replies(
            seeds,
            part_ids,
            from_flat_buffer(seed_states.astype(np.uint8)[seed_indices], bounds // 4),
        )

    def send_runs(self, documents: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(documents, self.shape)
        compress = zstandard.ZstdCompressor(level=1).compress
        runs = []
        for part_id, suffixes in self._parts(block, replies):
            range_bounds = find_run_bounds(suffixes.entries["range"])
            lcp_lengths, tails = front_encode(
                suffixes.entries["suffix"], range_bounds[:-1]
            )
            tail_bounds = np.concatenate(
                [[0], np.cumsum(self.shape.width - lcp_lengths)]
            )
            records = np.empty(len(lcp_lengths), self.record)
            records["shared"], records["document"] = (
                lcp_lengths,
                suffixes.first_documents,
            )
            records["context"] = suffixes.entries["context"]
            runs.extend(
                {
                    "block": documents["block"][0].as_py(),
                    "part": part_id,
                    "range": int(suffixes.entries["range"][start]),
                    "records": compress(records[start:end].tobytes()),
                    "tails": compress(tails[tail_bounds[start] : tail_bounds[end]]),
                }
                for start, end in pairwise(range_bounds)
            )
        return pa.Table.from_pylist(runs, self.run_schema)

    def merge(self, runs: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        width = self.shape.width
        record_buffers = [
            decompress(records) for records in runs["records"].to_pylist()
        ]
        records = np.frombuffer(b"".join(record_buffers), self.record)
        run_bounds = np.cumsum([0, *map(len, record_buffers)]) // records.itemsize
        run_indices, lcp_lengths = merge_runs(
            [
                decode_run(
                    records["shared"][start:end].tolist(), decompress(tails), width
                )
                for (start, end), tails in zip(
                    pairwise(run_bounds), runs["tails"].to_pylist()
                )
            ],
            width,
        )
        ranks = np.argsort(run_indices, kind="stable")
        suffix_array = np.empty_like(ranks)
        suffix_array[ranks] = np.arange(len(ranks))
        duplicate_masks = self._repeated_windows(
            records.take(suffix_array), np.array(lcp_lengths)
        )
        return self._replies(
            runs, runs["part"], from_flat_buffer(duplicate_masks[ranks], run_bounds)
        )

    def cut(self, documents: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(documents, self.shape)
        width = self.shape.width
        is_duplicate_start = np.zeros(width - 1 + len(block.data), bool)
        for part_id, suffixes in self._parts(block, replies):
            duplicate_masks = _assemble_reply(replies, part_id).view("<u4")[
                suffixes.entry_numbers
            ]
            duplicate_masks[
                suffixes.documents > suffixes.first_documents[suffixes.entry_numbers]
            ] = (2**32 - 1)
            context = suffixes.entries["context"]
            min_offsets = context["near"][suffixes.entry_numbers]
            max_offsets = context["far"][suffixes.entry_numbers]
            for offset in range(self.shape.reach + 1):
                is_duplicate = (
                    (min_offsets <= offset)
                    & (offset <= max_offsets)
                    & (duplicate_masks >> offset & 1 == 1)
                )
                is_duplicate_start[
                    width - 1 + suffixes.places[is_duplicate] - offset
                ] = True
        removal_mask = reduce_sliding_windows(is_duplicate_start, width, np.logical_or)
        columns = remove_marked(block.data, block.bounds, removal_mask)
        return pa.table({"doc_id": block.ids, **columns}, self.result_schema)

    def _repeated_windows(
        self, records: np.ndarray, lcp_lengths: np.ndarray
    ) -> np.ndarray:
        """Return a duplicate bitmask for each sorted suffix, with one bit per window offset.

        A bit is set if its window also occurs in a document with a smaller id. Two windows that
        start `offset` bytes before their anchors are equal if those bytes match and no LCP between
        their suffixes in sort order is shorter than the rest of the window.
        """
        doc_ids = records["document"].copy()
        context = records["context"]
        min_offsets = context["near"].copy()
        max_offsets = context["far"].copy()
        duplicate_masks = np.zeros(len(records), "<u4")
        context_group_ids = np.zeros(len(records), np.int64)
        for offset in range(self.shape.reach + 1):
            if offset:
                context_group_ids, _ = pd.factorize(
                    context_group_ids * 256 + context["before"][:, -offset]
                )
            suffix_group_ids = np.cumsum(lcp_lengths < self.shape.width - offset)
            rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
            window_ids, unique_windows = pd.factorize(
                suffix_group_ids[rows] * len(records) + context_group_ids[rows]
            )
            min_doc_ids = np.full(len(unique_windows), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_ids, doc_ids[rows])
            duplicate_masks[rows[doc_ids[rows] > min_doc_ids[window_ids]]] |= (
                1 << offset
            )
        return duplicate_masks

    def _parts(
        self, block: Block, replies: pa.Table
    ) -> Iterator[tuple[int, SortedSuffixes]]:
        _, seed_indices = np.unique(block.seed_keys(self.ranges), return_inverse=True)
        return enumerate(
            block.sorted_suffixes(
                _assemble_reply(replies, _SEED_PART)[seed_indices], self.ranges
            )
        )

    def _replies(
        self, requests: pa.Table, part_ids: pa.Array, payloads: pa.Array
    ) -> pa.Table:
        columns = {
            "block": requests["block"],
            "part": part_ids,
            "range": requests["range"],
            "reply": payloads,
        }
        return pa.table(columns, self.reply_schema)


def _assemble_reply(replies: pa.Table, part_id: int) -> np.ndarray:
    """Concatenate the reply bytes for one part in range order, matching the request order."""
    part_replies = replies.filter(replies["part"].to_numpy() == part_id)
    return to_flat_buffer(part_replies.sort_by("range")["reply"])[0]
