"""Pack document pieces into training sequences using exact complements, then best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram, which
has at most `capacity` entries regardless of corpus size. The plan lists patterns of lengths and
the number of sequences that use each. A piece is assigned a slot by its rank within its length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from math import comb
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.scaling import NUM_SALT_BUCKETS, checkpoint

_SLOT_COLUMNS = ["length", "first_rank", "end_rank", "uses", "first_sequence", "base"]


@dataclass(frozen=True)
class PackingPattern:
    """A multiset of piece `lengths` used by `repeats` sequences, each with `free` unused tokens."""

    lengths: Counter[int]
    repeats: int
    free: int


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`, as returned by
    `tokenize_into_pieces`; other columns are preserved. Every row is assigned, and pieces of equal
    length are ranked by a hash of their id, so the result is independent of partitioning. Empty
    input returns no rows.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    table = np.array(
        list(_generate_slots(plan_packing(counts, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(table.T), names=_SLOT_COLUMNS)
    )
    # Safe to broadcast: the plan grows with the number of distinct lengths, not of pieces.
    assigned = (
        _rank_within_length(pieces)
        .join(F.broadcast(slots), "length")
        .filter(
            (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
        )
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div uses AS sequence_id",
        "base + (rank - first_rank) % uses * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's packed `ids` and list its `pieces`, both ordered by offset."""
    piece = F.struct("offset", "doc_id", "piece", "length")
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that hold exactly `counts[length]` pieces of each length.

    Start each sequence with the longest remaining piece and look for up to three more that fill
    the gap exactly. If there are none, add the longest piece that fits and retry with the smaller
    gap. Each pattern is repeated as often as the counts allow. Pieces whose sequence can't be
    filled exactly fall back to best-fit decreasing.
    """
    piece_index = _PieceIndex(counts, capacity)
    full_patterns, residual = [], Counter()
    while piece_index.longest(capacity, Counter()):
        selected, gap = Counter(), capacity
        while length := piece_index.longest(gap, selected):
            selected[length] += 1
            complement = piece_index.complement(gap - length, selected)
            selected.update(complement)
            gap -= length + sum(complement)
        repeats = piece_index.consume(selected)
        if gap:
            residual.update(
                {length: count * repeats for length, count in selected.items()}
            )
        else:
            full_patterns.append(PackingPattern(selected, repeats, 0))
    return full_patterns + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces in bulk, longest first, to the fullest sequence with enough free space."""
    by_free_space = attrgetter("free")
    patterns = [PackingPattern(Counter(), sum(counts.values()), capacity)]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, length, key=by_free_space))
            count = min(best_fit.free // length, remaining)
            repeats = min(best_fit.repeats, remaining // count)
            remaining -= count * repeats
            lengths = best_fit.lengths + Counter({length: count})
            insort(
                patterns,
                PackingPattern(lengths, repeats, best_fit.free - count * length),
                key=by_free_space,
            )
            if repeats < best_fit.repeats:
                insort(
                    patterns,
                    replace(best_fit, repeats=best_fit.repeats - repeats),
                    key=by_free_space,
                )
    return [pattern for pattern in patterns if pattern.lengths]


class _PieceIndex:
    """Remaining piece counts, indexed by the sums reachable with one, two or three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self._left = Counter(counts)
        # _ways[n, total] counts the ordered n-tuples of available lengths that sum to `total`.
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in counts:
            self._index(length, 1)

    def longest(self, gap: int, selected: Counter[int]) -> int:
        """Return the longest length that fits `gap`, excluding `selected` pieces, or 0 if none."""
        available = np.flatnonzero(self._ways[1, : gap + 1])[::-1]
        return next(
            (
                int(length)
                for length in available
                if self._left[length] > selected[length]
            ),
            0,
        )

    def complement(self, gap: int, selected: Counter[int]) -> tuple[int, ...]:
        """Return the fewest lengths (at most three) summing to `gap`, excluding `selected` pieces."""
        for num_pieces in (1, 2, 3):
            if self._ways[num_pieces, gap]:
                for lengths in self._sums(gap, num_pieces, gap):
                    if all(
                        self._left[n] >= selected[n] + lengths.count(n) for n in lengths
                    ):
                        return lengths
        return ()

    def consume(self, selected: Counter[int]) -> int:
        """Remove the `selected` pieces as many times as possible and return the repeat count."""
        repeats = min(self._left[length] // count for length, count in selected.items())
        for length, count in selected.items():
            self._left[length] -= count * repeats
            if not self._left[length]:
                self._index(length, -1)
        return repeats

    def _sums(
        self, total: int, num_pieces: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield non-increasing tuples summing to `total`, most balanced first to save short pieces."""
        if num_pieces == 0:
            yield ()
            return
        candidates = np.arange(-(-total // num_pieces), min(total, max_length) + 1)
        is_feasible = (self._ways[1, candidates] > 0) & (
            self._ways[num_pieces - 1, total - candidates] > 0
        )
        for first in candidates[is_feasible]:
            for rest in self._sums(total - first, num_pieces - 1, first):
                yield int(first), *rest

    def _index(self, length: int, sign: int) -> None:
        """Add or remove a length by binomial expansion; rows are powers of a generating polynomial."""
        previous = self._ways.copy()
        width = self._ways.shape[1]
        for num_pieces in (1, 2, 3):
            for count in range(1, min(num_pieces, (width - 1) // length) + 1):
                shift = count * length
                factor = comb(num_pieces, count) * sign**count
                self._ways[num_pieces, shift:] += (
                    factor * previous[num_pieces - count, :-shift]
                )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position of each length in each pattern (`_SLOT_COLUMNS`)."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.lengths.items():
            first_rank = next_rank[length]
            next_rank[length] += count * pattern.repeats
            yield length, first_rank, next_rank[length], count, sequence_id, offset
            offset += count * length
        sequence_id += pattern.repeats


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each `row` with its zero-based `rank` within its `length`, salting to avoid skew."""
    shard = F.pmod(F.hash("doc_id", "piece"), F.lit(NUM_SALT_BUCKETS))
    salted = pieces.select("length", shard.alias("shard"), F.struct("*").alias("row"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_offsets = (
        salted.groupBy("length", "shard")
        .count()
        .select("length", "shard", (cumulative_count - F.col("count")).alias("before"))
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("before") + F.row_number().over(shard_window) - 1
    return salted.join(shard_offsets, ["length", "shard"]).select(
        "length", "row", rank.alias("rank")
    )
