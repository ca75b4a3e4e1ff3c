"""Deduplicate passages across documents using paragraph-level MinHash LSH.

Each line with enough words is a paragraph. Paragraphs whose MinHash bands collide are verified by
exact Jaccard similarity and clustered, and each cluster is kept only in its earliest document.

A single edit can make a short line dissimilar to its original, so short lines are also merged with
adjacent lines into runs. Runs are banded too, and verified against earlier documents' shingles.

A passage embedded in other text doesn't align with paragraph boundaries, so it is detected with a
sliding MinHash: the signature of each word window is the minimum hash of its long shingles, and
only windows whose signatures collide are compared.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from telemark.llm.batches import (
    Columns,
    to_flat_buffer,
    map_and_materialize,
    map_batches,
    bounds_to_group_ids,
    find_run_bounds,
)
from telemark.llm.corpus import attach_texts, texts
from telemark.llm.linking import (
    SimilarityConfig,
    compute_band_keys,
    find_similar_components,
)
from telemark.llm.removal import REMOVAL_SCHEMA, remove_marked
from telemark.llm.scaling import (
    broadcast_if_small,
    checkpoint,
    checkpoint_step,
    with_group_aggregates,
)
from telemark.llm.sliding import (
    hash_pairs,
    find_minimisers,
    mix64,
    reduce_sliding_windows,
)
from telemark.llm.words import Words, build_shingles
from telemark.session import repartition_small_input

_SPAN_SCHEMA = "doc_id long, start int, end int"
# Shingle width as a fraction of the window width. Shorter shingles give fewer segments but more
# collisions. It doesn't affect the result.
_SHINGLE_OVERLAP_THRESHOLD = 0.6


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds that control which duplicate passages are removed."""

    min_words: int = 10
    """Lines with fewer words, such as headings, are removed only as part of a longer passage."""
    sure_words: int = 50
    """A verbatim duplicate of at least this many words is removed in full, at any position.

    Shorter lines are merged into runs of this length.
    """
    similarity: SimilarityConfig = SimilarityConfig(recall=0.999, max_hashes=128)


def dedup_paragraphs(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return each document's `text` with duplicate passages removed, plus removal statistics.

    `n_removed` of the original `n_bytes` UTF-8 bytes are removed, and `spans` lists them as maximal
    [`start`, `end`) ranges. Duplicates within a single document are kept, and empty texts stay
    empty. See `telemark.llm` for how malformed rows are handled.
    """
    corpus = texts(docs)
    spans = checkpoint_step(repeated_spans, corpus, passages)

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        data, bounds = to_flat_buffer(batch["text"])
        doc_offsets = bounds[pc.list_parent_indices(batch["spans"]).to_numpy()]
        starts, ends = (
            doc_offsets + field.to_numpy()
            for field in batch["spans"].flatten().flatten()
        )
        removal_mask = np.zeros(len(data), bool)
        for start, end in zip(starts.tolist(), ends.tolist()):
            removal_mask[start:end] = True
        return {"doc_id": batch["doc_id"], **remove_marked(data, bounds, removal_mask)}

    deduplicated = map_batches(
        corpus.join(spans, "doc_id", "left"), remove_spans, REMOVAL_SCHEMA
    )
    return deduplicated.withColumn("text", F.col("kept").cast("string")).drop("kept")


def repeated_spans(corpus: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Return each document's `spans` that duplicate earlier documents. Spans may overlap.

    The sketches for the three searches total twice the size of the corpus, so each search builds
    its own and releases them before the next one starts.
    """
    paragraphs, runs = sketch_passages(corpus, passages)
    duplicates = (
        checkpoint_step(pasted_passages, corpus, passages)
        .unionByName(checkpoint_step(repeated_runs, corpus, runs, passages))
        .unionByName(checkpoint_step(repeated_paragraphs, corpus, paragraphs, passages))
    )
    return duplicates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def sketch_passages(corpus: DataFrame, passages: PassageDedupConfig) -> list[DataFrame]:
    """Return lazy, unmaterialised DataFrames of the MinHash bands for paragraphs and for runs."""
    schema = f"{_SPAN_SCHEMA}, digest binary, bands array<long>"
    return [
        map_batches(
            repartition_small_input(corpus),
            partial(_compute_passage_bands, passages, of_runs),
            schema,
        )
        for of_runs in (False, True)
    ]


def repeated_paragraphs(
    corpus: DataFrame, banded: DataFrame, passages: PassageDedupConfig
) -> DataFrame:
    """Return the `banded` paragraphs whose cluster first occurs in an earlier document, `kept_in`."""
    nodes = checkpoint(banded.withColumn("node", F.monotonically_increasing_id()))
    components = find_similar_components(
        nodes, partial(_attach_span_text, corpus), passages.similarity
    )
    clustered = nodes.join(components, "node").select(
        "component", "doc_id", "start", "end"
    )
    return _find_repeated_passages(checkpoint(clustered), "component")


def repeated_runs(
    corpus: DataFrame, banded: DataFrame, passages: PassageDedupConfig
) -> DataFrame:
    """Return duplicate spans in the `banded` runs of lines, with the earliest source as `kept_in`.

    Runs overlap, so clustering them would spread from a duplicate passage to the new text around
    it. Instead, a run that collides with another document's is removed if the fraction of its
    shingles found in earlier colliding runs reaches the threshold. Only the span from the first
    matching shingle to the last is removed.
    """
    span_key = ["doc_id", "start", "end"]
    similarity = passages.similarity
    runs = checkpoint(banded)
    exact_duplicates = checkpoint(
        _find_repeated_passages(runs.select(*span_key, "digest"), "digest")
    )
    band_entries = runs.join(
        broadcast_if_small(exact_duplicates), span_key, "left_anti"
    ).select(*span_key, F.explode("bands").alias("bucket"))
    buckets = band_entries.groupBy("bucket").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_buckets = checkpoint(buckets.where("is_shared").select("bucket"))
    candidates = band_entries.join(
        broadcast_if_small(shared_buckets), "bucket", "left_semi"
    ).select(span_key)
    (shingles,) = map_and_materialize(
        _attach_span_text(corpus, checkpoint(candidates.distinct())),
        lambda batch: [_hash_run_shingles(batch, similarity.width)],
        f"{_SPAN_SCHEMA}, wording long, source long, is_first boolean",
    )
    with_first_doc = with_group_aggregates(
        shingles, "wording", F.min("doc_id").alias("kept_in"), spread_by="doc_id"
    )
    is_duplicate = F.col("doc_id") > F.col("kept_in")
    scored_runs = with_first_doc.groupBy("doc_id", "source").agg(
        F.min(F.when(is_duplicate, F.col("start"))).alias("start"),
        F.max(F.when(is_duplicate, F.col("end"))).alias("end"),
        F.min("kept_in").alias("kept_in"),
        (F.count_if(is_duplicate & F.col("is_first")) / F.count_if("is_first")).alias(
            "share"
        ),
    )
    near_duplicates = scored_runs.where(F.col("share") >= similarity.threshold).select(
        exact_duplicates.columns
    )
    return exact_duplicates.union(near_duplicates)


def pasted_passages(corpus: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Return spans covering exactly the `sure_words`-word windows found in an earlier document.

    Adjacent windows with the same signature form a segment. A segment that occurs verbatim in an
    earlier document, `kept_in`, is removed in full. Window-level comparison is needed only where
    different segments collide, such as at passage boundaries, and uses the first copy of each.
    """
    (segments,) = map_and_materialize(
        repartition_small_input(corpus),
        lambda batch: [_split_into_segments(batch, passages.sure_words)],
        f"{_SPAN_SCHEMA}, signature long, wording long",
    )
    with_first_doc = _find_segment_sources(segments)
    is_duplicate = F.col("doc_id") > F.col("kept_in")
    candidates = with_first_doc.where(F.col("varies") & ~is_duplicate).select(
        "doc_id", "start", "end"
    )
    (windows,) = map_and_materialize(
        _attach_span_text(corpus, candidates),
        lambda batch: [_hash_windows(batch, passages.sure_words)],
        f"{_SPAN_SCHEMA}, wording long",
    )
    return (
        with_first_doc.where(is_duplicate)
        .drop("varies")
        .unionByName(_find_repeated_passages(windows, "wording"))
    )


def _find_segment_sources(segments: DataFrame) -> DataFrame:
    """Return segments that share a signature, with their content's first document as `kept_in`.

    `varies` flags signatures with multiple content hashes (`wording`). Most segments match the
    first one with their signature, so only the rest need to be regrouped by content hash.
    """
    colliding = with_group_aggregates(
        segments,
        "signature",
        F.min("doc_id").alias("kept_in"),
        F.min_by("wording", "doc_id").alias("first_wording"),
        (F.min("wording") < F.max("wording")).alias("varies"),
        spread_by="doc_id",
        having="group_size > 1",
    )
    columns = ["doc_id", "start", "end", "kept_in", "varies"]
    variant = F.nullif(F.col("wording"), F.col("first_wording")).alias("variant")
    colliding = checkpoint(colliding.select(*columns, variant))
    variants = checkpoint(
        with_group_aggregates(
            colliding.where(F.col("variant").isNotNull()).drop("kept_in"),
            "variant",
            F.min("doc_id").alias("kept_in"),
            spread_by="doc_id",
        ).select(columns)
    )
    return colliding.where(F.col("variant").isNull()).select(columns).union(variants)


def _attach_span_text(corpus: DataFrame, places: DataFrame) -> DataFrame:
    """Add each span's `text`, grouping by document first to avoid copying it once per span."""
    spans_by_doc = places.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("places")
    )
    with_text = attach_texts(spans_by_doc, corpus).withColumn(
        "text", F.col("text").cast("binary")
    )
    return with_text.select(
        F.inline(
            F.transform(
                "places",
                lambda span: span.withField(
                    "text",
                    F.substring(
                        "text", span["start"] + 1, span["end"] - span["start"]
                    ).cast("string"),
                ),
            )
        )
    )


def _find_repeated_passages(passages: DataFrame, key: str) -> DataFrame:
    """Filter materialised `passages` to those whose `key` occurs in an earlier document, `kept_in`."""
    first_doc_id = F.min("doc_id").alias("kept_in")
    colliding = with_group_aggregates(
        passages, key, first_doc_id, spread_by="doc_id", having="group_size > 1"
    )
    duplicates = colliding.where(F.col("doc_id") > F.col("kept_in"))
    return duplicates.select("doc_id", "start", "end", "kept_in")


def _compute_passage_bands(
    passages: PassageDedupConfig, of_runs: bool, batch: pa.RecordBatch
) -> Columns:
    """Compute the shingle `digest` and MinHash `bands` of each paragraph, or each run if `of_runs`."""
    words = Words.of(pc.ascii_lower(batch["text"]))
    data, _ = to_flat_buffer(batch["text"])
    line_starts = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    line_bounds = np.union1d(words.bounds, line_starts)
    width = passages.similarity.width
    # Paragraph shingles stay within one line, whereas run shingles cross line breaks.
    if of_runs:
        word_ranges = _find_word_runs(line_bounds, words.bounds, passages.sure_words)
        word_ranges = word_ranges[
            word_ranges[:, 1] - word_ranges[:, 0] >= max(passages.min_words, width)
        ]
        hashes, hash_ranges = reduce_sliding_windows(
            words.hashes(), width, hash_pairs
        ), word_ranges - [0, width - 1]
    else:
        bound_indices = np.flatnonzero(np.diff(line_bounds) >= passages.min_words)[
            :, None
        ] + [0, 1]
        hashes, hash_bounds = build_shingles(words.hashes(), line_bounds, width)
        word_ranges, hash_ranges = (
            line_bounds[bound_indices],
            hash_bounds[bound_indices],
        )
    num_bands, rows_per_band = passages.similarity.banding()
    return {
        **_places(batch, words, *word_ranges.T),
        "digest": [
            xxh3_128_digest(hashes[start:end]) for start, end in hash_ranges.tolist()
        ],
        "bands": compute_band_keys(
            _min_hash(hashes, hash_ranges, num_bands * rows_per_band), num_bands
        ),
    }


def _find_word_runs(
    line_bounds: np.ndarray, doc_bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return the [start, end) word ranges of `width`-word runs that start or end with a short line.

    A run includes short lines in full and only as much of a long line as it needs. A text shorter
    than `width` is a single run.
    """
    is_short = np.diff(line_bounds) < width
    starts = line_bounds[:-1][is_short]
    ends = line_bounds[1:][is_short]
    row_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
    doc_starts = doc_bounds[row_indices]
    doc_ends = doc_bounds[row_indices + 1]
    window_starts = np.maximum(ends - width, doc_starts)
    window_ends = np.minimum(starts + width, doc_ends)
    first_lines = np.searchsorted(line_bounds, window_starts, side="right") - 1
    last_lines = np.searchsorted(line_bounds, window_ends) - 1
    runs = np.concatenate(
        [
            np.column_stack(
                [
                    starts,
                    np.where(
                        is_short[last_lines], line_bounds[last_lines + 1], window_ends
                    ),
                ]
            ),
            np.column_stack(
                [
                    np.where(
                        is_short[first_lines], line_bounds[first_lines], window_starts
                    ),
                    ends,
                ]
            ),
        ]
    )
    is_full = runs[:, 1] - runs[:, 0] >= np.tile(
        np.minimum(doc_ends - doc_starts, width), 2
    )
    return np.unique(runs[is_full], axis=0)


def _min_hash(
    hashes: np.ndarray, ranges: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute each range's MinHash signature, using odd multipliers as the permutations."""
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    # Pad by one so that a range ending with the last hash has a valid end index for reduceat.
    hashes32 = np.pad((hashes >> 32).astype(np.uint32), (0, 1))
    bounds = ranges.ravel()
    signatures = np.empty((num_permutations, len(ranges)), np.uint32)
    for row, multiplier in zip(signatures, multipliers):
        row[:] = np.minimum.reduceat(hashes32 * multiplier, bounds)[::2]
    return signatures.T


def _split_into_segments(batch: pa.RecordBatch, width: int) -> Columns:
    """Group adjacent windows that share a minimiser into segments with a content hash, `wording`."""
    words = Words.of(pc.ascii_lower(batch["text"]))
    hashes = words.hashes()
    starts = _window_starts(words, width)
    shingle_width = math.ceil(width * _SHINGLE_OVERLAP_THRESHOLD)
    shingle_hashes = reduce_sliding_windows(hashes, shingle_width, hash_pairs)
    minimisers = find_minimisers(shingle_hashes, width - shingle_width + 1)[starts]
    bounds = find_run_bounds(minimisers)
    content_hashes = np.add.reduceat(
        mix64(reduce_sliding_windows(hashes, width, hash_pairs)[starts]), bounds[:-1]
    )
    return {
        **_places(batch, words, starts[bounds[:-1]], starts[bounds[1:] - 1] + width),
        "signature": shingle_hashes[minimisers[bounds[:-1]]].view(np.int64),
        "wording": content_hashes.view(np.int64),
    }


def _hash_windows(segments: pa.RecordBatch, width: int) -> Columns:
    """Return the document-relative span and content hash (`wording`) of each window in `segments`.

    `source` identifies the segment within its document.
    """
    words = Words.of(pc.ascii_lower(segments["text"]))
    starts = _window_starts(words, width)
    spans = _places(segments, words, starts, starts + width)
    row_indices = bounds_to_group_ids(words.bounds)[starts]
    segment_starts, segment_ends = (
        segments[column].to_numpy()[row_indices] for column in ("start", "end")
    )
    return {
        "doc_id": spans["doc_id"],
        "source": (segment_starts.astype(np.int64) << 32) | segment_ends,
        "start": segment_starts + spans["start"],
        "end": segment_starts + spans["end"],
        "wording": reduce_sliding_windows(words.hashes(), width, hash_pairs)[
            starts
        ].view(np.int64),
    }


def _hash_run_shingles(runs: pa.RecordBatch, width: int) -> Columns:
    """Apply `_hash_windows` and flag each shingle's first occurrence in its run as `is_first`."""
    shingles = _hash_windows(runs, width)
    keys = (
        pa.table(shingles)
        .select(["doc_id", "source", "wording"])
        .to_pandas(use_threads=False)
    )
    return {**shingles, "is_first": ~keys.duplicated().to_numpy()}


def _window_starts(words: Words, width: int) -> np.ndarray:
    """Return the start indices of all `width`-word windows that lie within a single text."""
    row_indices = bounds_to_group_ids(words.bounds)
    last_word_rows = row_indices[width - 1 :]
    return np.flatnonzero(row_indices[: len(last_word_rows)] == last_word_rows)


def _places(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Convert word ranges to document ids and byte spans."""
    row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    text_offsets = to_flat_buffer(batch["text"])[1][row_indices]
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "start": words.starts[starts] - text_offsets,
        "end": words.ends[ends - 1] - text_offsets,
    }
