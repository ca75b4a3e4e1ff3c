"""Near-duplicate document detection with SuperMinHash (Ertl, 2017), LSH banding and verification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from telemark.llm.batches import Columns, map_batches
from telemark.llm.corpus import attach_texts, texts
from telemark.llm.linking import (
    SimilarityConfig,
    compute_band_keys,
    find_similar_components,
)
from telemark.llm.scaling import checkpoint
from telemark.llm.sliding import GOLDEN_RATIO_64, LOW_32_BITS_MASK, mix64
from telemark.llm.words import Words, build_hashed_shingle_sets
from telemark.session import repartition_small_input

_EMPTY_SLOT = np.uint64(2**64 - 1)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` and a `kept` flag for each document.

    Similar documents are grouped into connected components. The smallest document id identifies
    the component, and only that document is kept. A text shorter than the shingle width yields one
    shingle; a text without words yields none and never matches. See `telemark.llm` for how
    malformed rows are handled.
    """
    corpus = texts(docs)
    num_bands, rows_per_band = similarity.banding()

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_hashed_shingle_sets(
            Words.of(pc.ascii_lower(batch["text"])), similarity.width
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
            "bands": compute_band_keys(
                super_min_hash(shingle_sets, num_bands * rows_per_band), num_bands
            ),
        }

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    sketches = checkpoint(
        map_batches(repartition_small_input(corpus), sketch_batch, schema)
    )
    nodes = sketches.filter(F.col("n_shingles") > 0).withColumn("node", F.col("doc_id"))
    components = find_similar_components(
        nodes, lambda candidates: attach_texts(candidates, corpus), similarity
    )
    component_id = F.coalesce("component", "doc_id")
    return sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def super_min_hash(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of length `num_slots` for each set of 64-bit elements.

    Each element seeds its own permutation of the slots and gives the slot at rank j the candidate
    value j plus a random fraction; each slot keeps the minimum. An element that sets one slot's
    minimum is thus less likely to set another, which lowers the variance. Later ranks always give
    larger values, so a set is finished as soon as all its slots are filled, and its permutations
    are generated only up to that rank.
    """
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT)
    seeds = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    permutations = columns = None
    for rank in range(num_slots):
        seeds = seeds + GOLDEN_RATIO_64
        random_bits = mix64(seeds)
        swap_indices = rank + (
            (random_bits & LOW_32_BITS_MASK) * (num_slots - rank) >> 32
        ).view(np.int64)
        slots = permutations[swap_indices, columns] if rank else swap_indices
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + slots,
            (rank << 32) + (random_bits >> 32),
        )
        active = np.flatnonzero((signatures == _EMPTY_SLOT).any(axis=1)[set_ids])
        if not len(active):
            break
        seeds = seeds[active]
        set_ids = set_ids[active]
        swap_indices = swap_indices[active]
        if rank:
            columns = columns[active]
        else:
            # Large sets finish at rank 0, so permutations are allocated only for the small ones.
            columns = np.arange(len(active))
            identity = np.arange(num_slots, dtype=np.min_scalar_type(num_slots))
            permutations = identity[:, None].repeat(len(active), axis=1)
        permutations[swap_indices, columns] = permutations[rank][columns]
    return signatures
