"""Find connected components of similar texts from LSH bands, without materialising candidate pairs.

Texts that share a band fall into the same bucket, and buckets connected by shared texts form a
candidate cluster (`family`). Clusters are partitioned into size-bounded work units (`tile`). Each
task verifies its tile's collisions against the full shingle sets, skips pairs that its union-find
has already connected, and returns a spanning forest.

A cluster too large for one tile is split, and each part is verified together with the smallest
member (`pivot`) of each of its buckets, which links large groups of near-duplicates in linear time.
Texts still outside the cluster's largest component (`core`) are then compared with all others in
their buckets, one pair of blocks per tile, so that no collision is missed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.scaling import (
    broadcast_if_small,
    join_skewed_groups,
    checkpoint,
    with_group_aggregates,
)
from telemark.llm.sliding import hash_pairs
from telemark.llm.words import Words, build_exact_shingle_sets
from telemark.plans.components import connected_components
from telemark.plans.salting import salted_left_join

# Overhead added to each text's size in bytes, since a tile's cost can be quadratic in its rows.
_ROW_BYTES = 4096
_LINKS_PER_TASK = 200_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and LSH search settings.

    Texts are compared as sets of shingles: `width` consecutive words, with ASCII lowercased.
    """

    width: int = 5
    threshold: float = 0.8
    """Minimum Jaccard similarity required to link two texts."""
    recall: float = 0.99999
    """Collision probability for two texts exactly at the threshold; higher above it."""
    max_hashes: int = 256
    tile_bytes: int = 4 * 2**20
    """Approximate bytes of text that a task verifies at a time. Does not affect the result."""

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that meet `recall` with the fewest false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> pa.Array:
    """Compute one hash per band for each signature, including the band index in the hash."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = hash_pairs(values.astype(np.uint64), keys)
    offsets = np.arange(len(signatures) + 1, dtype=np.int32) * num_bands
    return pa.ListArray.from_arrays(offsets, keys.reshape(-1).view(np.int64))


def find_similar_components(
    sketches_df: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    config: SimilarityConfig,
) -> DataFrame:
    """Map each `node` that is similar to another to the smallest node of its `component`.

    `sketches_df` must be materialised and have a unique `node`, its `bands`, and a `digest` that
    matches only for equal shingle sets. `with_text` adds a `text` column to a subset of its rows.
    """
    duplicate_groups_df = checkpoint(
        with_group_aggregates(
            sketches_df.select("node", "digest"),
            "digest",
            F.min("node").alias("original"),
            spread_by="node",
            having="group_size > 1",
        ).select("node", "original")
    )
    duplicates_df = broadcast_if_small(
        duplicate_groups_df.filter(F.col("node") != F.col("original"))
    )
    bucket_entries_df = sketches_df.join(duplicates_df, "node", "left_anti").select(
        "node", F.explode("bands").alias("bucket")
    )
    bucket_members_df = checkpoint(
        with_group_aggregates(
            bucket_entries_df,
            "bucket",
            F.min("node").alias("pivot"),
            spread_by="node",
            having="group_size > 1",
        ).select("bucket", "node", "pivot")
    )
    pivot_edges_df = checkpoint(bucket_members_df.select("node", "pivot").distinct())
    clusters_df = _find_connected_components(pivot_edges_df).withColumnRenamed(
        "component", "family"
    )
    candidates_df = with_text(sketches_df.join(broadcast_if_small(clusters_df), "node"))
    candidates_df = checkpoint(candidates_df.select("node", "family", "bands", "text"))

    weight = F.octet_length("text").cast("long") + _ROW_BYTES
    nodes_df = _assign_blocks(
        candidates_df.select("node", "family", weight.alias("weight")), config
    )
    tile_nodes_df = pivot_edges_df.join(nodes_df, "node").select(
        F.col("block").alias("tile"), F.explode(F.array("node", "pivot")).alias("node")
    )
    components_df = _find_connected_components(
        _verify_candidates(tile_nodes_df, candidates_df, config)
    )
    split_nodes_df = nodes_df.filter("is_split")
    if not split_nodes_df.isEmpty():
        remaining_edges_df = _verify_candidates(
            _build_remaining_tiles(
                split_nodes_df, components_df, bucket_members_df, config
            ),
            candidates_df,
            config,
        )
        components_df = _find_connected_components(
            remaining_edges_df.union(components_df)
        )

    originals_df = components_df.withColumnRenamed("node", "original")
    duplicate_components_df = salted_left_join(
        duplicate_groups_df, originals_df, "original", spread_by="node"
    )
    component = F.coalesce("component", "original").alias("component")
    return (
        duplicate_components_df.select("node", component)
        .union(components_df)
        .distinct()
    )


def _find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Find components by union-find within size-bounded tasks and star contraction across them."""
    num_tasks = math.ceil(edges_df.count() / _LINKS_PER_TASK)
    return checkpoint(connected_components(edges_df.coalesce(max(num_tasks, 1))))


def _assign_blocks(nodes_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign a `block` of bounded `weight`, keeping each `family` together unless `is_split`."""
    total_weight = nodes_df.agg(F.sum("weight")).first()[0] or 0
    num_blocks = (
        total_weight // config.tile_bytes
        + nodes_df.sparkSession.sparkContext.defaultParallelism
    )
    num_parts = F.ceil(F.sum("weight") / config.tile_bytes).alias("parts")
    is_split = F.col("parts") > 1
    split_block = F.shiftrightunsigned(
        F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts")), 1
    )
    block = F.when(is_split, split_block).otherwise(
        F.pmod(F.xxhash64("family"), F.lit(num_blocks))
    )
    sized_df = with_group_aggregates(nodes_df, "family", num_parts, spread_by="node")
    return checkpoint(
        sized_df.select(
            *nodes_df.columns, block.alias("block"), is_split.alias("is_split")
        )
    )


def _build_remaining_tiles(
    split_nodes_df: DataFrame,
    components_df: DataFrame,
    bucket_members_df: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Build tiles comparing each node outside its cluster's `core` with the rest of its buckets."""
    nodes_df = checkpoint(
        split_nodes_df.join(components_df, "node", "left").select(
            "node",
            "family",
            "weight",
            F.coalesce("component", "node").alias("component"),
        )
    )
    largest_components_df = (
        nodes_df.groupBy("family", "component")
        .count()
        .groupBy("family")
        .agg(
            F.sum("count").alias("group_size"),
            F.max_by("component", F.struct("count", "component")).alias("core"),
        )
    )
    in_core = F.col("component") == F.col("core")
    flagged_nodes_df = join_skewed_groups(
        nodes_df, largest_components_df, ["family"], spread_by="node"
    ).select(
        "node",
        "weight",
        "component",
        in_core.alias("in_core"),
        F.xxhash64("family", in_core).alias("family"),
    )
    # Core blocks get negative ids and are never paired with each other.
    block = F.when(F.col("in_core"), -1 - F.col("block")).otherwise(F.col("block"))
    node_blocks_df = _assign_blocks(flagged_nodes_df, config).select(
        "node", "component", block.alias("block")
    )
    mixed_members_df = checkpoint(
        with_group_aggregates(
            bucket_members_df.join(node_blocks_df, "node"),
            "bucket",
            (F.min("component") < F.max("component")).alias("is_mixed"),
            spread_by="node",
            having="is_mixed",
        ).select("bucket", "block", "node")
    )
    bucket_blocks_df = mixed_members_df.select("bucket", "block").distinct()
    non_core_blocks_df = bucket_blocks_df.filter(F.col("block") >= 0).withColumnRenamed(
        "block", "other"
    )
    tiles_df = (
        bucket_blocks_df.join(non_core_blocks_df, "bucket")
        .filter(F.col("block") <= F.col("other"))
        .select(
            "bucket",
            F.xxhash64("block", "other").alias("tile"),
            F.explode(F.array_distinct(F.array("block", "other"))).alias("block"),
        )
    )
    return mixed_members_df.join(tiles_df, ["bucket", "block"]).select("tile", "node")


def _verify_candidates(
    tile_nodes_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `component`) edges forming a spanning forest of each tile's similar texts."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(nodes), -1)
        shingle_sets = build_exact_shingle_sets(
            Words.of(pc.ascii_lower(tile["text"])), config.width
        )
        roots = nodes[_union_find(shingle_sets, bands, config.threshold)]
        return pa.table(
            {"node": nodes[roots != nodes], "component": roots[roots != nodes]}
        )

    tiles_df = tile_nodes_df.distinct().join(
        candidates_df.select("node", "bands", "text"), "node"
    )
    return checkpoint(
        tiles_df.groupBy("tile").applyInArrow(verify_tile, "node long, component long")
    )


def _union_find(
    shingle_sets: list[np.ndarray], bands: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the smallest index in each shingle set's connected component.

    Two sets are linked if they share a band and their Jaccard similarity is at least `threshold`.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    roots = np.arange(len(shingle_sets))
    in_current_set = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, bool)
    for index, current_set in enumerate(shingle_sets):
        pending = np.flatnonzero((bands[:index] == bands[index]).any(axis=1))
        in_current_set[current_set] = True
        batch_size = 4
        while len(pending):
            # Start with a small batch: one match lets us skip the rest of that component.
            candidates, pending, batch_size = (
                pending[:batch_size],
                pending[batch_size:],
                batch_size * 8,
            )
            is_shared = in_current_set[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            intersection_sizes = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            matches = candidates[
                intersection_sizes * denominator
                >= (len(current_set) + sizes[candidates] - intersection_sizes)
                * numerator
            ]
            if len(matches):
                merged_roots = np.append(roots[matches], roots[index])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
                pending = pending[roots[pending] != roots[index]]
        in_current_set[current_set] = False
    return roots
