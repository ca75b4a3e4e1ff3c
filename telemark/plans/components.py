"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.plans.salting import salted_left_join
from telemark.session import materialize

# With Spark's default Arrow batch size, a task holds at most 200,000 edges in memory.
_BATCHES_PER_CHUNK = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, named by its minimum node.

    Edges are rewired until every component is a star rooted at its minimum node. The number of
    iterations is logarithmic in path length. To limit skew, the neighbours of a high-degree node
    are combined only through partial aggregation and a salted join. Self-loops are ignored.
    """
    directed_edges = materialize(
        _merge_local_components(_orient_edges(edges, *edges.columns))
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _merge_local_components(
                _small_star(materialize(_large_star(directed_edges)))
            )
        )
    nodes = F.explode(F.array("child", "parent")).alias("node")
    return directed_edges.select(nodes, F.col("parent").alias("component")).distinct()


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edge_cols = F.greatest(src_col, dst_col).alias("child"), F.least(
        src_col, dst_col
    ).alias("parent")
    return edges.where(F.col(src_col) != F.col(dst_col)).select(*edge_cols)


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(join_key)).agg(
        F.min("parent").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    joined = salted_left_join(
        edges, _get_min_parents(edges, "parent"), "parent", spread_by="child"
    )
    return joined.select(
        "child", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = salted_left_join(
        edges, _get_min_parents(edges, "child"), "child", spread_by="parent"
    )
    new_child = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(
        new_child.alias("child"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()


def _merge_local_components(edges: DataFrame) -> DataFrame:
    """Collapse each chunk of a partition's edges into stars to save iterations without a shuffle."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            edges_pdf = pd.concat(chunk)
            codes, nodes = pd.factorize(
                pd.concat([edges_pdf["child"], edges_pdf["parent"]]), sort=True
            )
            endpoints = codes.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            is_child = root != np.arange(len(nodes))
            yield pd.DataFrame(
                {"child": nodes[is_child], "parent": nodes[root[is_child]]}
            )

    return edges.mapInPandas(union_find, edges.schema)
