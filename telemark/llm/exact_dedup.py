"""Exact deduplication by deterministic block naming, based on Karp, Miller and Rosenberg (1972).

Texts are split into blocks, which are sorted and assigned a rank-based id (the `name` column).
Adjacent ids are then paired and ranked in the same way until each document has a single id. Hashes
only determine the sort bucket; equality is always checked on the values, so ids never collide.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.corpus import texts
from telemark.llm.scaling import (
    find_hot_keys,
    salt_hot_keys,
    checkpoint,
    with_group_aggregates,
)
from telemark.session import materialize_as_table

# Bit layout of `identity`, from high to low: level, sort bucket, rank within the bucket.
_RANK_BITS = 32
_BUCKET_BITS = 20


def find_exact_duplicates(docs_df: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents by identical text and return `keep_id`, `group_size` and `kept` for each.

    Texts are compared byte for byte; null and empty texts form one group. The document with the
    largest id in each group is kept. See `telemark.llm` for null and duplicate handling.
    """
    content_ids_df = assign_content_ids(docs_df, block_bytes)
    keep_id = F.max("doc_id").alias("keep_id")
    grouped_df = with_group_aggregates(
        content_ids_df, "identity", keep_id, spread_by="doc_id"
    )
    is_kept = F.col("doc_id") == F.col("keep_id")
    return grouped_df.select("doc_id", "keep_id", "group_size", is_kept.alias("kept"))


def assign_content_ids(docs_df: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Assign an integer `identity` that documents share if and only if their texts are equal.

    The text is shuffled once. Each later level shuffles half as many ids as the previous one,
    and the number of levels is logarithmic in the block count of the longest text.
    """
    levels = [_assign_value_ids(_split_into_blocks(texts(docs_df), block_bytes))]
    max_block_index = levels[0].agg(F.max("last")).first()[0] or 0
    for _ in range(max_block_index.bit_length()):
        levels.append(
            _assign_value_ids(_pair_adjacent_ids(levels[-1].filter(F.col("last") > 0)))
        )
    content_id_dfs = (
        level_df.filter(F.col("last") == 0).select(
            "doc_id",
            (F.col("name") + (level << (_BUCKET_BITS + _RANK_BITS))).alias("identity"),
        )
        for level, level_df in enumerate(levels)
    )
    return reduce(DataFrame.union, content_id_dfs)


def _split_into_blocks(corpus_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return each block's index (`place`), its `value` and its document's `last` block index.

    An empty text produces one block.
    """
    binary_df = corpus_df.select("doc_id", F.col("text").cast("binary").alias("raw"))
    last_index = (F.greatest(F.length("raw") - 1, F.lit(0)) / block_bytes).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last_index),
        lambda index: F.substring("raw", index * block_bytes + 1, block_bytes),
    )
    blocks_df = binary_df.select(
        "doc_id", blocks.alias("blocks"), last_index.alias("last")
    )
    return blocks_df.select(
        "doc_id", "last", F.posexplode_outer("blocks").alias("place", "value")
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's values, padding an unpaired last id with null."""
    parent_indices = [
        F.shiftright(col_name, 1).alias(col_name) for col_name in ("place", "last")
    ]
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    return ids_df.groupBy("doc_id", *parent_indices).agg(
        F.struct(left, right).alias("value")
    )


def _assign_value_ids(values_df: DataFrame) -> DataFrame:
    """Replace `value` with an id (`name`) built from its bucket and its dense rank in that bucket.

    Hot values are salted across multiple buckets, then mapped to the smallest of their ids.
    """
    key = F.xxhash64("value")
    counts_df = values_df.groupBy(key.alias("key")).agg(
        F.count("*").alias("group_size")
    )
    hot_keys = find_hot_keys(counts_df, F.col("key"))
    is_hot = key.isin(hot_keys)
    bucket = F.pmod(
        F.xxhash64(key, salt_hot_keys(is_hot, "doc_id", "place")),
        F.lit(2**_BUCKET_BITS),
    )
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    is_first = F.rank().over(bucket_window) == F.row_number().over(bucket_window)
    ids_df = materialize_as_table(
        values_df.withColumn("bucket", bucket).select(
            "doc_id",
            "place",
            "last",
            (
                F.shiftleft("bucket", _RANK_BITS) + F.dense_rank().over(bucket_window)
            ).alias("name"),
            F.when(is_first & is_hot, F.col("value")).alias("salted"),
        )
    )
    if not hot_keys:
        return ids_df.drop("salted")
    # This has at most one row per value and salt.
    salted_ids_df = ids_df.filter(F.col("salted").isNotNull()).select("salted", "name")
    min_ids_df = salted_ids_df.groupBy("salted").agg(F.min("name").alias("least"))
    id_mapping_df = salted_ids_df.join(checkpoint(min_ids_df), "salted").drop("salted")
    return materialize_as_table(
        ids_df.drop("salted")
        .join(id_mapping_df, "name", "left")
        .select("doc_id", "place", "last", F.coalesce("least", "name").alias("name"))
    )
