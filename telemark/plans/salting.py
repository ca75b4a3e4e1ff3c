"""Salted lookup join for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: Column | str
) -> DataFrame:
    """Left-join `lookup_df`, which has one row per `join_key`, salting on a hash of `spread_by`.

    Spark doesn't split skewed partitions if one side is aggregated on the join key, as lookup
    tables usually are. Each lookup row is replicated only to the salt buckets its key uses.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")
