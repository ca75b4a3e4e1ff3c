"""Helpers to union DataFrames and unpivot columns into rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, with each one's name in a leading `label_col` column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return an expression that explodes each row into one per variant, named in `label_col`."""
    structs = (
        F.struct(
            F.lit(name).alias(label_col),
            *(value.alias(key) for key, value in fields.items())
        )
        for name, fields in variants.items()
    )
    return F.inline(F.array(*structs))
