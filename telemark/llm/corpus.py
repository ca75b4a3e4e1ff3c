"""Utilities for normalising document tables into the form that the operators expect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.scaling import broadcast_if_small, checkpoint


def texts(docs_df: DataFrame) -> DataFrame:
    """Return non-null `doc_id` and `text` columns, deduplicated by id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_key(
        docs_df.select(F.col("doc_id").cast("long"), text.alias("text"))
    )


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null `key_col` and keep the row with the greatest `order_col` per key.

    The keys are checked first to avoid shuffling full rows when there are no duplicates.
    """
    df = df.filter(F.col(key_col).isNotNull())
    if df.groupBy(key_col).count().filter(F.col("count") > 1).isEmpty():
        return df
    packed_df = df.select(F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(F.col("row")[order_col], F.to_json("row")))
    return (
        packed_df.groupBy(F.col("row")[key_col])
        .agg(max_row.alias("chosen"))
        .select("chosen.*")
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate `docs_df` by id and drop the ids in `excluded_df`, preserving all columns."""
    excluded_ids_df = broadcast_if_small(checkpoint(excluded_df.select("doc_id")))
    return (
        deduplicate_by_key(docs_df)
        .alias("docs")
        .join(
            excluded_ids_df.alias("unwanted"),
            F.col("docs.doc_id") == F.col("unwanted.doc_id"),
            "left_anti",
        )
    )


def update_texts(docs_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Deduplicate `docs_df` by id and apply non-null texts from `updates_df`, keeping all columns.

    If there is an `n_chars` column, it is recomputed for the updated rows.
    """
    packed_df = deduplicate_by_key(docs_df).select("doc_id", F.struct("*").alias("row"))
    joined_df = packed_df.join(updates_df.select("doc_id", "text"), "doc_id", "left")
    updated_row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    if "n_chars" in docs_df.columns:
        length = F.length("text").cast(docs_df.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars", F.coalesce(length, "row.n_chars")
        )
    return joined_df.select(updated_row.alias("row")).select("row.*")


def attach_texts(df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Join `text` onto `df` by `doc_id`. If `df` has few ids, only those documents are shuffled."""
    doc_ids_df = broadcast_if_small(checkpoint(df.select("doc_id").distinct()))
    return df.join(corpus_df.join(doc_ids_df, "doc_id", "left_semi"), "doc_id")
