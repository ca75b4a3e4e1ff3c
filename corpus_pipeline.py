"""From raw documents to packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Every stage drops rows with a null id,
deduplicates by id, treats null text as empty, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm import quality
from telemark.llm.corpus import deduplicate_by_key, update_texts, exclude_documents
from telemark.llm.exact_dedup import find_exact_duplicates
from telemark.llm.near_dedup import find_near_duplicates
from telemark.llm.packing import pack_pieces
from telemark.llm.pieces import tokenize_into_pieces
from telemark.llm.queries import WORD_TOKENIZER_FILE, read_table
from telemark.llm.sanitisation import sanitise
from telemark.llm.tokens import get_vocabulary_path
from telemark.session import build_session, materialize_as_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in `sf_dir` and use it to filter `docs`.

    If there are no labelled examples, all documents are kept.
    """
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = quality.train(examples, labels)
    if not model.examples:
        return deduplicate_by_key(docs)
    return exclude_documents(docs, model.score(docs).filter(F.col("predicted") == 0))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per cluster."""
    return exclude_documents(docs, find_near_duplicates(docs).filter(~F.col("kept")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, leaving other documents unchanged."""
    return update_texts(docs, sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their pieces into 4,096-token sequences.

    Each piece retains its token `ids`, which `telemark.llm.packing.assemble_sequences`
    concatenates into the final sequences.
    """
    pieces = tokenize_into_pieces(docs, get_vocabulary_path(WORD_TOKENIZER_FILE))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, or from spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
