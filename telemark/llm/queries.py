"""Corpus operators wrapped as `query(spark, folder)`, each summarising its full output per row."""

from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm import byte_bpe, quality, warc
from telemark.llm.corpus import texts
from telemark.llm.exact_dedup import find_exact_duplicates
from telemark.llm.linking import SimilarityConfig
from telemark.llm.near_dedup import find_near_duplicates
from telemark.llm.packing import pack_pieces
from telemark.llm.paragraph_dedup import dedup_paragraphs
from telemark.llm.personal_data import PII_TYPES
from telemark.llm.pieces import tokenize_into_pieces
from telemark.llm.sanitisation import TERM_KIND, sanitise
from telemark.llm.suffix_dedup import dedup_substrings
from telemark.llm.tokens import token_count, get_vocabulary_path
from telemark.session import new_scratch_path
from telemark.sources.telemetry import table_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL that produces the same rows as the query `name`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by type and all spans masked by sanitisation."""
    docs = read_table(spark, folder, "documents")
    with_spans = (
        texts(docs).select("doc_id").join(sanitise(docs).drop("text"), "doc_id", "left")
    )
    spans = F.coalesce("spans", F.array())

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    pii_spans = F.filter(spans, lambda span: span["kind"] != TERM_KIND)
    return with_spans.select(
        "doc_id",
        *(
            count_spans(pii_type.name).alias(f"n_{pii_type.name}")
            for pii_type in PII_TYPES
        ),
        F.sha2(format_spans(pii_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        count_spans(TERM_KIND).alias("n_term"),
    )


def byte_bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    ranks_path = get_vocabulary_path(BYTE_RANKS_FILE)
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks_path)
    return byte_bpe.decode(encoded, ranks_path).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and report removals per document."""
    return _build_removal_report(
        dedup_substrings(read_table(spark, folder, "documents")), "kept"
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on word bigram shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(width=2)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% `held_out` split."""
    docs = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.train(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return build_packing_report(read_table(spark, folder, "documents"))


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Tokenise and pack `docs`, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(docs, get_vocabulary_path(WORD_TOKENIZER_FILE))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def paragraph_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages found in earlier documents and report removals per document."""
    return _build_removal_report(
        dedup_paragraphs(read_table(spark, folder, "documents")), "text"
    )


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the pages through WARC archives in the session's shared scratch directory."""
    archive_path = new_scratch_path(spark)
    warc.write_archives(
        read_table(spark, folder, "pages"), archive_path, datetime.now(UTC)
    )
    return warc.extract_pages(warc.read_archives(spark, archive_path)).drop(
        "url", "payload"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document is kept."""
    docs = read_table(spark, folder, "documents")
    digests = texts(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return find_exact_duplicates(docs).join(digests, "doc_id")


def _build_removal_report(deduplicated: DataFrame, text_column: str) -> DataFrame:
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(text_column, 256).alias("kept_sha256"),
    )
