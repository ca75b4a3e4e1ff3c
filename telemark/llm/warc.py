"""Writer and splittable reader for web archives (WARC 1.1) with one gzip member per record.

Executors access the files through `pyarrow.fs`, so a folder may be on a shared disk, HDFS, S3, GCS
or Azure.
"""

import gzip
import math
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.batches import BATCH_BYTES, arrow_schema
from telemark.llm.corpus import deduplicate_by_key
from telemark.llm.scaling import broadcast_if_small, checkpoint, with_group_aggregates
from telemark.llm.warc_members import read_records_in_range
from telemark.session import repartition_small_input
from telemark.sources import folders

_WARC_SUFFIX = ".warc.gz"
_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SPLITS_PER_CORE = 8
_LEAST_SPLIT, _LARGEST_SPLIT = 2**18, 2**26

_RECORDS_SCHEMA = "path string, offset long, fields map<string, string>, http_head string, payload binary"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per page to an empty `folder` and return each file's `path` and `records`.

    `pages` has `page_id`, `url` and `html`; other columns are ignored. Null html becomes an empty
    payload, and a page without a URL gets a URN. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the greatest html. Empty input produces no files. Among identical
    payloads of at least `min_revisit_bytes`, the page with the smallest id is written as the
    response and the others as revisit records that refer to it.

    Each task renames a temporary file on completion, so a failed task leaves no partial archive.
    """
    spark = pages.sparkSession
    if folders.entries(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    folders.make_directory(spark, folder)
    output_uri = folders.qualify_path(spark, folder)

    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    captures = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    captures = deduplicate_by_key(captures, "page_id", "payload")
    captures = repartition_small_input(captures).withColumn(
        "digest", F.sha2("payload", 256)
    )
    revisit_candidates = captures.filter(
        F.length("payload") >= min_revisit_bytes
    ).select("page_id", "digest")
    revisits = (
        with_group_aggregates(
            checkpoint(revisit_candidates),
            "digest",
            F.min("page_id").alias("refers_to"),
            spread_by="page_id",
            having="group_size > 1",
        )
        .filter(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "refers_to")
    )
    captures_with_refs = captures.join(
        broadcast_if_small(checkpoint(revisits)), "page_id", "left"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        members = (
            gzip.compress(record, compression_level, mtime=0) for record in records
        )
        if first_member := next(members, None):
            task_context = TaskContext.get()
            filename = f"part-{task_context.partitionId():05d}{_WARC_SUFFIX}"
            fs, output_dir = _resolve_filesystem(output_uri)
            temp_path = f"{output_dir}/.{filename}.{task_context.taskAttemptId()}"
            num_records = 1
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=BATCH_BYTES
            ) as file:
                file.write(first_member)
                for num_records, member in enumerate(members, 2):
                    file.write(member)
            fs.move(temp_path, f"{output_dir}/{filename}")
            yield pa.record_batch(
                {"path": [f"{output_uri}/{filename}"], "records": [num_records]}
            )

    records = captures_with_refs.select(_serialize_record(captured_at).alias("record"))
    return checkpoint(records.mapInArrow(write_partition, "path string, records long"))


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the `.warc.gz` files in `folder`, in splits of `split_bytes`.

    By default, splits are sized to give each core several, within fixed size limits.
    Each row has the file's `path`, the gzip member's `offset`, the header `fields` keyed by
    lower-case name, and the content block as `http_head` (null unless it is an HTTP message) and
    `payload`. A folder without archives produces no rows. A corrupt archive raises an error that
    reports the file and offset.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_WARC_SUFFIX}")
        .load(folder)
    )
    files = listing.select("path", "length").filter(F.col("length") > 0)
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_cores = spark.sparkContext.defaultParallelism
    if split_bytes is None:
        split_bytes = min(
            max(total_bytes // (num_cores * _SPLITS_PER_CORE), _LEAST_SPLIT),
            _LARGEST_SPLIT,
        )
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    num_partitions = max(math.ceil(total_bytes / split_bytes), num_cores)
    splits = files.withColumn("start", F.explode(split_starts)).repartition(
        num_partitions
    )
    schema = arrow_schema(_RECORDS_SCHEMA)

    def read_split(path: str, length: int, start: int) -> Iterator[pa.RecordBatch]:
        fs, fs_path = _resolve_filesystem(path)
        rows, buffered_bytes = [], 0
        with BufferedReader(fs.open_input_file(fs_path), BATCH_BYTES) as file:
            for record in read_records_in_range(
                file, path, length, start, start + split_bytes
            ):
                row = (path, record.offset, record.fields, *record.http_parts())
                rows.append(dict(zip(schema.names, row)))
                buffered_bytes += record.size
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from read_split(**split)

    return splits.mapInArrow(read_partition, _RECORDS_SCHEMA)


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by `write_archives`. Revisits have a null `payload`.

    Size and digest are computed from the payload for responses and read from headers for revisits.
    """
    fields = F.col("fields")
    is_response = fields["warc-type"] == "response"

    def parse_page_id(field_name: str) -> Column:
        return F.regexp_extract(fields[field_name], r":(-?[0-9]+)>$", 1).try_cast(
            "long"
        )

    size = F.when(is_response, F.length("payload")).otherwise(
        fields["payload-length"].cast("long")
    )
    header_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    digest = F.when(is_response, F.sha2("payload", 256)).otherwise(header_digest)
    return records.select(
        parse_page_id("warc-record-id").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        parse_page_id("warc-refers-to").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        F.when(is_response, F.col("payload")).alias("payload"),
    )


def _serialize_record(captured_at: datetime) -> Column:
    """Serialize a page as a WARC record. Revisits keep the HTTP headers but omit the payload."""
    captured_at_utc = captured_at.astimezone(UTC)
    is_revisit = F.col("refers_to").isNotNull()

    def build_line(*parts: Column | str) -> Column:
        return F.concat(*(F.lit(part).cast("string") for part in parts))

    def build_header(*lines: Column) -> Column:
        return F.concat(F.concat_ws(_CRLF, *lines), F.lit(_CRLF * 2)).cast("binary")

    def build_urn(id_col: str) -> Column:
        return build_line(
            f"urn:telemark:{captured_at_utc:%Y%m%d%H%M%S}:page:", F.col(id_col)
        )

    # A line break in a URL would end the header early.
    url = F.regexp_replace(F.regexp_replace(F.trim("url"), "\r", "%0D"), "\n", "%0A")
    http_header = build_header(
        build_line("HTTP/1.1 200 OK"),
        build_line("Content-Type: text/html; charset=utf-8"),
        build_line("Content-Length: ", F.length("payload")),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_header = build_header(
        build_line("WARC/1.1"),
        build_line("WARC-Type: ", F.when(is_revisit, "revisit").otherwise("response")),
        build_line("WARC-Record-ID: <", build_urn("page_id"), ">"),
        build_line(f"WARC-Date: {captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        build_line(
            "WARC-Target-URI: ",
            F.coalesce(F.nullif(url, F.lit("")), build_urn("page_id")),
        ),
        build_line("WARC-Payload-Digest: sha256:", F.col("digest")),
        build_line("WARC-Refers-To: <", build_urn("refers_to"), ">"),
        build_line("WARC-Profile: ", F.when(is_revisit, _REVISIT_PROFILE)),
        build_line("Payload-Length: ", F.when(is_revisit, F.length("payload"))),
        build_line("Content-Type: application/http; msgtype=response"),
        build_line("Content-Length: ", F.length(http_header) + F.length(body)),
    )
    return F.concat(warc_header, http_header, body, F.lit(_CRLF * 2).cast("binary"))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))
