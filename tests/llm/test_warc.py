"""WARC round trips and range reads at various split sizes. All pages are synthetic."""

import gzip
import hashlib
import random
from datetime import UTC, datetime
from io import BytesIO

import pytest

from telemark.llm.warc import extract_pages, read_archives, write_archives
from telemark.llm.warc_members import read_records_in_range
from tests.llm.support import collect_by_id, make_random_text

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
CAPTURED_AT = datetime(2025, 6, 26, tzinfo=UTC)


def _make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:\r\n %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def _read_blocks(archive: bytes, split: int) -> list[bytes]:
    return [
        record.block
        for start in range(0, len(archive), split)
        for record in read_records_in_range(
            BytesIO(archive), "test", len(archive), start, start + split
        )
    ]


@pytest.mark.parametrize("split", [1, 7, 1000, 50_000, 10**6])
def test_reads_each_record_once_despite_embedded_magic_bytes_and_nested_archives(split):
    random_bytes = random.Random(1).randbytes(90_000)
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        _make_gzip_member(b"inner") * 3,
        gzip.compress(b"other"),
        random_bytes,
        b"end",
    ]
    archive = b"".join(
        _make_gzip_member(block, level) for level in (0, 9) for block in blocks
    )
    assert _read_blocks(archive, split) == blocks * 2


@pytest.mark.parametrize("split", [100, 5_000, 10**6])
def test_reports_corrupt_member_offset_for_any_split_size(split):
    members = [
        _make_gzip_member(random.Random(seed).randbytes(2000)) for seed in range(60)
    ]
    # Truncate one gzip member to simulate corruption.
    archive = b"".join([*members[:40], members[40][:-30], *members[41:]])
    with pytest.raises(ValueError, match=f"at byte {sum(map(len, members[:40]))}"):
        _read_blocks(archive, split)


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    duplicate_html = "é" * 50
    long_html = make_random_text(200_000, 1)
    html_by_id = {
        1: None,
        2: "",
        3: "x" * 99,
        4: "x" * 99,
        5: long_html,
        6: "a\r\n\r\nWARC/1.1\r\n",
        -8: duplicate_html,
    }
    html_by_id |= dict.fromkeys(range(10, 310), duplicate_html)
    urls = {1: None, 2: "", 3: "http://a.example/\r\n\r\nWARC-Type: revisit"}
    rows = [
        (page_id, urls.get(page_id, f"http://a.example/{page_id}"), html, None)
        for page_id, html in html_by_id.items()
    ]
    pages = spark.createDataFrame(
        [*rows, rows[2], (None, "http://a.example/", "x", None)], PAGES_SCHEMA
    )
    archive_dir = str(tmp_path / "web archives")
    assert sum(
        row.records for row in write_archives(pages, archive_dir, CAPTURED_AT).collect()
    ) == len(html_by_id)

    actual = collect_by_id(
        extract_pages(read_archives(spark, archive_dir, split_bytes=9_000)).drop("url"),
        "page_id",
    )
    expected = {}
    for page_id, html in html_by_id.items():
        payload = (html or "").encode()
        record_fields = (
            ("revisit", -8, None) if page_id >= 10 else ("response", None, payload)
        )
        expected[page_id] = (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )
    assert actual == expected
    with pytest.raises(FileExistsError):
        write_archives(pages, archive_dir, CAPTURED_AT)
