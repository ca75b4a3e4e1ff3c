"""Test the named queries against SQL and Python reference implementations and on empty tables."""

import hashlib

import duckdb
import pyarrow.parquet as pq
import pytest

from telemark.llm import queries
from tests.llm.support import collect_by_id, load_shared_texts
from tests.llm.test_sanitisation import plain_spans
from tests.support import assert_same_rows, get_data_dir, values

TABLES = ("documents", "labels", "pages")


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.warc_records])
def test_queries_match_reference_sql(spark, query):
    data_dir = get_data_dir("sf0.001")
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.execute(queries.get_reference_sql(query.__name__))
        result_df = query(spark, data_dir)
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_pii_spans_are_listed_in_order_for_every_document(spark):
    actual = collect_by_id(queries.personal_data_spans(spark, get_data_dir("sf0.01")))
    for doc_id, text in load_shared_texts("sf0.01").items():
        expected_spans = [
            ":".join(map(str, span))
            for span in sorted(plain_spans(text), key=lambda s: s[1])
        ]
        row = actual[doc_id]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert [
            span for span in row.spans.split(",") if span[:4] not in ("term", "")
        ] == expected_spans
    assert any(row.n_term for row in actual.values())


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data_spans,
        queries.byte_bpe_tokens,
        queries.suffix_dedup,
        queries.near_dedup,
        queries.quality_scores,
        queries.packed_pieces,
        queries.paragraph_dedup,
        queries.warc_records,
        queries.exact_dedup,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, tmp_path, query):
    for table in TABLES:
        schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
