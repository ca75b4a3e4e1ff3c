"""Test prefix-hash fingerprints against direct string comparison."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from telemark.llm import fingerprints
from tests.llm.support import (
    collect_by_id,
    documents,
    make_random_text,
    with_edge_case_rows,
)


def _reference_polynomial_hash(text: str) -> str:
    hashes = (
        sum(
            (ord(char) + 1) * pow(base, index, fingerprints.PRIME)
            for index, char in enumerate(text)
        )
        for base in fingerprints.BASES
    )
    return "".join(
        f"{value % fingerprints.PRIME:08x}" for value in (len(text), *hashes)
    )


def test_fingerprint_matches_reference_polynomial_hash():
    docs, texts = with_edge_case_rows(
        [
            make_random_text(15_000, 1),
            "a",
            "\x00",
            "\x00\x00",
            make_random_text(15_000, 1),
        ]
    )
    actual = collect_by_id(fingerprints.fingerprint_documents(docs))
    assert actual == {
        doc_id: (doc_id, _reference_polynomial_hash(text))
        for doc_id, text in texts.items()
    }


def test_spans_equal_and_common_extension_match_string_comparison(spark):
    rng = random.Random(2)

    def make_text() -> str:
        return "".join(rng.choices("a😀", [12, 1], k=rng.randrange(70)))

    cases = [
        (
            make_text(),
            rng.randrange(-1, 40),
            make_text(),
            rng.randrange(-1, 40),
            rng.randrange(-1, 20),
        )
        for _ in range(1500)
    ]
    cases += [(None, 0, "", 0, 0), ("a", None, "a", 0, 1)]
    df = spark.createDataFrame(cases, "a string, i int, b string, j int, n int")
    a, i, b, j, n = map(F.col, df.columns)
    result_columns = fingerprints.spans_equal(
        a, i, b, j, n
    ), fingerprints.common_extension(a, i, b, j)
    for left, left_start, right, right_start, length, is_equal, extension in df.select(
        "*", *result_columns
    ).collect():
        left = left or ""
        in_bounds = (
            left_start is not None
            and 0 <= left_start <= len(left)
            and 0 <= right_start <= len(right)
        )
        expected = (
            len(commonprefix([left[left_start:], right[right_start:]]))
            if in_bounds
            else 0
        )
        assert (is_equal, extension) == (
            in_bounds and 0 <= length <= expected,
            expected,
        )


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    long_text = make_random_text(400_000, 3)
    # This sequence and its complement have equal polynomial hashes modulo a power of two.
    thue_morse = "".join("ab"[index.bit_count() % 2] for index in range(4096))
    cases = [
        (None, "", 0, 0, 1.0),
        ("abc", None, 0, 0, 0.0),
        ("abcd", "abcd", 4, 4, 1.0),
        ("abcd", "abcx", 3, 0, 0.75),
        ("aa", "aaaa", 2, 2, 0.5),
        (thue_morse, thue_morse.translate({97: 98, 98: 97}), 0, 0, 0.0),
        (
            long_text,
            long_text[:99] + "#" + long_text[100:],
            99,
            len(long_text) - 100,
            1 - 1 / len(long_text),
        ),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    actual = df.select(fingerprints.compare_texts(F.col("a"), F.col("b"))).collect()
    assert [row[0][2:] for row in actual] == [
        pytest.approx(case[2:], rel=1e-12) for case in cases
    ]


def test_documents_are_compared_by_id(spark):
    docs, _ = with_edge_case_rows(["twice the size"])
    id_pairs = [(0, -4), (0, -4), (-7, -6), (0, 99), (None, 0)]
    pairs_df = spark.createDataFrame(id_pairs, "doc_id long, other_id long")
    result_df = fingerprints.compare_documents(docs, pairs_df).select(
        "doc_id", "other_id", "likeness"
    )
    assert sorted(result_df.collect()) == [(-7, -6, 1.0), (0, -4, 12 / 14)]
    assert fingerprints.compare_documents(documents([]), pairs_df).collect() == []
