"""Test block-based exact deduplication against full-text comparison."""

from collections import Counter

import pytest

from telemark.llm.exact_dedup import assign_content_ids, find_exact_duplicates
from tests.llm.support import (
    collect_by_id,
    documents,
    make_random_text,
    with_edge_case_rows,
)


def test_groups_identical_texts_despite_text_and_block_skew():
    block = "8 bytes!"
    docs, texts = with_edge_case_rows(
        [
            *[block * 3 + "hot"] * 300,
            *(block * count for count in (1, 1, 2, 3, 4, 4, 5)),
            block + "other 8!",
            "other 8!" + block,
            block + "\x00",
            block.upper(),
            "é" * 9,
            "é" * 9,
        ]
    )
    group_sizes = Counter(texts.values())
    max_id_by_text = {text: doc_id for doc_id, text in sorted(texts.items())}
    assert collect_by_id(find_exact_duplicates(docs, block_bytes=8)) == {
        doc_id: (
            doc_id,
            max_id_by_text[text],
            group_sizes[text],
            doc_id == max_id_by_text[text],
        )
        for doc_id, text in texts.items()
    }


@pytest.mark.usefixtures("many_tasks")
def test_long_texts_differing_by_one_byte_get_distinct_content_ids():
    text = make_random_text(200_000, 1)
    variants = [
        text,
        text,
        "#" + text[1:],
        text[:-1] + "#",
        text[:500_000] + "#" + text[500_001:],
    ]
    actual = collect_by_id(
        assign_content_ids(documents(enumerate(variants)), block_bytes=2**18)
    )
    assert actual[0].identity == actual[1].identity
    assert len({row.identity for row in actual.values()}) == 4
