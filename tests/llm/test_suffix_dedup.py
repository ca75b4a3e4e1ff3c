"""Test the loser-tree merge against sorted(), and substring deduplication against brute force."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from telemark.llm.suffix_dedup import dedup_substrings
from telemark.llm.suffix_runs import front_encode, merge_runs, decode_run
from tests.llm.support import (
    collect_by_id,
    make_random_text,
    load_shared_texts,
    with_edge_case_rows,
)

WIDTH = 5
SUFFIXES = st.lists(st.sampled_from([0, 1, 255]), min_size=WIDTH, max_size=WIDTH).map(
    bytes
)


@given(st.lists(st.lists(SUFFIXES, min_size=1).map(sorted), min_size=1))
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_lengths(runs):
    encoded_runs = [
        front_encode(np.array(list(map(list, run)), np.uint8), np.array([0]))
        for run in runs
    ]
    run_indices, lcp_lengths = merge_runs(
        [
            decode_run(lengths.tolist(), tails.tobytes(), WIDTH)
            for lengths, tails in encoded_runs
        ],
        WIDTH,
    )
    run_iterators = list(map(iter, runs))
    merged = [next(run_iterators[run_index]) for run_index in run_indices]
    assert merged == sorted(suffix for run in runs for suffix in run)
    assert lcp_lengths == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def _assert_matches_brute_force(
    input_texts: list[str], width: int, **dedup_options
) -> None:
    docs, texts = with_edge_case_rows(input_texts)
    actual = collect_by_id(dedup_substrings(docs, width, **dedup_options))
    assert actual.keys() == texts.keys()
    seen_windows = set()
    for doc_id, text in sorted(texts.items()):
        text_bytes = text.encode()
        windows = [
            text_bytes[start : start + width]
            for start in range(len(text_bytes) - width + 1)
        ]
        removal_mask = bytearray(len(text_bytes))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + width] = b"\x01" * width
        seen_windows.update(windows)
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text_bytes, removal_mask) if not is_removed
        )
        assert actual[doc_id] == (
            doc_id,
            len(text_bytes),
            sum(removal_mask),
            spans,
            retained_bytes,
        )


@pytest.mark.parametrize(("width", "crowd"), [(13, 10**6), (13, 150), (2, 10), (70, 3)])
def test_removes_exactly_the_repeated_substrings_with_binary_alphabet(
    width, crowd, many_tasks
):
    rng = random.Random(width)
    source = "".join(rng.choices("a\x00", k=6000))
    starts = [rng.randrange(len(source)) for _ in range(80)]
    texts = [source[start : start + rng.randrange(160)] for start in starts]
    _assert_matches_brute_force(texts, width, block_bytes=1000, crowd=crowd)


def test_matches_brute_force_with_multiple_blocks_per_task():
    source = make_random_text(1000, 3)
    texts = [source[start : start + 300] for start in range(0, 5000, 130)]
    _assert_matches_brute_force(texts, 50, block_bytes=500, max_tasks=3)


def test_default_sizes_handle_long_periodic_and_threshold_length_duplicates():
    passage = "".join(map(chr, range(65, 115)))
    long_text = make_random_text(40_000, 1)
    _assert_matches_brute_force(
        [
            *load_shared_texts("sf0.001").values(),
            f"1{passage}2",
            f"3{passage[:49]}4",
            f"5{passage}6",
            passage[:25],
            passage[25:],
            passage,
            long_text,
            long_text[1000:90_000] + "#" + long_text[90_001:],
            "z" * 300_000,
            "z" * 300_000,
            make_random_text(30, 2) * 2,
        ],
        50,
    )
