"""Test near-duplicate clustering against brute force, and SuperMinHash signature statistics."""

import numpy as np
import pytest

from telemark.llm.linking import SimilarityConfig
from telemark.llm.near_dedup import find_near_duplicates, super_min_hash
from tests.llm.support import (
    brute_force_components,
    collect_by_id,
    replace_random_words,
    make_random_text,
    load_shared_texts,
    shingle_set,
    with_edge_case_rows,
)


def _assert_matches_brute_force(
    input_texts: list[str], config: SimilarityConfig
) -> None:
    docs, texts = with_edge_case_rows(input_texts)
    shingles_by_id = {
        doc_id: shingle_set(text, config.width) for doc_id, text in texts.items()
    }
    assert collect_by_id(find_near_duplicates(docs, config)) == {
        doc_id: (doc_id, len(shingles_by_id[doc_id]), component, doc_id == component)
        for doc_id, component in brute_force_components(shingles_by_id).items()
    }


def test_clusters_match_brute_force():
    long_text = make_random_text(60_000, 1)
    _assert_matches_brute_force(
        [
            *load_shared_texts("sf0.001").values(),
            long_text,
            replace_random_words(long_text, 500, 2),
            "One",
            "one",
            " ONE\n",
            "É",
            "é",
            "a\u00a0b",
            "a b",
            "a b c d e",
            "a b c d e f",
            "b c d e g",
        ],
        SimilarityConfig(width=2),
    )


def test_clusters_exceeding_tile_size_stay_connected():
    original = make_random_text(200, 3)
    chain = [make_random_text(200, 4)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], 3, step))
    variants = [
        replace_random_words(original, 1 + seed % 6, seed) for seed in range(300)
    ]
    texts = [
        *variants,
        *chain[::2],
        *chain[1::2],
        *[variants[5]] * 300,
        "too short",
        "Too short",
    ]
    _assert_matches_brute_force(texts, SimilarityConfig(tile_bytes=60_000))


@pytest.mark.parametrize("union", [10, 100])
def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash(union):
    signature_size, num_trials = 128, 1000
    elements = np.random.default_rng(1).integers(
        2**64, size=(num_trials, union), dtype=np.uint64
    )
    num_excluded = union // 5
    left, right = (
        super_min_hash(list(subsets), signature_size)
        for subsets in (elements[:, num_excluded:], elements[:, :-num_excluded])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.005)
    assert estimates.var() < 0.7 * 0.6 * 0.4 / signature_size


def test_single_element_signature_is_a_permutation_of_ranks():
    (signature,) = super_min_hash([np.array([42], np.uint64)], 300)
    assert sorted(signature >> 32) == list(range(300))


def test_lsh_banding_is_tuned_to_target_recall():
    assert SimilarityConfig().banding() == (38, 6)
    assert SimilarityConfig(recall=0.999, max_hashes=128).banding() == (18, 5)
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(max_hashes=3).banding()
