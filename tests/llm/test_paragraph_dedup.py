"""Test paragraph deduplication against brute force and with injected duplicate passages."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from telemark.llm import scaling
from telemark.llm.corpus import texts as conformed
from telemark.llm.linking import SimilarityConfig
from telemark.llm.paragraph_dedup import (
    PassageDedupConfig,
    dedup_paragraphs,
    repeated_paragraphs,
    sketch_passages,
)
from telemark.session import materialize
from tests.llm.support import (
    brute_force_components,
    collect_by_id,
    documents,
    replace_random_words,
    make_random_text,
    load_shared_texts,
    shingle_set,
    with_edge_case_rows,
)


def test_flags_exactly_the_paragraphs_whose_cluster_starts_in_an_earlier_document():
    lines = [
        replace_random_words(make_random_text(150, seed % 20), seed % 6, seed)
        for seed in range(150)
    ]
    docs = documents(
        (doc_id, "\n".join(lines[3 * doc_id : 3 * doc_id + 3])) for doc_id in range(50)
    )
    clusters = brute_force_components(
        {index: shingle_set(line, 5) for index, line in enumerate(lines)}
    )
    expected = {
        (index // 3, len(lines[index].encode()), first_index // 3)
        for index, first_index in clusters.items()
        if first_index // 3 < index // 3
    }
    corpus = conformed(docs)
    paragraphs, _ = sketch_passages(corpus, PassageDedupConfig())
    actual = repeated_paragraphs(corpus, paragraphs, PassageDedupConfig()).collect()
    assert {
        (row.doc_id, row.end - row.start, row.kept_in) for row in actual
    } == expected
    assert len(expected) > 30


def test_removes_injected_duplicates_and_preserves_clean_documents():
    paragraph = make_random_text(120, 1)
    passage = make_random_text(50, 2)
    notice = make_random_text(12, 3)
    docs, texts = with_edge_case_rows(
        [
            f"{paragraph}\n{make_random_text(30, 4)} {passage} {make_random_text(30, 5)}\n{notice}",
            f"Héading\n{replace_random_words(paragraph, 2, 6)}\n{notice}",
            f"{make_random_text(60, 7)}\n{make_random_text(60, 7)}\n{notice}",
            make_random_text(100_000, 8),
            *(
                f"{make_random_text(70, n)} {n} {passage} {n} {make_random_text(70, n + 1000)}"
                for n in range(100, 400)
            ),
        ]
    )
    actual = collect_by_id(dedup_paragraphs(docs))
    assert actual.keys() == texts.keys()
    assert actual.pop(1).text == "Héading\n\n"
    assert actual.pop(2).text == texts[2].removesuffix(notice)
    for doc_id in range(4, 304):
        row, text_bytes = actual.pop(doc_id), texts[doc_id].encode()
        ((start, end),) = row.spans
        assert text_bytes[start:end].decode() == passage
        assert (row.text.encode(), row.n_removed) == (
            text_bytes[:start] + text_bytes[end:],
            end - start,
        )
    assert all(
        row.text == texts[doc_id] and not row.n_removed
        for doc_id, row in actual.items()
    )


def test_each_dedup_pass_cleans_up_only_its_own_checkpoints(spark, monkeypatch):
    texts = [_wrap_words(make_random_text(300, seed % 150), 20) for seed in range(160)]
    docs = materialize(documents(enumerate(texts)))
    checkpoint_root = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_dirs = set(checkpoint_root.iterdir())
    checkpointed_dfs = []
    created_dirs = []
    size_snapshots = []

    def materialize_and_track(df):
        dirs_before = set(checkpoint_root.iterdir())
        # Keep a reference so Spark's ContextCleaner does not delete the checkpoint.
        checkpointed_dfs.append(materialize(df))
        created_dirs.extend(set(checkpoint_root.iterdir()) - dirs_before)
        files = (
            file
            for directory in set(checkpoint_root.iterdir()) - existing_dirs
            for file in directory.glob("part-*")
        )
        size_snapshots.append({file: file.stat().st_size for file in files})
        return checkpointed_dfs[-1]

    monkeypatch.setattr(scaling, "materialize", materialize_and_track)
    actual = collect_by_id(dedup_paragraphs(docs))
    assert [actual[doc_id].text for doc_id in range(160)] == texts[:150] + [""] * 10
    written_sizes = {
        file: size for sizes in size_snapshots for file, size in sizes.items()
    }
    assert max(sum(sizes.values()) for sizes in size_snapshots) < 0.6 * sum(
        written_sizes.values()
    )
    assert [
        directory for directory in created_dirs if directory.exists()
    ] == created_dirs[-1:]
    assert docs.count() == 160


def _wrap_words(text: str, width: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def test_removes_line_wrapped_near_duplicates_and_preserves_surrounding_lines():
    texts, expected = [], []
    for width in (1, 3, 6, 15, 30, 45):
        words = make_random_text(90, width).split()
        original = _wrap_words(" ".join(words), width)
        first_variant, second_variant = (
            _wrap_words(" ".join([*words[:45], replacement, *words[46:]]), width)
            for replacement in ("one", "two")
        )
        prefix, suffix = (
            _wrap_words(make_random_text(77, seed + width), width)
            for seed in (100, 200)
        )
        texts += [original, first_variant, f"{prefix}\n{second_variant}\n{suffix}"]
        expected += [original, "", f"{prefix}\n\n{suffix}"]
    actual = collect_by_id(dedup_paragraphs(documents(enumerate(texts))))
    assert [actual[doc_id].text for doc_id in range(len(texts))] == expected


def test_removes_short_duplicates_and_preserves_heading_above_unique_text():
    short_text = make_random_text(20, 1)
    wrapped_text = _wrap_words(make_random_text(24, 2), 4)
    long_text = make_random_text(80, 3)
    tail = make_random_text(21, 4)
    texts = [
        f"Our heading\n{make_random_text(60, 5)}\n{short_text}",
        f"Our heading\n{make_random_text(60, 6)}\n{short_text}",
        wrapped_text,
        wrapped_text,
        f"{long_text}\n{tail}",
        f"{long_text}\n{tail.replace(tail.split()[10], 'new')}",
    ]
    actual = collect_by_id(dedup_paragraphs(documents(enumerate(texts))))
    assert [actual[doc_id].text for doc_id in range(len(texts))] == [
        texts[0],
        texts[1].removesuffix(short_text),
        wrapped_text,
        "",
        texts[4],
        "",
    ]


def test_repeated_shingles_within_a_passage_count_once():
    shared_text = make_random_text(40, 1)
    texts = [_wrap_words(f"{shared_text} {filler * 9}", 4) for filler in ("la ", "oh ")]
    # The second text shares 36 of 41 distinct shingles (0.88); counting repeats gives 36/45 (0.8).
    config = PassageDedupConfig(similarity=SimilarityConfig(threshold=0.85))
    actual = collect_by_id(dedup_paragraphs(documents(enumerate(texts)), config))
    assert (actual[0].text, actual[1].text.split()) == (texts[0], ["oh"] * 9)


def _assert_repeated_windows_removed(input_texts: list[str], width: int) -> None:
    docs, texts = with_edge_case_rows(input_texts)
    windows_only_config = PassageDedupConfig(min_words=10**9, sure_words=width)
    actual = collect_by_id(dedup_paragraphs(docs, windows_only_config))
    seen_windows = set()
    for doc_id, text in sorted(texts.items()):
        words = list(re.finditer(rb"\S+", text.encode().lower()))
        removal_mask, doc_windows = bytearray(len(text.encode())), set()
        for index in range(len(words) - width + 1):
            window = tuple(word[0] for word in words[index : index + width])
            doc_windows.add(window)
            if window in seen_windows:
                start = words[index].start()
                end = words[index + width - 1].end()
                removal_mask[start:end] = b"\x01" * (end - start)
        seen_windows |= doc_windows
        assert actual[doc_id].spans == [
            match.span() for match in re.finditer(b"\x01+", removal_mask)
        ]
    assert any(0 < row.n_removed < row.n_bytes for row in actual.values())


@pytest.mark.parametrize("width", [1, 9])
def test_removes_exactly_the_repeated_windows_with_two_word_vocabulary(
    width, many_tasks
):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(["a", "A", "é\n"], k=rng.randrange(40))) for _ in range(60)
    ]
    _assert_repeated_windows_removed(texts, width)


def test_removes_entire_passages_and_preserves_those_below_minimum_length():
    passage = make_random_text(300, 1).split()
    _assert_repeated_windows_removed(
        [
            *load_shared_texts("sf0.001").values(),
            *(
                " ".join([make_random_text(n, n), *passage[n : n + 49 + n % 3], "end"])
                for n in range(2, 200, 7)
            ),
            " ".join(passage),
            " ".join(passage[:49]),
            "la " * 49,
            "la " * 3000,
            "la " * 50,
        ],
        50,
    )
