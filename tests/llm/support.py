"""Test corpus builders and helpers. All text defined in this directory is synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import get_data_dir

# Null, empty and blank texts, a duplicate row, an ID with conflicting texts, and a null ID.
EDGE_CASE_ROWS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\n"),
    (-4, "twice the same"),
    (-4, "twice the same"),
    (-3, "an earlier text"),
    (-3, "the greater text"),
    (None, "no id"),
    (2**62, "\ufeffÇa coûte 12 € 😀 漢字\x00"),
]
EDGE_CASE_TEXTS = {
    -7: "",
    -6: "",
    -5: " \t\n",
    -4: "twice the same",
    -3: "the greater text",
    2**62: "\ufeffÇa coûte 12 € 😀 漢字\x00",
}
CLASHING_COLUMNS = (
    "kept",
    "score",
    "spans",
    "node",
    "row",
    "count",
    "length",
    "ids",
    "block",
    "_salt",
    "label",
    "group_size",
    "odd.name",
)


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding null columns to expose column name collisions."""
    rows = list(rows)
    return SparkSession.active().createDataFrame(
        pa.table(
            {
                "doc_id": pa.array([row[0] for row in rows], pa.int64()),
                "text": pa.array([row[1] for row in rows], pa.string()),
                **{name: pa.nulls(len(rows), pa.string()) for name in CLASHING_COLUMNS},
            }
        )
    )


def with_edge_case_rows(texts: Iterable[str]) -> tuple[DataFrame, dict[int, str]]:
    """Return a DataFrame of `texts` (IDs from 0) plus edge cases, and the expected text per ID."""
    texts_by_id = dict(enumerate(texts))
    return (
        documents([*texts_by_id.items(), *EDGE_CASE_ROWS]),
        texts_by_id | EDGE_CASE_TEXTS,
    )


def make_random_text(num_words: int, seed: int) -> str:
    """Generate random words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéghiklm", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def load_shared_texts(scale: str) -> dict[int, str]:
    """Load the shared test documents, keyed by document ID."""
    table = pq.read_table(f"{get_data_dir(scale)}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict indexed by the `key` column, asserting that it is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def shingle_set(text: str, width: int) -> frozenset:
    """Return the set of `width`-word shingles. Text with fewer words yields at most one."""
    words = text.encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_components(shingles_by_id: Mapping[int, frozenset]) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, linking pairs at Jaccard >= 0.8."""
    components = {key: key for key in shingles_by_id}
    for left_id, left in shingles_by_id.items():
        for right_id, right in shingles_by_id.items():
            if (
                right_id < left_id
                and left
                and 4 * len(left) <= 5 * len(right) <= 7 * len(left)
            ):
                overlap = len(left & right)
                if 5 * overlap >= 4 * (len(left) + len(right) - overlap):
                    low, high = sorted((components[left_id], components[right_id]))
                    components = {
                        key: low if label == high else label
                        for key, label in components.items()
                    }
    return components
