"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

A text's prefix array holds cumulative sums of (code point + 1) * base ** position modulo a prime,
for four bases. Any span's hash can be derived from two entries, so spans are compared in constant
time and the longest common extension is found by binary search. For non-adversarial input, unequal
spans collide with a probability of about 2 ** -128.

The column functions operate row by row, measure in code points and treat null text as empty.
"""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.llm.batches import to_flat_buffer, split_batches
from telemark.llm.corpus import texts
from telemark.plans.salting import salted_left_join

# The largest prime below 2 ** 32, and four arbitrary bases above the largest code point.
PRIME = 4_294_967_291
BASES = (1_103_515_249, 2_654_435_761, 3_266_489_917, 2_246_822_519)

# Prefix hashes are stored every `_STRIDE` code points; the rest are computed from the text.
_STRIDE = 16
_BATCH_BYTES = 4 * 2**20

_COMPARISON_SCHEMA = (
    "fingerprint string, other_fingerprint string, common_prefix long, common_suffix long, "
    "likeness double"
)


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Compute each document's `fingerprint`. See `telemark.llm` for null and duplicate handling."""
    return texts(docs_df).select(
        "doc_id", fingerprint(F.col("text")).alias("fingerprint")
    )


def compare_documents(docs_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Run `compare_texts` on each distinct (`doc_id`, `other_id`) pair of existing documents."""
    corpus_df = texts(docs_df)
    distinct_pairs_df = pairs_df.select("doc_id", "other_id").distinct()
    join_sides = (
        salted_left_join(distinct_pairs_df, corpus_df, "doc_id", spread_by="other_id"),
        salted_left_join(
            distinct_pairs_df,
            corpus_df.toDF("other_id", "other"),
            "other_id",
            spread_by="doc_id",
        ),
    )
    text_pairs_df = (
        join_sides[0].join(join_sides[1], distinct_pairs_df.columns).dropna()
    )
    compared_df = text_pairs_df.withColumn(
        "result", compare_texts(F.col("text"), F.col("other"))
    )
    return compared_df.select(*distinct_pairs_df.columns, "result.*")


def fingerprint(text: Column) -> Column:
    """Return a 40-digit hex string encoding the length and hash of the whole text."""
    return _apply_arrow_udf(
        lambda values: PrefixHashes(values).fingerprints(), "string", text
    )


def spans_equal(
    text: Column, start: Column, other_text: Column, other_start: Column, length: Column
) -> Column:
    """Check whether two spans are equal; false if out of bounds or a start or length is null."""

    def compare_batch(
        left_texts: pa.Array, right_texts: pa.Array, *numbers: pa.Array
    ) -> pa.Array:
        left = PrefixHashes(left_texts)
        right = PrefixHashes(right_texts)
        left_start, right_start, span_length = map(_to_int_array, numbers)
        in_bounds = (span_length >= 0) & (
            span_length <= np.minimum(left.room(left_start), right.room(right_start))
        )
        left_start = left_start * in_bounds
        right_start = right_start * in_bounds
        span_length = span_length * in_bounds
        return pa.array(
            in_bounds
            & (
                left.spans(left_start, span_length)
                == right.spans(right_start, span_length)
            ).all(axis=1)
        )

    return _apply_arrow_udf(
        compare_batch, "boolean", text, other_text, start, other_start, length
    )


def common_extension(
    text: Column, start: Column, other_text: Column, other_start: Column
) -> Column:
    """Return the common prefix length from the given offsets, or 0 if either is out of bounds."""

    def compare_batch(
        left_texts: pa.Array, right_texts: pa.Array, *numbers: pa.Array
    ) -> pa.Array:
        left = PrefixHashes(left_texts)
        right = PrefixHashes(right_texts)
        left_start, right_start = map(_to_int_array, numbers)
        max_length = np.minimum(left.room(left_start), right.room(right_start)).clip(0)
        left_start, right_start = left_start * (max_length > 0), right_start * (
            max_length > 0
        )
        return pa.array(
            _find_longest_match(
                max_length,
                lambda n: left.spans(left_start, n) == right.spans(right_start, n),
            )
        )

    return _apply_arrow_udf(compare_batch, "long", text, other_text, start, other_start)


def compare_texts(text: Column, other_text: Column) -> Column:
    """Return both fingerprints, the common prefix and suffix lengths, and a `likeness` score.

    `likeness` is the fraction of the longer text covered by the common prefix and suffix: 1 for
    equal texts (including empty ones), and 1 - f if one contiguous fraction f is replaced.
    """

    def compare_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        left = PrefixHashes(left_texts)
        right = PrefixHashes(right_texts)
        min_length, max_length = np.sort([left.lengths, right.lengths], axis=0)
        prefix_length = _find_longest_match(
            min_length, lambda n: left.spans(0, n) == right.spans(0, n)
        )
        suffix_length = _find_longest_match(
            min_length, lambda n: left.tails(n) == right.tails(n)
        )
        matched_length = np.minimum(prefix_length + suffix_length, min_length)
        return pa.record_batch(
            {
                "fingerprint": left.fingerprints(),
                "other_fingerprint": right.fingerprints(),
                "common_prefix": prefix_length,
                "common_suffix": suffix_length,
                "likeness": np.where(
                    max_length > 0, matched_length / max_length.clip(1), 1.0
                ),
            }
        ).to_struct_array()

    return _apply_arrow_udf(compare_batch, _COMPARISON_SCHEMA, text, other_text)


class PrefixHashes:
    """Prefix hash array over a batch of concatenated texts. Methods take one offset per text."""

    def __init__(self, values: pa.Array) -> None:
        self.lengths = pc.utf8_length(values).fill_null(0).to_numpy().astype(np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        code_points = np.frombuffer(
            str(to_flat_buffer(values)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        self._points = np.zeros((len(code_points) // _STRIDE + 1, _STRIDE), np.uint32)
        np.add(code_points, 1, out=self._points.reshape(-1)[: len(code_points)])
        self._weights = _compute_powers(np.arange(_STRIDE))
        self._scales = _compute_powers(np.arange(len(self._points)) * _STRIDE)
        terms = self._points @ self._weights % PRIME * self._scales % PRIME
        self._stored = (np.cumsum(terms, axis=0) - terms) % PRIME

    def spans(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the position-independent hashes of one span per text."""
        offsets = self._starts + start
        difference = (
            self._prefixes(offsets + length) + PRIME - self._prefixes(offsets)
        ) % PRIME
        return difference * _compute_powers(offsets, sign=-1) % PRIME

    def tails(self, length: np.ndarray) -> np.ndarray:
        """Return the hashes of the last `length` code points of each text."""
        return self.spans(self.lengths - length, length)

    def room(self, start: np.ndarray) -> np.ndarray:
        """Return the number of code points remaining from `start`; negative if out of bounds."""
        return np.where(start >= 0, self.lengths - start, -1)

    def fingerprints(self) -> pa.Array:
        """Return each text's length and hashes as a hex string."""
        fields = np.column_stack(
            [self.lengths.astype(np.uint64), self.spans(0, self.lengths)]
        )
        return pa.array(
            [row.tobytes().hex() for row in fields.astype(">u4")], pa.string()
        )

    def _prefixes(self, ends: np.ndarray) -> np.ndarray:
        rows, remainders = np.divmod(ends, _STRIDE)
        partial_rows = self._points[rows] * (np.arange(_STRIDE) < remainders[:, None])
        return (
            self._stored[rows]
            + partial_rows @ self._weights % PRIME * self._scales[rows]
        ) % PRIME


def _find_longest_match(
    max_length: np.ndarray, hashes_match: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find each row's greatest length at which all hashes match, using vectorised binary search."""
    low, high = np.zeros_like(max_length), max_length
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = hashes_match(mid).all(axis=1)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


def _compute_powers(exponents: np.ndarray, sign: int = 1) -> np.ndarray:
    high, low = np.divmod(exponents, 2**16)
    return _power_table(sign * 2**16)[high] * _power_table(sign)[low] % PRIME


@cache
def _power_table(step: int) -> np.ndarray:
    """Build a lookup table of base ** (i * step) modulo `PRIME` for each base and i < 2 ** 16."""
    table = np.ones((1, len(BASES)), np.uint64)
    while len(table) < 2**16:
        factors = np.array(
            [pow(base, step * len(table), PRIME) for base in BASES], np.uint64
        )
        table = np.concatenate([table, table * factors % PRIME])
    return table


def _to_int_array(numbers: pa.Array) -> np.ndarray:
    return numbers.cast(pa.int64()).fill_null(-1).to_numpy()


def _apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *input_cols: Column
) -> Column:
    def prefix_hashes(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        sub_batches = split_batches([batch], _BATCH_BYTES)
        return pa.concat_arrays([func(*sub_batch.columns) for sub_batch in sub_batches])

    return F.arrow_udf(prefix_hashes, return_type)(*input_cols)
