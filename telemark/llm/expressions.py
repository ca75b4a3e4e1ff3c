"""String and array column expressions that scale near-linearly to very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK = 256
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it in a loop."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array using `merge`, starting from 0.

    Appending to an array copies it, so the values are scanned in small chunks.
    """

    def append_value(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(merge(F.element_at(acc, -1), value)))

    def scan(array: Column) -> Column:
        def append_chunk(chunks: Column, start: Column) -> Column:
            carry = F.slice(F.element_at(chunks, -1), -1, 1)
            scanned = F.aggregate(
                F.slice(array, start, _SCAN_CHUNK), carry, append_value
            )
            return F.concat(chunks, F.array(F.slice(scanned, 2, _SCAN_CHUNK)))

        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_SCAN_CHUNK)
        )
        initial = F.array(F.array(F.lit(0))).cast("array<array<int>>")
        chunks = F.aggregate(chunk_starts, initial, append_chunk)
        return F.slice(F.flatten(chunks), 2, F.size(array))

    return bind(values, scan)


def sorted_contains(values: Column, target: Column) -> Column:
    """Check whether a sorted, non-empty array contains `target`, using binary search."""

    def search(value: Column) -> Column:
        def step(low: Column, bit: Column) -> Column:
            probe = low + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(F.get(values, probe) <= value, probe).otherwise(low)

        bits = F.sequence(
            F.ceil(F.log2(F.size(values))).cast("int"), F.lit(0), F.lit(-1)
        )
        return F.get(values, F.aggregate(bits, F.lit(0), step)) == value

    return bind(target, search)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as `start`, `end` (in code points) and `value`."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda acc, length: acc + length)
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def to_code_points(text: Column) -> Column:
    """Encode `text` as fixed-width UTF-32 so `slice_code_points` can index it without scanning."""
    return F.encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Decode the 0-based range [start, end) of `to_code_points` output; empty if `end <= start`."""
    slice_bytes = F.substring(code_points, start * 4 + 1, (end - start) * 4)
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")
