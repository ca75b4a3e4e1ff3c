"""Heuristics for detecting performance anti-patterns in logged SQL statements.

Patterns are matched against the full statement text. The SQL is not parsed, so comments and
string literals can also match.
"""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemark.functions.grades import first_match

SUGGESTIONS = {
    "cross_join": "Join on a key, so that rows aren't paired with every other row.",
    "broad_merge": "Update only the columns that change, and limit the merge to recent dates.",
    "unbounded_insert": "Insert only the new rows: filter the source on its load date.",
    "cte_full_scan": "Move the filter into the WITH clause, and select only the columns needed.",
    "expensive_window": "Filter before the window function, so that fewer rows are sorted.",
    "full_count": "Count one partition, or read the row count from the table's statistics.",
    "missing_filter": "Restrict the dates before grouping, so that partitions are skipped.",
    "full_table_scan": "Name the columns needed, and filter on the partition column.",
    "spill": "The statement spilled to disk: shrink its joins or use a larger warehouse.",
}


def detect_statement_issue(
    text_column: str = "statement_text", spill_column: str = "spilled_local_bytes"
) -> Column:
    """Return the first `SUGGESTIONS` key that applies to a statement, or null."""

    def has_phrase(phrase: str, followed_by: str = "") -> Column:
        # Cheap substring checks for punctuation rule out most statements before the regex runs.
        prefilters = (
            F.col(text_column).contains(token)
            for token in phrase.split()
            if not token.isalnum()
        )
        return reduce(
            and_,
            [
                *prefilters,
                F.col(text_column).rlike(
                    f"(?i){_build_phrase_pattern(phrase)}{followed_by}"
                ),
            ],
        )

    is_unfiltered = ~has_phrase("WHERE")
    return first_match(
        {
            "cross_join": has_phrase("CROSS JOIN") | has_phrase("ON 1 = 1"),
            "broad_merge": has_phrase("SET *") & has_phrase("MERGE"),
            "unbounded_insert": has_phrase("INSERT")
            & has_phrase("SELECT")
            & is_unfiltered,
            "cte_full_scan": has_phrase(
                "AS ( SELECT * FROM",
                followed_by=f"(?![^)]*?{_build_phrase_pattern('WHERE')})",
            ),
            "expensive_window": has_phrase("OVER (") & is_unfiltered,
            "full_count": has_phrase("SELECT COUNT ( * )") & is_unfiltered,
            "missing_filter": has_phrase("GROUP BY") & is_unfiltered,
            "full_table_scan": has_phrase("SELECT *"),
            "spill": F.col(spill_column) > 0,
        }
    )


def _build_phrase_pattern(phrase: str) -> str:
    """Build a regex that matches the tokens of `phrase` in order, separated by optional whitespace.

    Word boundaries are checked after a word matches, to avoid testing them at every position.
    """
    token_patterns = (
        rf"{token}(?<!\w{token})(?!\w)" if token.isalnum() else re.escape(token)
        for token in phrase.split()
    )
    return r"\s*".join(token_patterns)
