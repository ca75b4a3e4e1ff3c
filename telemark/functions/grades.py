"""Column expressions for rule-based labels and severity ranking."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemark.functions.measures import as_column

SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")


def first_match(
    rules: Mapping[str | int, Column], otherwise: str | int | None = None
) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def lookup(key: Column | str, mapping: Mapping[str, object]) -> Column:
    """Return the literal or column mapped to `key`, or null if there is no match."""
    key = as_column(key)
    return F.coalesce(*(F.when(key == name, value) for name, value in mapping.items()))


def severity_rank(
    severity: str = "severity", order: Sequence[str] = SEVERITIES
) -> Column:
    """Rank severities from 1 (most severe). Null and unknown values share the last rank."""
    rank_rules = {
        rank: F.col(severity) == name for rank, name in enumerate(order, start=1)
    }
    return first_match(rank_rules, otherwise=len(order) + 1)


def severity_name(rank: Column | str) -> Column:
    """Map a `severity_rank` value back to its name, or to null for an unknown severity."""
    return F.try_element_at(F.lit(list(SEVERITIES)), as_column(rank))
