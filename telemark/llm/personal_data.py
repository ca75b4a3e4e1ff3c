"""Column expressions that detect PII: e-mail addresses, IP addresses, card and phone numbers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemark.llm.expressions import bind, find_regex_matches


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        weighted = F.substring(digits, -position, 1).cast("int") * (2 - position % 2)
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0)


@dataclass(frozen=True)
class PiiType:
    """Detection, validation and normalisation rules for one type of PII."""

    name: str
    mark: str
    """A substring present in every match, used as a prefilter to skip texts without it."""
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]
    """Normalises a match so that different formats of the same entity compare equal."""


# The patterns use possessive quantifiers and match only from the start of a run of their first
# character class. They find the same matches as the backtracking forms, but in linear time and
# without recursion.
PII_TYPES = (
    PiiType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    PiiType(
        "ip",
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        F.lower,
    ),
    PiiType(
        "card",
        "",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        lambda value: bind(_extract_digits(value), _passes_luhn),
        _extract_digits,
    ),
    PiiType(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
)


def find_pii_mentions(text: Column) -> Column:
    """Return the PII mentions in `text`, grouped by type: `kind`, `start`, `end` and `entity` hash.

    Offsets are in code points, and `end` is exclusive. Within a type, matches are leftmost and
    non-overlapping. A match that fails validation is dropped without retrying its substrings.
    """
    return F.concat(*(_find_mentions_of_type(pii_type, text) for pii_type in PII_TYPES))


def _find_mentions_of_type(pii_type: PiiType, text: Column) -> Column:
    matches = F.when(
        text.contains(pii_type.mark), find_regex_matches(text, pii_type.pattern)
    )
    valid_matches = F.filter(
        F.coalesce(matches, F.array()), lambda match: pii_type.is_valid(match["value"])
    )
    return F.transform(
        valid_matches,
        lambda match: F.struct(
            F.lit(pii_type.name).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.xxhash64(F.lit(pii_type.name), pii_type.canonical(match["value"])).alias(
                "entity"
            ),
        ),
    )
