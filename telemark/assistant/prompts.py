"""Format reports as titled JSON arrays for model prompts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.measures import as_column, null_to_zero
from telemark.plans.stacking import explode_variants, union_by_name
from telemark.session import materialize

TOTALS_TITLE = "Entries in all, of subjects that continue on other pages"

_MAX_BROADCAST_ALLOCATIONS = 50_000
_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


@dataclass(frozen=True)
class Section:
    """A report in a prompt. Entries are sorted by `weight` descending, then by `names`, nulls last.

    The first column in `names` identifies the subject, i.e. the entity an entry describes.
    """

    name: str
    title: str
    rows: DataFrame
    names: tuple[str, ...]
    weight: Column | str | None = None


def hash_subject(column_name: str) -> Column:
    """Hash a subject column to the id used in a page's `subjects` array."""
    return F.xxhash64(F.col(column_name).cast("string"))


def build_evidence(
    sections: Sequence[Section],
    keys: Sequence[str],
    page_size: int | None = None,
    always: DataFrame | None = None,
) -> DataFrame:
    """Return one row per `keys` and `page`, with `subjects` and a JSON entries column per section.

    Set `page_size` for reports that grow with the platform. Subjects are then hash-partitioned
    into pages of roughly that many entries, keeping each subject's entries from all sections
    together. A subject that exceeds `page_size` is split across dedicated pages, each of which
    includes its `totals`. Keys in `always` get a page even if they have no evidence.
    """
    entries = union_by_name(_normalize_section(section, keys) for section in sections)
    if page_size:
        entries = materialize(entries)
        allocations = _allocate_pages(entries, sections, keys, page_size)
        entries = _assign_pages(entries, allocations, list(keys))
        always = (
            None
            if always is None
            else always.join(allocations, list(keys), "left_anti")
        )
    else:
        entries = entries.withColumns(
            {"page": F.lit(0), "totals": F.lit(None).cast("string")}
        )
    if always is not None:
        entries = union_by_name([entries, always.withColumn("page", F.lit(0))])

    def collect_sorted_entries(section: Section) -> Column:
        section_entry = F.when(F.col("section") == section.name, F.col("entry"))
        return F.sort_array(F.collect_list(section_entry))["json"].alias(section.name)

    return entries.groupBy(*keys, "page").agg(
        *map(collect_sorted_entries, sections),
        F.collect_set("subject").alias("subjects"),
        F.max("totals").alias("totals"),
    )


def format_prompt(sections: Sequence[Section]) -> Column:
    """Format a `build_evidence` row as prompt text."""
    blocks = (
        F.concat(F.lit(f"## {s.title}\n"), _format_json_array(s.name)) for s in sections
    )
    return F.concat_ws(
        "\n\n", *blocks, F.concat(F.lit(f"## {TOTALS_TITLE}\n"), "totals")
    )


def unpivot_sections(
    evidence: DataFrame, sections: Sequence[Section], keys: Sequence[str]
) -> DataFrame:
    """Unpivot `build_evidence` output to a row per section with `entry_count` and JSON `evidence`."""
    return evidence.select(
        *keys,
        explode_variants(
            "section",
            {
                section.name: {
                    "entry_count": F.size(section.name).cast("bigint"),
                    "evidence": _format_json_array(section.name),
                }
                for section in sections
            },
        ),
    )


def _format_json_array(entries: Column | str) -> Column:
    return F.concat(F.lit("["), F.array_join(entries, ","), F.lit("]"))


def _normalize_section(section: Section, keys: Sequence[str]) -> DataFrame:
    """Project a section to a common schema so all sections can be aggregated in one shuffle."""
    weight = as_column(section.weight).cast("double")
    name_sort_keys = (
        F.struct(
            F.isnull(name).alias("absent"), F.col(name).cast("string").alias("name")
        )
        for name in section.names
    )
    payload = F.struct(*(name for name in section.rows.columns if name not in keys))
    entry = F.struct(
        weight.isNull().alias("weightless"),
        null_to_zero(-weight).alias("lightness"),
        F.array(*name_sort_keys).alias("names"),
        F.to_json(payload, _JSON_OPTIONS).alias("json"),
    )
    return section.rows.select(
        *keys,
        F.lit(section.name).alias("section"),
        hash_subject(section.names[0]).alias("subject"),
        entry.alias("entry"),
    )


def _allocate_pages(
    entries: DataFrame, sections: Sequence[Section], keys: Sequence[str], page_size: int
) -> DataFrame:
    """Compute the page count (`pages`) and `totals` for each oversized `subject`.

    All other subjects share a single allocation per `keys`, marked by a null `subject`.
    """

    def format_section_total(section: Section) -> Column:
        count = F.count_if(F.col("section") == section.name)
        name = F.max(F.col("entry.names")[0]["name"])
        title = F.lit(section.title)
        section_total = F.struct(
            name.alias("name"), title.alias("section"), count.alias("count")
        )
        return F.when(count > 0, F.to_json(section_total, _JSON_OPTIONS))

    totals = _format_json_array(F.array(*map(format_section_total, sections))).alias(
        "totals"
    )
    subject_counts = entries.groupBy(*keys, "subject").agg(
        F.count("*").alias("count"), totals
    )
    is_oversized = F.col("count") > page_size
    allocations = subject_counts.groupBy(
        *keys, F.when(is_oversized, F.col("subject")).alias("subject")
    ).agg(
        F.ceil(F.sum("count") / page_size).alias("pages"),
        F.max(F.when(is_oversized, F.col("totals"))).alias("totals"),
    )
    allocations = materialize(allocations)
    return (
        F.broadcast(allocations)
        if allocations.count() <= _MAX_BROADCAST_ALLOCATIONS
        else allocations
    )


def _assign_pages(
    entries: DataFrame, allocations: DataFrame, keys: list[str]
) -> DataFrame:
    """Assign each entry a `page`, and add `totals` for subjects split across pages."""
    shared_allocations = allocations.filter(F.isnull("subject")).select(
        *keys, F.col("pages").alias("common_pages")
    )
    dedicated_page = F.xxhash64("subject", F.pmod(F.xxhash64("entry.json"), "pages"))
    page = F.when(F.isnull("pages"), F.pmod("subject", "common_pages")).otherwise(
        dedicated_page
    )
    allocated_entries = entries.join(shared_allocations, keys, "left").join(
        allocations, [*keys, "subject"], "left"
    )
    return allocated_entries.withColumn("page", page)
