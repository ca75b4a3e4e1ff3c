"""Mask personal data (PII) and the terms that could reveal it (Sánchez and Batet, 2016).

An entity c, such as an e-mail address, has information content IC(c) = -log p(c). A term t
discloses PMI(c; t) = log p(c, t) / (p(c) p(t)) of that information, with all probabilities
estimated from document frequencies over the whole corpus. Masking an address is of little use if
its owner's rare surname appears next to it, so terms that disclose too much are masked as well.
Most PII appears only once, so a single document counts as evidence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.llm.corpus import texts
from telemark.llm.expressions import (
    bind,
    to_code_points,
    slice_code_points,
    find_regex_matches,
    prefix_scan,
    sorted_contains,
)
from telemark.llm.personal_data import find_pii_mentions
from telemark.llm.scaling import join_skewed_groups, checkpoint, with_group_aggregates

TERM_KIND = "term"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Threshold for deciding whether a term reveals an entity."""

    max_disclosure: float = 0.9
    """Terms that disclose at least this fraction of an entity's information content are masked."""


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the documents that contain PII, with their masked `text` and the masked `spans`.

    Documents without PII, including empty ones, need no change and are omitted. Each span has
    `kind`, `start`, `end` and `replacement`; spans are ordered by start, then by kind, and may
    overlap. PII is generalised to its kind, e.g. `[EMAIL]`. In every document that contains an
    entity, each occurrence of a term that reveals it is generalised to its initial, or removed if
    the initial still discloses too much. See `telemark.llm` for how irregular rows are handled.
    """
    corpus = texts(docs)
    nonempty_mentions = F.filter(
        F.array(find_pii_mentions(F.col("text"))), lambda spans: F.size(spans) > 0
    )
    pii_docs = checkpoint(
        corpus.select("doc_id", "text", F.explode(nonempty_mentions).alias("mentions"))
    )
    terms_by_doc = (
        _find_revealing_terms(corpus, pii_docs, policy)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("term")).alias("revealing"))
    )
    spans = bind(
        _sort_spans(F.concat(_build_entity_spans(), _build_term_spans())),
        _drop_nested_terms,
    )
    docs_with_spans = pii_docs.join(terms_by_doc, "doc_id", "left").select(
        "doc_id", "text", spans.alias("spans")
    )
    return docs_with_spans.withColumn(
        "text", _mask_spans(F.col("text"), F.col("spans"))
    )


def _generalise_term(term: Column) -> Column:
    return F.concat(F.substring(term, 1, 1), F.lit("*"))


def _extract_terms(text: Column) -> Column:
    """Return the distinct lower-case terms in `text` and their generalised forms."""
    words = F.transform(
        F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0), lambda word: F.lower(word)
    )
    return bind(
        F.array_distinct(words),
        lambda terms: F.concat(
            terms, F.array_distinct(F.transform(terms, _generalise_term))
        ),
    )


def _build_entity_cohorts(pii_docs: DataFrame) -> DataFrame:
    """Return one row per (`doc_id`, `cohort`), with document frequency in `entity_documents`.

    A cohort is a set of entities that occur in exactly the same documents. A term discloses the
    same amount about each of them, so a directory of thousands of entities is scored only once.
    """
    doc_entities = pii_docs.select(
        "doc_id", F.explode(F.array_distinct("mentions.entity")).alias("entity")
    )
    cohort = F.bit_xor(F.xxhash64("doc_id")).alias("cohort")
    return (
        with_group_aggregates(doc_entities, "entity", cohort, spread_by="doc_id")
        .select("doc_id", "cohort", F.col("group_size").alias("entity_documents"))
        .distinct()
    )


def _find_revealing_terms(
    corpus: DataFrame, pii_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Find each document's terms whose PMI / IC for one of its entities reaches the threshold."""
    num_docs = corpus.count()

    def meets_threshold(joint: Column, entity: Column, term: Column) -> Column:
        entity_ic = F.log(num_docs / entity)
        return (
            F.try_divide(entity_ic + F.log(joint / term), entity_ic)
            >= policy.max_disclosure
        )

    def can_meet_threshold(entity: Column, term: Column) -> Column:
        # The joint document frequency is at most the smaller of the two document frequencies.
        return meets_threshold(F.least(entity, term), entity, term)

    entity_doc_freq = F.col("entity_documents")
    term_doc_freq = F.col("term_documents")
    # An entity that occurs in every document has zero information content.
    cohorts = checkpoint(
        _build_entity_cohorts(pii_docs).filter(entity_doc_freq < num_docs)
    )
    # A term too frequent to reveal the most frequent entity cannot reveal any other.
    max_entity_doc_freq = cohorts.agg(F.max(entity_doc_freq)).first()[0] or 1
    term = F.explode(_extract_terms(F.col("text"))).alias("term")
    doc_freqs = (
        corpus.select(term).groupBy("term").agg(F.count("*").alias("group_size"))
    )
    rare_terms = doc_freqs.filter(
        can_meet_threshold(F.lit(max_entity_doc_freq), F.col("group_size"))
    )
    doc_terms = join_skewed_groups(
        pii_docs.select("doc_id", term), rare_terms, ["term"], spread_by="doc_id"
    )
    cooccurrences = checkpoint(
        doc_terms.withColumnRenamed("group_size", "term_documents")
        .join(cohorts, "doc_id")
        .filter(can_meet_threshold(entity_doc_freq, term_doc_freq))
    )
    pair_counts = cooccurrences.groupBy(
        "cohort", "term", entity_doc_freq, term_doc_freq
    ).agg(F.count("*").alias("group_size"))
    revealing_pairs = pair_counts.filter(
        meets_threshold(F.col("group_size"), entity_doc_freq, term_doc_freq)
    )
    return join_skewed_groups(
        cooccurrences,
        revealing_pairs.select("cohort", "term", "group_size"),
        ["cohort", "term"],
        spread_by="doc_id",
    ).select("doc_id", "term")


def _build_span(kind: Column, match: Column, replacement: Column) -> Column:
    return F.struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def _build_entity_spans() -> Column:
    return F.transform(
        "mentions",
        lambda mention: _build_span(
            mention["kind"],
            mention,
            F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]")),
        ),
    )


def _build_term_spans() -> Column:
    def is_revealing(term: Column) -> Column:
        return sorted_contains(F.col("revealing"), term)

    def to_span(word: Column) -> Column:
        generalised = _generalise_term(F.lower(word["value"]))
        return _build_span(
            F.lit(TERM_KIND),
            word,
            F.when(is_revealing(generalised), "").otherwise(generalised),
        )

    words = F.when(
        F.col("revealing").isNotNull(), find_regex_matches(F.col("text"), _TERM_PATTERN)
    )
    revealing_words = F.filter(
        F.coalesce(words, F.array()), lambda word: is_revealing(F.lower(word["value"]))
    )
    return F.transform(revealing_words, to_span)


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, preserving the order of ties."""
    keyed_spans = F.transform(
        spans,
        lambda span, index: F.struct(
            span["start"].alias("start"), index.alias("place"), span.alias("span")
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each sorted span, followed by the overall maximum."""
    return F.array_prepend(
        prefix_scan(spans["end"], lambda max_end, end: F.greatest(max_end, end)), 0
    )


def _drop_nested_terms(spans: Column) -> Column:
    """Drop term spans nested inside a PII mention. `spans` must be sorted."""
    return F.array_compact(
        F.zip_with(
            spans,
            _running_max_end(spans),
            lambda span, covered_end: F.when(
                (span["kind"] != TERM_KIND) | (span["end"] > covered_end), span
            ),
        )
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted `spans` in `text`, skipping any that earlier spans fully cover."""

    def build_masked_text(code_points: Column) -> Column:
        def build_segment(span: Column, covered_end: Column) -> Column:
            return F.when(
                span.isNull(),
                slice_code_points(code_points, covered_end, F.length(text)),
            ).when(
                span["end"] > covered_end,
                F.concat(
                    slice_code_points(code_points, covered_end, span["start"]),
                    span["replacement"],
                ),
            )

        return F.concat_ws(
            "", F.zip_with(spans, _running_max_end(spans), build_segment)
        )

    return bind(to_code_points(text), build_masked_text)
