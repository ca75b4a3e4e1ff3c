"""Parse chat questions into a topic, subject, metric and intent."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.grades import lookup
from telemark.operators.findings import subject
from telemark.plans.salting import salted_left_join

GENERAL_TOPIC = "general"
# Sentinel `agent_name` for platform-wide cost findings.
WHOLE_PLATFORM = "ALL"

# Word stems used to route a question to a monitor.
TOPIC_STEMS = {
    "cost": (
        "cost",
        "spen[dt]",
        "bill",
        "budget",
        "charge",
        "price",
        "invoice",
        "saving",
    ),
    "performance": (
        "latenc",
        "throughput",
        "uptime",
        "timeout",
        "error",
        r"sla\b",
        "response time",
        "perform",
        "p95",
    ),
    "quality": (
        "quality",
        "relevan",
        "faithful",
        "coheren",
        "safety",
        "drift",
        "judge",
        "retrain",
    ),
    "queries": (
        "quer",
        "statement",
        "sql",
        "cache",
        "join",
        "spill",
        "bytes read",
        "optimi[sz]",
    ),
    "security": (
        "secur",
        "login",
        "sign-in",
        "lockout",
        "grant",
        "permission",
        "secret",
        "address",
        "access token",
        "risk",
    ),
    "anomalies": (
        "anomal",
        "spike",
        "outlier",
        "deviation",
        r"dips?\b",
        "incident",
        "surprise",
    ),
}
# Fallback stems, used only if nothing in TOPIC_STEMS matches.
TOPIC_HINTS = {
    "cost": ("expensive", "cheap", "dearest"),
    "performance": ("slow", "fast", "quick", "(?:un)?health", "failing"),
    "quality": ("score",),
    "security": ("alert", r"users?\b"),
}
INTENT_STEMS = {
    "count": ("how many", "number of", r"count\b"),
    "highest": (
        "highest",
        r"most\b(?! recent)",
        "slowest",
        "largest",
        "biggest",
        "longest",
        "dearest",
        r"top\b",
    ),
    "lowest": (
        "lowest",
        r"(?<!at )least\b",
        "fastest",
        "quickest",
        "smallest",
        "cheapest",
        "fewest",
    ),
    "worst": ("worst",),
    "best": (r"best\b",),
}
# Stems for the list intent, used only if nothing in INTENT_STEMS matches.
LIST_STEMS = (
    r"list\b",
    r"which\b",
    r"all\b(?! *$)",
    r"every\b",
    "are there",
    "go through",
    "violat",
    "breach",
)


class Metric(NamedTuple):
    """A numeric field in a monitor's findings, with its keyword stems and display label."""

    monitor: str
    stems: tuple[str, ...]
    label: str
    more_is_better: bool = False


# Keyed by column name. The first metric listed for each monitor is its default.
METRICS = {
    "total_cost": Metric("cost", ("cost",), "cost"),
    "avg_latency_ms": Metric(
        "performance", ("latenc", "response time"), "mean latency"
    ),
    "p95_latency_ms": Metric(
        "performance", ("p95", "tail latenc"), "95th percentile latency"
    ),
    "error_rate": Metric("performance", ("error", "fail", "timeout"), "error share"),
    "overall_score": Metric(
        "quality", ("score",), "quality score", more_is_better=True
    ),
    "duration_ms": Metric("queries", ("slow", "long"), "duration"),
    "estimated_cost": Metric(
        "queries", ("cost", "expensive", "cheap"), "estimated cost"
    ),
    "risk_points": Metric("security", ("risk",), "severity"),
    "deviation_pct": Metric("anomalies", ("deviation",), "deviation"),
}

_NAME_DELIMITER_PATTERN = r"[^\p{L}\p{N}_@.-]+|[.-]+(?=\s|$)"


def parse_questions(questions: DataFrame, findings: DataFrame) -> DataFrame:
    """Extract the `topic`, `subject`, `metric` and `intent` from each question.

    The subject is the first token that matches a subject in `findings`. The other fields are parsed
    from the remaining tokens using the earliest match, so "the highest, not the lowest" resolves to
    `highest`. The intent is `highest`, `lowest`, `count`, `list` or `status` (the default).
    """
    topic = F.coalesce(
        *map(_match_first_stem, (TOPIC_STEMS, TOPIC_HINTS)), F.lit(GENERAL_TOPIC)
    )
    raw_intent = F.coalesce(
        _match_first_stem(INTENT_STEMS),
        _match_first_stem({"list": LIST_STEMS}),
        F.lit("status"),
    )

    def resolve_metric(monitor: str) -> Column:
        metric_stems = {
            name: metric.stems
            for name, metric in METRICS.items()
            if metric.monitor == monitor
        }
        return F.coalesce(
            _match_first_stem(metric_stems), F.lit(next(iter(metric_stems)))
        )

    higher_is_better_metrics = [
        name for name, metric in METRICS.items() if metric.more_is_better
    ]
    is_highest = (F.col("intent") == "best") == F.col("metric").isin(
        higher_is_better_metrics
    )
    ranking_intent = F.when(is_highest, "highest").otherwise("lowest")
    intent = (
        F.when(F.isnull("metric") & ~F.col("intent").isin("count", "list"), "status")
        .when(F.col("intent").isin("best", "worst"), ranking_intent)
        .otherwise(F.col("intent"))
    )
    return (
        _with_subject(questions, findings)
        .withColumns({"topic": topic, "intent": raw_intent})
        .withColumn(
            "metric",
            lookup("topic", {name: resolve_metric(name) for name in TOPIC_STEMS}),
        )
        .select(
            "message_id",
            "asked_at",
            "topic",
            "subject",
            "metric",
            intent.alias("intent"),
        )
    )


def _with_subject(questions: DataFrame, findings: DataFrame) -> DataFrame:
    """Add the matched `subject` and a `rest` column containing the remaining tokens."""
    subject_findings = findings.filter(~F.col("agent_name").eqNullSafe(WHOLE_PLATFORM))
    subject_names = subject_findings.select(F.lower(subject()).alias("word")).distinct()
    tokenized_questions = questions.withColumn(
        "words", F.split(F.lower("message"), _NAME_DELIMITER_PATTERN)
    )
    tokens = tokenized_questions.select(
        "message_id", F.posexplode("words").alias("place", "word")
    )
    matched_subjects = (
        salted_left_join(
            tokens,
            subject_names.withColumn("is_name", F.col("word") != ""),
            "word",
            "message_id",
        )
        .filter("is_name")
        .groupBy("message_id")
        .agg(F.min_by("word", "place").alias("subject"))
    )
    remaining_text = F.array_join(
        F.array_remove("words", F.coalesce("subject", F.lit(""))), " "
    )
    return tokenized_questions.join(matched_subjects, "message_id", "left").withColumn(
        "rest", remaining_text
    )


def _match_first_stem(choices: Mapping[str, Sequence[str]]) -> Column:
    """Return the key in `choices` whose stem occurs earliest in `rest`, or null if none match."""
    patterns = {name: "|".join(stems) for name, stems in choices.items()}
    text_from_match = F.regexp_extract(
        "rest", rf"\b(?:{'|'.join(patterns.values())}).*", 0
    )
    return F.coalesce(
        *(
            F.when(text_from_match.rlike(f"^(?:{pattern})"), name)
            for name, pattern in patterns.items()
        )
    )
