"""Answer chat questions from the stored findings, without a language model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.assistant.questions import (
    GENERAL_TOPIC,
    METRICS,
    TOPIC_STEMS,
    WHOLE_PLATFORM,
    parse_questions,
)
from telemark.functions.grades import lookup, severity_rank
from telemark.functions.measures import is_true, nan_to_null
from telemark.functions.periods import format_utc
from telemark.operators.findings import RISK_POINTS, alert_severity, subject
from telemark.plans.salting import salted_left_join
from telemark.plans.timelines import as_of_join
from telemark.session import materialize

NO_FINDINGS = "No monitor had reported on this when the question was asked."

# Per-monitor label for the matching findings in list and count answers.
MATCH_DESCRIPTIONS = {
    "cost": "cost finding(s)",
    "performance": "endpoint finding(s) that aren't healthy",
    "quality": "endpoint finding(s) with drift",
    "queries": "statement(s) to improve",
    "security": "alert(s)",
    "anomalies": "anomaly finding(s)",
}

_RUN_KEYS = ["monitor", "about", "run_timestamp"]
_QUESTION_COLUMNS = ("message_id", "asked_at", "topic", "subject", "intent", "metric")


def build_chat_answers(questions: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each parsed question with its `answer` and supporting `finding_ids`.

    Answers use the latest run, as of the question time, that reported on the subject, falling back
    to the monitor's latest run. Depending on intent, the answer gives the finding with the highest
    or lowest metric, a list or count of findings that need attention, or the most severe finding.
    Cost figures come from the latest weekly summary. General questions get one line per monitor.
    """
    scoped_findings = _scope_findings(findings)
    question_sources = materialize(
        _attach_source_runs(parse_questions(questions, findings), scoped_findings)
    )
    lines = _build_answer_lines(
        question_sources.filter(F.isnotnull("source")).select("source").distinct(),
        scoped_findings,
    )
    fallback_note = F.when(
        F.isnull("source.about"),
        F.concat(F.lit("(It had none on "), "subject", F.lit(".)")),
    )
    line = F.struct(
        "gravity", "finding_ids", F.concat_ws(" ", "text", fallback_note).alias("text")
    )
    lines_by_question = (
        salted_left_join(question_sources, lines, "source", "message_id")
        .groupBy(*_QUESTION_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.when(F.isnotnull("text"), line))).alias(
                "lines"
            )
        )
    )
    answer = F.when(F.size("lines") > 0, F.array_join("lines.text", "\n")).otherwise(
        NO_FINDINGS
    )
    return lines_by_question.select(
        *_QUESTION_COLUMNS,
        answer.alias("answer"),
        F.flatten("lines.finding_ids").alias("finding_ids"),
    )


def _explode_scopes() -> Column:
    """Explode into a platform-wide scope (null) and, if `subject` is set, a subject scope."""
    return F.explode(F.array_distinct(F.array(F.lit(None), "subject")))


def _scope_findings(findings: DataFrame) -> DataFrame:
    """Return one row per finding and scope (platform or subject), with columns for ranking."""
    is_summary = is_true(F.col("analysis_type") == "weekly_summary")
    is_subject_cost = ~F.col("agent_name").eqNullSafe(WHOLE_PLATFORM)
    needs_attention = lookup(
        "monitor",
        {
            "cost": is_true(F.col("analysis_type") == "agent_finding"),
            "performance": is_true(F.col("sla_status") != "HEALTHY"),
            "quality": is_true(F.col("drift_detected")),
        },
    )
    metric_columns = {name: F.col(name) for name in METRICS} | {
        # Findings without a cost store 0, so treat it as null.
        "total_cost": F.when(is_subject_cost, F.nullif("total_cost", F.lit(0.0))),
        "risk_points": lookup("severity", RISK_POINTS),
    }
    return findings.withColumns(
        {"grade": alert_severity(), "subject": F.lower(subject())}
    ).select(
        "monitor",
        "run_timestamp",
        "finding_id",
        _explode_scopes().alias("about"),
        is_summary.alias("is_summary"),
        F.coalesce(needs_attention, F.lit(True)).alias("is_match"),
        F.when(is_summary, 0).otherwise(severity_rank("grade")).alias("gravity"),
        F.coalesce(subject(), F.lit("unknown")).alias("name"),
        _format_finding().alias("sentence"),
        *(
            nan_to_null(value.cast("double")).alias(name)
            for name, value in metric_columns.items()
        ),
    )


def _attach_source_runs(
    parsed_questions: DataFrame, scoped_findings: DataFrame
) -> DataFrame:
    """Return one row per question and monitor, with a `source` of run keys, intent and metric."""
    runs = (
        scoped_findings.groupBy(*_RUN_KEYS)
        .agg(F.bool_or("is_summary").alias("has_summary"))
        .select(
            *_RUN_KEYS,
            F.col("run_timestamp").alias("last_run"),
            F.when(F.col("has_summary"), F.col("run_timestamp")).alias("last_summary"),
        )
    )
    monitors = F.when(F.col("topic") == GENERAL_TOPIC, F.lit(list(TOPIC_STEMS)))
    monitor_questions = parsed_questions.withColumn(
        "monitor", F.explode(monitors.otherwise(F.array("topic")))
    )
    scoped_questions = monitor_questions.withColumn("about", _explode_scopes())
    candidate_runs = as_of_join(
        scoped_questions, runs, _RUN_KEYS[:2], "asked_at", "run_timestamp", "message_id"
    )
    run_timestamp = F.coalesce("last_summary", "last_run")
    source = F.struct(
        "monitor", "about", run_timestamp.alias("run_timestamp"), "intent", "metric"
    )
    specificity = F.when(run_timestamp.isNotNull(), F.col("about").isNotNull())
    best_source = F.max_by(source, specificity).alias("source")
    return candidate_runs.groupBy(*_QUESTION_COLUMNS, "monitor").agg(best_source)


def _build_answer_lines(sources: DataFrame, scoped_findings: DataFrame) -> DataFrame:
    """Build one answer line per distinct `source`, reused by all questions that share it."""
    requested_runs = sources.select(
        "source", F.struct(*(f"source.{key}" for key in _RUN_KEYS)).alias("run")
    )
    run_findings = scoped_findings.withColumn("run", F.struct(*_RUN_KEYS)).join(
        materialize(requested_runs), "run"
    )
    intent = F.col("source.intent")
    metric_value = lookup("source.metric", {m: F.col(m) for m in METRICS})
    sort_value = lookup(intent, {"highest": -metric_value, "lowest": metric_value})
    is_metric_missing = F.isnull(sort_value).alias("unmeasured")
    ranking_key = F.struct(
        is_metric_missing, sort_value, "gravity", "finding_id", "sentence"
    )
    is_listed = (intent == "list") & F.col("is_match")
    list_entry = F.when(is_listed, F.struct("gravity", "name", "finding_id"))
    source_summaries = run_findings.groupBy("source").agg(
        F.count("*").alias("findings"),
        F.count_if("is_match").alias("matches"),
        F.min(ranking_key).alias("lead"),
        F.sort_array(F.collect_list(list_entry)).alias("listed"),
    )
    finding_ids = F.when(intent == "list", F.col("listed.finding_id")).otherwise(
        F.array("lead.finding_id")
    )
    return source_summaries.select(
        "source",
        "lead.gravity",
        finding_ids.alias("finding_ids"),
        _format_run_summary().alias("text"),
    )


def _format_run_summary() -> Column:
    label = lookup(
        "source.metric", {name: metric.label for name, metric in METRICS.items()}
    )
    ranking_text = F.when(
        F.col("lead.unmeasured"),
        F.format_string("none with a %s of its own, led by", label),
    ).otherwise(
        F.format_string("of which the one with the %s %s is", "source.intent", label)
    )
    count_text = F.format_string(
        "among them %d %s", "matches", lookup("source.monitor", MATCH_DESCRIPTIONS)
    )
    names = F.nullif(F.array_join(F.array_distinct("listed.name"), ", "), F.lit(""))
    intent_text = lookup(
        "source.intent",
        {
            "highest": ranking_text,
            "lowest": ranking_text,
            "count": F.concat(count_text, F.lit(", led by")),
            "list": F.concat(
                F.concat_ws(": ", count_text, names), F.lit(". They are led by")
            ),
            "status": "led by",
        },
    )
    return F.format_string(
        "The %s monitor's run of %s had %d finding(s) on %s, %s: %s",
        "source.monitor",
        format_utc("source.run_timestamp"),
        "findings",
        F.coalesce("source.about", F.lit("the platform")),
        intent_text,
        "lead.sentence",
    )


def _format_finding() -> Column:
    def format_if_not_null(template: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.format_string(template, value))

    parts_by_monitor = {
        "cost": (
            format_if_not_null("$%.2f this week", F.nullif("total_cost", F.lit(0.0))),
            format_if_not_null(
                "%+.1f%% on last week", F.nullif("cost_change_pct", F.lit(0.0))
            ),
            "summary",
        ),
        "performance": (
            "sla_status",
            format_if_not_null("mean latency %.0f ms", F.col("avg_latency_ms")),
            format_if_not_null("%.1f%% errors", F.col("error_rate") * 100),
            "summary",
        ),
        "quality": (
            format_if_not_null("score %.2f", F.col("overall_score")),
            F.when(F.col("drift_detected"), "drifting"),
            "summary",
        ),
        "queries": (
            "priority",
            format_if_not_null("ran %.0f ms", F.col("duration_ms")),
            "optimization_suggestion",
        ),
        "security": ("severity", "alert_type", "description", "action_recommended"),
        "anomalies": (
            "severity",
            "anomaly_type",
            format_if_not_null("%+.0f%% off its baseline", F.col("deviation_pct")),
            "description",
        ),
    }
    return lookup(
        "monitor",
        {
            name: F.concat_ws("; ", subject(), *parts)
            for name, parts in parts_by_monitor.items()
        },
    )
