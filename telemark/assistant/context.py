"""Build point-in-time monitoring context for chat questions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.grades import first_match
from telemark.functions.measures import null_to_zero
from telemark.functions.periods import HOUR, shift_time, time_bucket_index
from telemark.operators.findings import (
    filter_by_monitor,
    subject,
    get_weekly_cost_summaries,
)
from telemark.plans.ordering import top_n_with_row_number
from telemark.plans.salting import salted_left_join
from telemark.plans.stacking import union_by_name
from telemark.plans.timelines import as_of_join
from telemark.session import materialize

MAX_LISTED_FINDINGS = 5

# Findings are listed newest first within a category; security categories appear in this order.
_SECURITY_CATEGORIES = ("critical_alerts", "high_alerts", "other_alerts")
_ANOMALY_CATEGORY = "new_anomalies"
_ENDPOINT_STATUS_COLUMNS = ("endpoint_name", "sla_status", "avg_latency_ms")


def get_valid_questions(chat_messages: DataFrame) -> DataFrame:
    """Drop null or empty messages and deduplicate by `message_id`."""
    return chat_messages.filter(F.col("message") != "").dropDuplicates(["message_id"])


def add_question_context(questions: DataFrame, findings: DataFrame) -> DataFrame:
    """Add the latest cost summary and serving run, and the last hour's alerts and anomalies.

    The context only changes when a monitor runs, so it is built once per run and attached with an
    as-of join. This avoids joining questions to individual findings.
    """
    cost_summaries = (
        get_weekly_cost_summaries(findings)
        .groupBy("run_timestamp")
        .agg(F.min(F.struct("finding_id", "summary")).alias("cost"))
    )
    serving_stats = F.struct(
        F.col("run_timestamp").alias("run"),
        F.count("*").alias("rows"),
        F.count_if(F.col("sla_status") != "HEALTHY").alias("unhealthy"),
    )
    serving_by_run = filter_by_monitor(findings, "performance").groupBy("run_timestamp")
    snapshots = union_by_name(
        [
            cost_summaries,
            serving_by_run.agg(serving_stats.alias("serving")),
            _collect_latest_findings(findings),
        ]
    )
    questions_with_context = as_of_join(
        questions, snapshots, [], "asked_at", "run_timestamp", "message_id"
    )
    return questions_with_context.select(
        *questions.columns,
        F.col("cost.summary").alias("cost_summary"),
        F.col("serving.run").alias("performance_run"),
        null_to_zero("serving.rows").alias("performance_rows"),
        null_to_zero("serving.unhealthy").alias("unhealthy_rows"),
        _filter_recent_findings(*_SECURITY_CATEGORIES).alias("security_alerts"),
        _filter_recent_findings(_ANOMALY_CATEGORY).alias("anomalies"),
    )


def get_serving_context(questions: DataFrame, findings: DataFrame) -> DataFrame:
    """Return findings from the latest serving run as of each question, with question counts."""
    serving_findings = _get_serving_findings(findings)
    runs = serving_findings.selectExpr(
        "performance_run", "performance_run AS run_timestamp"
    ).distinct()
    questions_with_run = as_of_join(
        questions, runs, [], "asked_at", "run_timestamp", "message_id"
    )
    question_counts = questions_with_run.groupBy("performance_run").agg(
        F.count("*").alias("question_count")
    )
    return serving_findings.join(
        materialize(question_counts), "performance_run"
    ).select(
        "finding_id", "performance_run", *_ENDPOINT_STATUS_COLUMNS, "question_count"
    )


def with_system_text(questions: DataFrame, findings: DataFrame) -> DataFrame:
    """Add a `system_text` prompt with each question's context and the status of every endpoint."""
    questions_with_context = add_question_context(questions, findings)
    serving_findings = _get_serving_findings(findings)
    # Collect the endpoint list once per run. It is no larger than the prompts that include it.
    referenced_findings = serving_findings.join(
        questions_with_context.select("performance_run").distinct(), "performance_run"
    )
    endpoints_by_run = referenced_findings.groupBy("performance_run").agg(
        F.sort_array(F.collect_list(F.struct(*_ENDPOINT_STATUS_COLUMNS))).alias(
            "endpoints"
        )
    )
    questions_with_endpoints = salted_left_join(
        questions_with_context, endpoints_by_run, "performance_run", "message_id"
    )
    return questions_with_endpoints.select(
        *questions.columns, _format_context().alias("system_text")
    )


def _get_serving_findings(findings: DataFrame) -> DataFrame:
    return filter_by_monitor(findings, "performance").withColumnRenamed(
        "run_timestamp", "performance_run"
    )


def _format_context() -> Column:
    context = F.struct(
        "cost_summary",
        "performance_run",
        "endpoints",
        F.col("security_alerts.note").alias("security_alerts"),
        F.col("anomalies.note").alias("anomalies"),
    )
    instructions = (
        "You answer questions about a platform's cost, serving, quality, security and anomalies. "
        "Use only the findings below, quote their numbers, and say what to do next.\n"
    )
    return F.concat(F.lit(instructions), F.to_json(context, {"timeZone": "UTC"}))


def _collect_latest_findings(findings: DataFrame) -> DataFrame:
    """Collect the latest findings per category as of each run, looking back at least one hour."""
    severity = F.col("severity")
    critical, high, other = _SECURITY_CATEGORIES
    category = first_match(
        {
            _ANOMALY_CATEGORY: F.col("monitor") == "anomalies",
            critical: severity == "CRITICAL",
            high: severity == "HIGH",
        },
        otherwise=other,
    )
    note = F.concat_ws(
        " | ", severity, "alert_type", "anomaly_type", subject(), "description"
    )
    entries = findings.filter(F.col("monitor").isin("security", "anomalies")).select(
        category.alias("lane"), "run_timestamp", "finding_id", note.alias("note")
    )
    entries = top_n_with_row_number(
        entries, MAX_LISTED_FINDINGS, ["finding_id"], ["lane", "run_timestamp"]
    )

    # Partition by hour, replicating each row into the next hour's partition to cover the lookback.
    hour_bucket = time_bucket_index("run_timestamp", HOUR)
    hourly_window = Window.partitionBy("lane", "hour").orderBy(
        "run_timestamp", F.desc("finding_id")
    )
    entry = F.struct("run_timestamp", "finding_id", "note")
    latest_entries = F.reverse(
        F.collect_list(entry).over(
            hourly_window.rowsBetween(1 - MAX_LISTED_FINDINGS, 0)
        )
    )
    latest_by_run = (
        entries.withColumn("hour", F.explode(F.array(hour_bucket, hour_bucket + 1)))
        .withColumn("newest", latest_entries)
        .filter((F.col("hour") == hour_bucket) & (F.col("position") == 1))
    )
    return latest_by_run.select(
        "run_timestamp",
        *(
            F.when(F.col("lane") == name, F.col("newest")).alias(name)
            for name in (*_SECURITY_CATEGORIES, _ANOMALY_CATEGORY)
        ),
    )


def _filter_recent_findings(*categories: str) -> Column:
    entries = F.flatten(F.array_compact(F.array(*categories)))
    recent_entries = F.filter(
        entries, lambda entry: entry["run_timestamp"] >= shift_time("asked_at", -HOUR)
    )
    return F.slice(recent_entries, 1, MAX_LISTED_FINDINGS)
