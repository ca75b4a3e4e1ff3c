"""Queries for the assistant's prompts, replies, chat and training data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.assistant import answers, context, replies
from telemark.jobs import chat, publishing, tuning
from telemark.queries import AS_OF
from telemark.sources.store import Store
from telemark.sources.telemetry import read_source, read_sources


def parse_model_replies(spark: SparkSession, location: str) -> DataFrame:
    """Return the JSON payload and parse status of each archived reply."""
    columns = ("run_id", "monitor", "fence", "payload", "parse_ok", "summary")
    return replies.parse_replies(
        read_source(spark, "model_replies", location), *columns
    )


def cost_evidence_prompts(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Write a cost prompt per workspace and return its five sections."""
    billing_df = read_source(spark, "billing", location)
    return publishing.publish_cost_prompts(
        billing_df, store or Store.scratch(spark), as_of
    )


def chat_question_context(spark: SparkSession, location: str) -> DataFrame:
    """Return the findings that were current when each chat question was asked."""
    return context.add_question_context(
        *_load_questions_and_findings(spark, location, "asked_at")
    ).select(
        "message_id",
        "cost_summary",
        "performance_run",
        "performance_rows",
        "unhealthy_rows",
        F.col("security_alerts.finding_id").alias("security_ids"),
        F.col("anomalies.finding_id").alias("anomaly_ids"),
    )


def chat_serving_context(spark: SparkSession, location: str) -> DataFrame:
    """Return endpoint SLA status and latency for each serving run used as question context."""
    return context.get_serving_context(
        *_load_questions_and_findings(spark, location, "asked_at")
    )


def open_question_answers(spark: SparkSession, location: str) -> DataFrame:
    """Answer each unanswered question, such as those about latency or alerts."""
    questions_df, findings_df = read_sources(
        spark, location, "chat_questions", "past_findings"
    )
    return answers.build_chat_answers(
        context.get_valid_questions(questions_df), findings_df
    )


def chat_answers(spark: SparkSession, location: str) -> DataFrame:
    """Answer each chat question using the findings that were current when it was asked."""
    return answers.build_chat_answers(
        *_load_questions_and_findings(spark, location, "asked_at", "message")
    )


def chat_history_append(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Append valid chat exchanges without duplicates and return the history."""
    messages_df = read_source(spark, "chat_messages", location)
    return chat.append_chat_history(messages_df, store or Store.scratch(spark))


def training_data_snapshot(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Publish the question and answer pairs as the assistant's training data."""
    qa_pairs_df = read_source(spark, "qa_pairs", location)
    return tuning.publish_training_data(qa_pairs_df, store or Store.scratch(spark))


def _load_questions_and_findings(
    spark: SparkSession, location: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    messages_df, findings_df = read_sources(
        spark, location, "chat_messages", "past_findings"
    )
    return (
        context.get_valid_questions(messages_df).select("message_id", *columns),
        findings_df,
    )
