"""Queries that train models on telemetry and return their predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.assistant.context import get_valid_questions
from telemark.functions.periods import date_before, midnight
from telemark.learning import latency, suspicion, topics
from telemark.plans.stacking import union_with_label
from telemark.queries import AS_OF
from telemark.sources.telemetry import read_source, read_sources

HOLDOUT_MODULUS = 5


def suspicious_event_classifier(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict suspicion scores for the latest week's audit events, training on earlier labels."""
    audit_df = read_source(spark, "audit_events", location)
    return suspicion.compute_suspicion_scores(
        audit_df, since=midnight(date_before(as_of, 6))
    )


def expected_latency_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict latency for every successful request, holding out 20% for evaluation."""
    is_holdout = F.col("request_id") % HOLDOUT_MODULUS == 0
    return latency.predict_latency(read_source(spark, "requests", location), is_holdout)


def question_topic_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Predict the topic of each chat question and each example question in the holdout set."""
    qa_pairs_df, messages_df = read_sources(
        spark, location, "qa_pairs", "chat_messages"
    )
    is_holdout = F.col("pair_id") % HOLDOUT_MODULUS == 0
    columns = ("question_id", "question")
    questions_df = union_with_label(
        "source",
        {
            "held_out": qa_pairs_df.filter(is_holdout)
            .select("pair_id", "question")
            .toDF(*columns),
            "chat": get_valid_questions(messages_df)
            .select("message_id", "message")
            .toDF(*columns),
        },
    )
    return topics.classify_topics(qa_pairs_df.filter(~is_holdout), questions_df).drop(
        "question"
    )
