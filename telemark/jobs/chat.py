"""Answer chat questions in batch and persist the chat history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.assistant.answers import build_chat_answers
from telemark.assistant.context import get_valid_questions, with_system_text
from telemark.assistant.inference import (
    CHAT_TEMPERATURE,
    REPLY_COLUMNS,
    Model,
    infer_with_cache,
)
from telemark.jobs.results import CHAT_HISTORY
from telemark.session import materialize
from telemark.sources.store import Store, Table

MAX_STORED_REPLY_LENGTH = 2000
UNAVAILABLE_MESSAGE = "The assistant is unavailable."
DEFAULT_SYSTEM_TEXT = (
    "You answer questions about a platform's cost, serving, quality and security."
)

CHAT_REPLIES = Table(
    "chat_replies", {"message_id": "bigint"} | REPLY_COLUMNS, key=("message_id",)
)


def infer_chat_replies(
    questions: DataFrame, models: Sequence[Model], store: Store
) -> DataFrame:
    """Run cached inference for each question, using the `system_text` column if present."""
    has_system_text = "system_text" in questions.columns
    prompts = questions.select(
        "message_id",
        (
            F.col("system_text")
            if has_system_text
            else F.lit(DEFAULT_SYSTEM_TEXT).alias("system_text")
        ),
        F.col("message").alias("user_text"),
    )
    return infer_with_cache(
        prompts, models, store, CHAT_REPLIES, temperature=CHAT_TEMPERATURE
    )


def append_chat_history(exchanges: DataFrame, store: Store) -> DataFrame:
    """Append each new, valid question with its `reply`, and return the full chat history."""
    history_rows = get_valid_questions(exchanges).withColumns(
        {
            "timestamp": F.col("asked_at"),
            "session_id": F.coalesce("session_id", _derive_session_id()),
            "user_message": F.col("message"),
            "assistant_response": _default_if_empty(
                F.substring("reply", 1, MAX_STORED_REPLY_LENGTH), UNAVAILABLE_MESSAGE
            ),
            "model_used": _default_if_empty(F.col("model_name"), "none"),
        }
    )
    store.append_new(CHAT_HISTORY, history_rows)
    store.create(CHAT_HISTORY)
    return store.read(CHAT_HISTORY)


def answer_and_log(
    chat_messages: DataFrame,
    findings: DataFrame,
    store: Store,
    models: Sequence[Model] = (),
) -> DataFrame:
    """Answer and log questions not yet in the chat history, and return the full history.

    Each answer is built from the findings as of the time of the question. If models are given,
    they receive that answer as a draft along with the wider context, and their reply is logged
    instead.
    """
    valid_questions = get_valid_questions(
        chat_messages.select("message_id", "asked_at", "session_id", "message")
    )
    new_questions = store.unstored(
        CHAT_HISTORY, valid_questions.withColumn("timestamp", F.col("asked_at"))
    )
    questions = materialize(new_questions)
    drafts = build_chat_answers(questions, findings).select("message_id", "answer")
    questions_with_drafts = materialize(questions.join(drafts, "message_id"))
    if models:
        system_text = F.concat_ws("\n", "system_text", "answer")
        prompts = with_system_text(questions_with_drafts, findings).withColumn(
            "system_text", system_text
        )
        exchanges = questions_with_drafts.join(
            infer_chat_replies(prompts, models, store), "message_id"
        ).withColumns(
            {"reply": F.col("raw_response"), "model_name": F.col("model_used")}
        )
    else:
        exchanges = questions_with_drafts.withColumns(
            {"reply": F.col("answer"), "model_name": F.lit("rules")}
        )
    return append_chat_history(exchanges, store)


def _default_if_empty(text: Column, default: str) -> Column:
    return F.when(text != "", text).otherwise(default)


def _derive_session_id() -> Column:
    """Derive a deterministic session ID from the request, so recomputed tasks return the same ID."""
    return F.md5(
        F.concat_ws("/", F.lit("session"), "message_id", F.unix_micros("asked_at"))
    )
