"""Publish the assistant's training data and tune a model once per dataset version."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from logging import getLogger

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.functions.periods import DAY, from_micros
from telemark.sources.store import Store, Table

log = getLogger(__name__)

# Tunes a model on the training data, saves it to the given store, and returns a tuning report.
Tuner = Callable[[DataFrame, Store], DataFrame]

TRAINING_DATA = Table(
    "training_data", {"request": "string", "response": "string", "category": "string"}
)
TUNING_STATES = Table(
    "tuning_states", {"dataset": "string", "state": "string", "entered_at": "timestamp"}
)
_REPORT_NAME = "report"


def build_training_pairs(qa_pairs: DataFrame) -> DataFrame:
    """Question and answer pairs in the shape that tuning takes."""
    return qa_pairs.select(
        F.col("question").alias("request"),
        F.col("answer").alias("response"),
        F.coalesce("category", F.lit("general")).alias("category"),
    )


def publish_training_data(qa_pairs: DataFrame, store: Store) -> DataFrame:
    """Overwrite and return the training data. Empty input raises, preserving the previous snapshot."""
    if qa_pairs.isEmpty():
        raise ValueError("There are no question and answer pairs to publish")
    store.replace(TRAINING_DATA, build_training_pairs(qa_pairs))
    published = store.read(TRAINING_DATA)
    if published.isEmpty():
        raise RuntimeError(f"{store.path(TRAINING_DATA)} is empty after it was written")
    return published


def tune_assistant(
    training_data: DataFrame,
    store: Store,
    tuner: Tuner,
    *,
    abandoned_after: timedelta = DAY,
) -> DataFrame:
    """Run `tuner` unless a job for this dataset version is already running or completed.

    Failed jobs and jobs running longer than `abandoned_after` are restarted. Returns the job
    state and the tuning report, if available.
    """
    dataset_version = compute_dataset_version(training_data)
    model_store = Store(store.spark, f"{store.root}/assistant_models/{dataset_version}")
    state = _get_tuning_state(store, dataset_version, abandoned_after)
    if state in ("RUNNING", "COMPLETED"):
        log.info("Tuning on dataset %s is %s: skipped", dataset_version, state)
    else:
        record_tuning_state(store, dataset_version, "RUNNING")
        state = "FAILED"
        try:
            report = tuner(training_data, model_store)
            model_store.replace(Table.like(_REPORT_NAME, report), report)
            state = "COMPLETED"
        finally:
            record_tuning_state(store, dataset_version, state)

    status_columns = F.lit(dataset_version).alias("dataset"), F.lit(state).alias(
        "state"
    )
    if state == "RUNNING":
        return store.spark.range(1).select(*status_columns)
    return store.spark.read.parquet(f"{model_store.root}/{_REPORT_NAME}").select(
        *status_columns, "*"
    )


def compute_dataset_version(training_data: DataFrame) -> str:
    """Compute a version ID from the row count and an order-independent checksum of the data."""
    checksum_expr = F.sum(F.xxhash64(*TRAINING_DATA.columns).cast("decimal(28,0)"))
    row_count, checksum = training_data.agg(F.count("*"), checksum_expr).first()
    return f"{row_count}-{int(checksum or 0) % 2**64:016x}"


def record_tuning_state(store: Store, dataset_version: str, state: str) -> None:
    """Record a state transition of the tuning job for `dataset_version`."""
    store.append_row(
        TUNING_STATES,
        dataset=dataset_version,
        state=state,
        entered_at=datetime.now(UTC),
    )


def _get_tuning_state(
    store: Store, dataset_version: str, abandoned_after: timedelta
) -> str | None:
    states = store.read(TUNING_STATES).filter(F.col("dataset") == dataset_version)
    state, entered_at_micros = states.agg(
        F.max_by("state", "entered_at"), F.unix_micros(F.max("entered_at"))
    ).first()
    if (
        state == "RUNNING"
        and datetime.now(UTC) - from_micros(entered_at_micros) > abandoned_after
    ):
        return "FAILED"
    return state
