"""Score audit events by their similarity to events that analysts labelled as suspicious."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.measures import is_error, null_to_zero
from telemark.functions.periods import MINUTE, time_bucket_index, utc
from telemark.operators.facts import build_audit_facts
from telemark.session import materialize_as_table, new_scratch_path

ACTIVITY_BUCKET = 5 * MINUTE
HASHED_FEATURES = 1 << 12

_ACTOR_COLUMNS = ("user_email", "source_ip_address")


def compute_suspicion_scores(
    audit_df: DataFrame, since: datetime, model_path: str | None = None
) -> DataFrame:
    """Return a `score` from 0 to 1 for each event at or after `since`, trained on earlier labels.

    The model is a logistic regression on the action, the source network, and the recent activity
    of the account and IP address. Features never use labels or later events, to avoid leakage.
    The model is saved to `model_path`, which must not exist yet, and reloaded for scoring.
    """
    features = _build_features()
    examples_df = _with_activity_counts(audit_df, since).withColumns(features)
    examples_df = materialize_as_table(
        examples_df.select("event_id", "is_new", "label", *features)
    )
    training_df = examples_df.filter(~F.col("is_new"))
    scoring_df = examples_df.filter("is_new")

    num_labelled, base_rate = training_df.agg(
        F.count("*"), null_to_zero(F.avg("label"))
    ).first()
    if base_rate in (0.0, 1.0):
        return scoring_df.select("event_id", F.lit(base_rate).alias("score"))

    # Collapse identical examples into weighted rows so iteration cost doesn't grow with the log.
    weighted_df = training_df.groupBy("label", *features).agg(
        F.count("*").alias("weight")
    )
    weighted_df = weighted_df.sortWithinPartitions("label", *features)
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=HASHED_FEATURES
    )
    # A standard normal prior on the unscaled coefficients prevents overfitting to rare features.
    estimator = LogisticRegression(
        maxIter=30, regParam=1 / num_labelled, standardization=False, weightCol="weight"
    )
    model_path = model_path or new_scratch_path(audit_df.sparkSession)
    estimator.fit(hasher.transform(weighted_df)).save(model_path)

    predictions_df = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(scoring_df)
    )
    return predictions_df.select(
        "event_id", vector_to_array("probability")[1].alias("score")
    )


def _with_activity_counts(audit_df: DataFrame, since: datetime) -> DataFrame:
    """Return distinct new or labelled events with per-actor counts for the previous time bucket."""
    is_new = F.col("event_time") >= F.lit(utc(since))
    events_df = (
        build_audit_facts(audit_df)
        .filter(F.col("event_time").isNotNull())
        .select(
            "event_id",
            is_new.alias("is_new"),
            F.when(~is_new, F.col("is_suspicious").cast("double")).alias("label"),
            time_bucket_index("event_time", ACTIVITY_BUCKET).alias("bucket"),
            *_ACTOR_COLUMNS,
            "action_name",
            is_error("status_code").alias("failed"),
        )
    )
    events_df = materialize_as_table(events_df.distinct())
    examples_df = events_df.filter(F.col("is_new") | F.col("label").isNotNull())
    for actor_col in _ACTOR_COLUMNS:
        counts_df = events_df.groupBy(actor_col, "bucket").agg(
            F.count("*").alias(f"{actor_col}_events"),
            F.count_if("failed").alias(f"{actor_col}_failures"),
        )
        # Shifting the join key after aggregating lets Spark split skewed partitions in this join.
        lagged_counts_df = counts_df.withColumn("bucket", F.col("bucket") + 1)
        examples_df = examples_df.join(lagged_counts_df, [actor_col, "bucket"], "left")
    return examples_df


def _build_features() -> dict[str, Column]:
    network = F.coalesce(
        F.regexp_extract("source_ip_address", "^[^.:]*", 0), F.lit("unknown")
    )
    count_cols = (
        f"{actor_col}_{metric}"
        for actor_col in _ACTOR_COLUMNS
        for metric in ("events", "failures")
    )
    return {
        "failed": F.col("failed"),
        "network": network,
        "outcome": F.concat_ws("/", "action_name", "failed"),
        "outcome_from": F.concat_ws("/", "action_name", "failed", network),
        **{name: F.round(F.log2(null_to_zero(name) + 1)) for name in count_cols},
    }
