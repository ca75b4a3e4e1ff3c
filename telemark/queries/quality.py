"""Queries for response quality, based on request metrics and evaluation scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from telemark.operators import evaluations, quality
from telemark.queries import AS_OF
from telemark.sources.telemetry import read_source


def quality_signals(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return weekly error rate, latency consistency and token efficiency per endpoint and model."""
    return quality.quality_signals(read_source(spark, "requests", location), as_of)


def quality_baseline(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each endpoint's errors, latency and output length for the week before the latest."""
    return quality.quality_baseline(read_source(spark, "requests", location), as_of)


def daily_quality(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return two weeks of daily error rate and latency per endpoint."""
    return quality.daily_quality(read_source(spark, "requests", location), as_of)


def error_quality_score(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the weekly quality score per endpoint and model, based only on errors."""
    return quality.compute_error_quality_score(
        read_source(spark, "requests", location), as_of
    )


def live_quality_score(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the weekly request success rate per endpoint and workspace."""
    return quality.compute_live_quality_score(
        read_source(spark, "requests", location), as_of
    )


def daily_quality_score(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return 30 days of daily request success rates per endpoint and workspace."""
    requests_df = read_source(spark, "requests", location)
    return quality.compute_daily_quality_score(requests_df, as_of).orderBy(
        "day", "endpoint_name"
    )


def composite_quality_score(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the weekly score per endpoint and model, based on errors and latency consistency."""
    return quality.with_composite_quality_score(quality_signals(spark, location, as_of))


def quality_drift(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return error rates and latencies that rose by more than 50% week over week."""
    requests_df = read_source(spark, "requests", location)
    signals_df = quality.quality_signals(requests_df, as_of)
    return quality.detect_quality_drift(
        signals_df, quality.quality_baseline(requests_df, as_of)
    )


def eval_score_drift(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare evaluation scores week over week and flag endpoints that need retraining."""
    return evaluations.compute_eval_score_drift(
        read_source(spark, "quality_scores", location), as_of
    )


def eval_score_trend(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each endpoint's evaluation scores over the last four weeks."""
    return evaluations.eval_score_trend(
        read_source(spark, "quality_scores", location), as_of
    )


def eval_scorecard(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return weekly evaluation scores per endpoint, with pass rate, grade and safety check."""
    return evaluations.build_eval_scorecard(
        read_source(spark, "quality_scores", location), as_of
    )
