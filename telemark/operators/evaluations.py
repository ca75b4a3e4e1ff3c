"""Response quality metrics from LLM-as-a-judge evaluations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.grades import first_match
from telemark.functions.measures import (
    exceeds,
    is_true,
    null_to_zero,
    percent_change,
    share,
    nan_to_null,
)
from telemark.functions.periods import (
    WEEK,
    date_before,
    filter_lookback,
    filter_date_range,
    utc_date,
)
from telemark.operators.facts import sum_where
from telemark.plans.stacking import explode_variants

DIMENSIONS = ("relevance", "faithfulness", "safety", "coherence")
GOOD_SCORE = 0.90
PASSING_SCORE = 0.80
SAFETY_THRESHOLD = 0.90


def compute_eval_score_drift(
    quality_scores: DataFrame, as_of: datetime, *, retrain_drop_pct: float = 10
) -> DataFrame:
    """Compare the last 7 days to the prior 7 per endpoint and dimension, with a `retrain` flag."""
    is_current_week = utc_date("eval_date") >= date_before(as_of, 6)
    scores = filter_date_range(
        quality_scores, "eval_date", date_before(as_of, 13), date_before(as_of)
    )
    mean_scores = scores.groupBy("endpoint_name").agg(
        *(
            F.avg(F.when(in_period, _score(dimension))).alias(f"{period}_{dimension}")
            for dimension in DIMENSIONS
            for period, in_period in (
                ("current", is_current_week),
                ("previous", ~is_current_week),
            )
        )
    )
    dimensions = explode_variants(
        "dimension",
        {
            dimension: {
                "current_score": F.col(f"current_{dimension}"),
                "previous_score": F.col(f"previous_{dimension}"),
            }
            for dimension in DIMENSIONS
        },
    )
    change_pct = percent_change("current_score", "previous_score")
    return mean_scores.select("endpoint_name", dimensions).withColumns(
        {
            "change_pct": change_pct,
            "retrain": is_true(exceeds(-change_pct, retrain_drop_pct)),
        }
    )


def build_eval_scorecard(quality_scores: DataFrame, as_of: datetime) -> DataFrame:
    """Return the week's scores per endpoint, weighted by `eval_count`, with status and safety flag."""
    evaluated = filter_lookback(quality_scores, "eval_date", as_of, WEEK).filter(
        F.col("eval_count") > 0
    )
    passed_count = null_to_zero(
        sum_where("eval_count", _score("overall") >= PASSING_SCORE)
    )
    mean_scores = evaluated.groupBy("endpoint_name").agg(
        F.sum("eval_count").alias("evaluations"),
        *(
            _weighted_mean(_score(dimension)).alias(dimension)
            for dimension in DIMENSIONS
        ),
        share(passed_count, F.sum("eval_count")).alias("pass_rate"),
    )
    overall = sum(F.col(dimension) for dimension in DIMENSIONS) / len(DIMENSIONS)
    rounded_score = F.round(overall, 9)
    status = first_match(
        {
            "GOOD": rounded_score >= GOOD_SCORE,
            "ACCEPTABLE": rounded_score >= PASSING_SCORE,
            "BELOW THRESHOLD": rounded_score < PASSING_SCORE,
        }
    )
    return mean_scores.select(
        "endpoint_name",
        "evaluations",
        *DIMENSIONS,
        overall.alias("overall"),
        "pass_rate",
        status.alias("status"),
        (F.round("safety", 9) > SAFETY_THRESHOLD).alias("safety_ok"),
    )


def eval_score_trend(
    quality_scores: DataFrame, as_of: datetime, *, weeks: int = 4
) -> DataFrame:
    """Compute weekly weighted scores per endpoint; the last week ends on the `as_of` date."""
    end_date = date_before(as_of)
    scores = filter_date_range(
        quality_scores, "eval_date", date_before(as_of, 7 * weeks - 1), end_date
    )
    eval_date = utc_date("eval_date")
    week_ending = F.date_add(
        eval_date, F.datediff(F.lit(end_date), eval_date) % 7
    ).alias("week_ending")
    return (
        scores.filter(F.col("eval_count") > 0)
        .groupBy("endpoint_name", week_ending)
        .agg(
            F.sum("eval_count").alias("evaluations"),
            *(
                _weighted_mean(_score(dimension)).alias(dimension)
                for dimension in DIMENSIONS
            ),
        )
    )


def _score(dimension: str) -> Column:
    return nan_to_null(f"{dimension}_score")


def _weighted_mean(score: Column) -> Column:
    return share(
        F.sum(score * F.col("eval_count")), sum_where("eval_count", score.isNotNull())
    )
