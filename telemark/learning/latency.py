"""Predict request latency to distinguish slow serving from long prompts.

Log latency is modelled as a polynomial in log token counts plus a per-endpoint offset, refined
per model and per hour. Both components are fitted from aggregates.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.measures import clamp, is_error, null_to_zero
from telemark.functions.periods import HOUR, time_bucket_index
from telemark.session import materialize_as_table

# Grouping keys from coarse to fine, each with the prior weight (in requests) of the coarser estimate.
_OFFSET_LEVELS = (
    (("endpoint",), 0.3),
    (("endpoint", "model"), 3.0),
    (("endpoint", "hour"), 5.0),
)
# Reference count for centering log token counts, which reduces collinearity of the polynomial terms.
_TYPICAL_TOKENS = 200
_CELL_KEYS = ["endpoint", "model", "hour"]
_SIZE_TERMS = (
    "output",
    "output_2",
    "output_3",
    "no_output",
    "input",
    "input_2",
    "no_input",
)


def predict_latency(requests: DataFrame, held_out: Column) -> DataFrame:
    """Predict `expected_latency_ms` for each distinct successful request with a positive latency.

    Requests matching `held_out` are excluded from training.
    """
    successful_requests = requests.filter(
        (F.col("latency_ms") > 0) & ~is_error("status_code")
    )
    # Hash the names to get compact join keys that are non-null even when a name is missing.
    key_columns = (
        F.xxhash64(F.lower(F.trim("endpoint_name"))).alias("endpoint"),
        F.xxhash64("destination_name").alias("model"),
        null_to_zero(time_bucket_index("event_time", HOUR)).alias("hour"),
    )
    examples = materialize_as_table(
        successful_requests.select(
            "request_id",
            held_out.alias("held_out"),
            "latency_ms",
            *key_columns,
            "input_tokens",
            "output_tokens",
            "total_tokens",
        ).distinct()
    )
    target = F.when(~F.col("held_out"), F.log("latency_ms"))
    examples = examples.withColumns({"target": target, **_build_size_terms()})

    curve, min_target, max_target = _fit_size_curve(examples.filter(~F.col("held_out")))
    base_predictions = examples.select(
        "request_id", "held_out", "latency_ms", *_CELL_KEYS, "target", curve
    )
    expected = F.exp(clamp(F.col("by_size") + F.col("offset"), min_target, max_target))
    return base_predictions.join(_fit_offsets(base_predictions), _CELL_KEYS).select(
        "request_id", "held_out", "latency_ms", expected.alias("expected_latency_ms")
    )


def _build_size_terms() -> dict[str, Column]:
    terms = {}
    for side, other_side in (("output", "input"), ("input", "output")):
        tokens = F.coalesce(
            f"{side}_tokens", F.col("total_tokens") - F.col(f"{other_side}_tokens")
        )
        log_size = F.log((F.greatest(tokens, F.lit(0)) + 1.0) / _TYPICAL_TOKENS)
        terms |= {
            side: log_size,
            f"{side}_2": log_size * log_size,
            f"{side}_3": log_size * log_size * log_size,
        }
        terms[f"no_{side}"] = tokens.isNull().cast("double")
    return {name: terms[name] for name in _SIZE_TERMS}


def _fit_size_curve(training_data: DataFrame) -> tuple[Column, float, float]:
    """Fit within-endpoint least squares, so a slow endpoint's long prompts don't bias the curve.

    Returns the curve as `by_size`, plus the minimum and maximum target. Only one row of
    aggregates is collected to the driver.
    """
    names = (*_SIZE_TERMS, "target")
    pairs = list(combinations_with_replacement(names, 2))
    endpoint_stats = training_data.groupBy("endpoint").agg(
        F.count("*").alias("n"),
        F.min("target").alias("lowest"),
        F.max("target").alias("highest"),
        *(F.sum(name).alias(name) for name in names),
        *(F.expr(f"sum({a} * {b}) AS {a}_by_{b}") for a, b in pairs),
    )
    stats = endpoint_stats.agg(
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.array(*(F.expr(f"sum({name}) / sum(n)") for name in names)).alias("means"),
        F.array(*(F.expr(f"sum({a}_by_{b} - {a} * {b} / n)") for a, b in pairs)).alias(
            "moments"
        ),
    ).first()
    if stats.lowest is None:
        return F.lit(0.0).alias("by_size"), 0.0, 0.0

    moments = np.zeros((len(names), len(names)))
    moments[np.triu_indices(len(names))] = stats.moments
    moments += np.triu(moments, 1).T
    # A small ridge penalty keeps the matrix invertible when a feature has zero variance.
    weights = np.linalg.solve(
        moments[:-1, :-1] + 0.01 * np.eye(len(_SIZE_TERMS)), moments[:-1, -1]
    )
    intercept = stats.means[-1] - weights @ stats.means[:-1]
    curve = sum(
        float(weight) * F.col(name) for weight, name in zip(weights, _SIZE_TERMS)
    )
    return (curve + float(intercept)).alias("by_size"), stats.lowest, stats.highest


def _fit_offsets(base_predictions: DataFrame) -> DataFrame:
    """Estimate each group's `offset` as its mean residual, shrunk towards the next coarser estimate."""
    group_stats = base_predictions.groupBy(*_CELL_KEYS).agg(
        F.count("target").alias("n"),
        null_to_zero(F.sum(F.col("target") - F.col("by_size"))).alias("residual"),
        F.lit(0.0).alias("offset"),
    )
    for keys, prior_weight in _OFFSET_LEVELS:
        window = Window.partitionBy(*keys)
        residual_sum = F.sum(F.col("residual") - F.col("n") * F.col("offset")).over(
            window
        )
        adjustment = residual_sum / (F.sum("n").over(window) + prior_weight)
        group_stats = group_stats.withColumn("offset", F.col("offset") + adjustment)
    return group_stats.select(*_CELL_KEYS, "offset")
