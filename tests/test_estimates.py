"""Tests for sketch error bounds and model accuracy on held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from telemark.functions.periods import DAY, midnight
from telemark.learning import latency, suspicion, topics
from telemark.queries import performance, predictions, security, workload
from telemark.sources.telemetry import read_source, table_path
from tests.support import (
    TODAY,
    assert_same_rows,
    get_data_dir,
    make_df,
    request,
    values,
)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def group_by_rollup_level(
    df: pd.DataFrame, key: str, level_names: tuple[str, str, str]
) -> dict:
    """Return the rows of each group in a rollup by `key` and day, keyed by (level, key, day)."""
    groups = {(level_names[2], None, None): df}
    for value, key_df in df.groupby(key, dropna=False):
        value = None if pd.isna(value) else value
        groups[level_names[1], value, None] = key_df
        for day, day_df in key_df.groupby(key_df.event_time.dt.date):
            groups[level_names[0], value, day] = day_df
    return groups


def test_percentile_rank_error_is_within_half_a_percent(spark, dirty_folder):
    requests = table(dirty_folder, "requests").dropna(
        subset=["event_time", "latency_ms"]
    )
    groups = group_by_rollup_level(
        requests, "endpoint_name", ("endpoint_day", "endpoint", "platform")
    )
    estimates = performance.approx_latency_percentiles(spark, dirty_folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        latencies = groups[row[:3]].latency_ms.to_numpy()
        assert row.value_count == len(latencies)
        assert latencies.min() <= row[4] <= row[5] <= row[6] <= latencies.max()
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            assert (latencies < estimate).sum() <= (quantile + 0.005) * len(
                latencies
            ) + 1
            assert (latencies <= estimate).sum() >= (quantile - 0.005) * len(
                latencies
            ) - 1


def test_distinct_counts_are_within_five_percent(spark, dirty_folder):
    events = table(dirty_folder, "audit_events").dropna(subset=["event_time"])
    events["user"] = events.user_identity.str["email"]
    groups = group_by_rollup_level(
        events, "service_name", ("service_day", "service", "platform")
    )
    estimates = security.approx_active_principals(spark, dirty_folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row[:3]]
        assert row.event_count == len(group)
        assert row.user_count == pytest.approx(group.user.nunique(), rel=0.05)
        assert row.ip_count == pytest.approx(
            group.source_ip_address.nunique(), rel=0.05
        )


def test_frequent_patterns_are_found_among_many_rare_ones(spark, tmp_path):
    history = table(get_data_dir("sf0.1"), "query_history")
    is_rare = history.index % 2 == 0
    history.loc[is_rare, "statement_text"] = "SELECT " + history.statement_id[is_rare]
    history.to_parquet(table_path(str(tmp_path), "query_history"))
    exact_counts = Counter(text[:80] for text in history.statement_text.dropna())
    total = exact_counts.total()

    estimates = workload.approx_frequent_query_patterns(spark, str(tmp_path)).collect()
    assert {p for p, n in exact_counts.items() if n >= 0.002 * total} <= {
        r.query_pattern for r in estimates
    }
    for row in estimates:
        assert exact_counts[row.query_pattern] >= 0.001 * total
        assert (
            abs(row.estimated_count - exact_counts[row.query_pattern]) <= 0.001 * total
        )
        assert row.total_statements == total


def test_suspicious_event_classifier_meets_auc_target_without_label_leakage(
    spark, dirty_folder
):
    cutoff = midnight(TODAY - 6 * DAY)
    events = (
        table(dirty_folder, "audit_events")
        .drop_duplicates("event_id")
        .set_index("event_id")
    )
    test_events = events[events.event_time >= cutoff]
    scored_rows = predictions.suspicious_event_classifier(spark, dirty_folder).collect()
    scores = pd.Series(dict(scored_rows))
    assert (
        len(scored_rows) == len(test_events)
        and scores[test_events.index].between(0, 1).all()
    )

    labels = test_events.is_suspicious.dropna().astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scores[labels.index].rank()[labels].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.85

    audit = read_source(spark, "audit_events", dirty_folder)
    train_label = F.when(audit.event_time < cutoff, audit.is_suspicious)
    masked_audit = audit.withColumn("is_suspicious", train_label)
    assert_same_rows(
        suspicion.compute_suspicion_scores(masked_audit, cutoff).collect(), scored_rows
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_latency_model_outperforms_endpoint_median_baseline(spark, scale):
    data_dir = get_data_dir(scale)
    endpoints = table(data_dir, "requests")[
        ["request_id", "endpoint_name"]
    ].drop_duplicates()
    scored_df = (
        predictions.expected_latency_model(spark, data_dir).toPandas().merge(endpoints)
    )
    train_df = scored_df[~scored_df.held_out]
    test_df = scored_df[scored_df.held_out]
    medians = train_df.groupby("endpoint_name").latency_ms.median()
    baseline = test_df.endpoint_name.map(medians).fillna(train_df.latency_ms.median())

    def median_relative_error(predicted):
        return (predicted / test_df.latency_ms - 1).abs().median()

    assert scored_df.request_id.is_unique
    assert median_relative_error(
        test_df.expected_latency_ms
    ) <= 0.75 * median_relative_error(baseline)


def test_held_out_latencies_do_not_affect_predictions():
    train_rows = [request(latency=50 + n, output_tokens=n) for n in range(30)]
    held_out_row = request(
        None, None, model=None, input_tokens=-5, output_tokens=10**15
    )

    def collect_predictions(held_out_latency):
        requests = make_df(
            "requests", [*train_rows, held_out_row | {"latency_ms": held_out_latency}]
        )
        scored_df = latency.predict_latency(requests, F.col("event_time").isNull())
        return values(scored_df, "request_id", "expected_latency_ms")

    baseline = collect_predictions(1)
    assert len(baseline) == 31 and all(
        0 < predicted < np.inf for _, predicted in baseline
    )
    assert_same_rows(baseline, collect_predictions(10**6))


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.65), ("sf0.1", 0.8)])
def test_topic_classifier_meets_held_out_accuracy_target(spark, scale, accuracy):
    data_dir = get_data_dir(scale)
    classified_df = predictions.question_topic_classifier(spark, data_dir).where(
        "source = 'held_out'"
    )
    pairs = table(data_dir, "qa_pairs").dropna(subset=["category"])
    eval_df = classified_df.toPandas().merge(
        pairs, left_on="question_id", right_on="pair_id"
    )
    assert (eval_df.topic == eval_df.category).mean() >= accuracy


def test_topic_classifier_ignores_case_and_surrounding_whitespace():
    def make_qa_pairs_df(*rows):
        return make_df(
            "qa_pairs", ({"question": text, "category": topic} for text, topic in rows)
        )

    examples = make_qa_pairs_df(
        ("the bill", "cost"), ("a login", "security"), ("", "security"), ("x", None)
    )
    questions = make_qa_pairs_df(
        ("  THE BILL\n", "cost"), ("the bill", "cost"), ("", "security")
    )
    assert (
        topics.classify_topics(examples, questions).where("topic = category").count()
        == 3
    )
    assert (
        values(
            topics.classify_topics(make_qa_pairs_df(("x", None)), questions), "topic"
        )
        == [None] * 3
    )
