"""Test distributed primitives against brute-force results, with groups spanning multiple tasks."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from telemark.functions.periods import HOUR, MICROSECOND, MINUTE
from telemark.plans import runs
from telemark.plans.components import connected_components
from telemark.plans.ordering import desc_sort_keys, with_row_number, with_rank, top_n
from telemark.plans.runs import MultiRun
from telemark.plans.salting import salted_left_join
from telemark.plans.tally import Tally
from telemark.plans.timelines import (
    as_of_join,
    count_events_in_range,
    sessionize_intervals,
)
from tests.support import NOW, assert_same_rows, values

pytestmark = pytest.mark.usefixtures("many_tasks")

KEYS = ("hot", "hot", "hot", "rare", None)


def make_timeline_rows(seed: int, size: int, minutes: int = 90) -> list[tuple]:
    """Generate (id, key, timestamp) rows, many within one microsecond of a minute boundary."""
    rng = random.Random(seed)
    offsets = (timedelta(0), MICROSECOND, -MICROSECOND, timedelta(seconds=17))
    return [
        (
            n,
            rng.choice(KEYS),
            NOW - rng.randrange(minutes) * MINUTE + rng.choice(offsets),
        )
        for n in range(size)
    ]


def make_timeline_df(spark, rows, time_col="at"):
    return spark.createDataFrame(rows, f"id long, key string, {time_col} timestamp")


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rows = make_timeline_rows(1, 200)
    sorted_rows = sorted(rows, key=lambda row: (NOW - row[2], row[0]))
    result = with_row_number(make_timeline_df(spark, rows), desc_sort_keys("at", "id"))
    assert values(result, "position", "id") == [
        (n, row[0]) for n, row in enumerate(sorted_rows, 1)
    ]


def test_ties_share_a_rank(spark):
    rows = [(n, "ab"[n % 5 == 0], 0 if n % 3 == 0 else n % 17) for n in range(120)]
    result = with_rank(
        spark.createDataFrame(rows, "id long, key string, n long"), "n", ["key"], "rank"
    )
    expected = [
        (i, 1 + sum(k == key and m > n for _, k, m in rows)) for i, key, n in rows
    ]
    assert values(result, "id", "rank") == expected


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    result = top_n(
        make_timeline_df(spark, make_timeline_rows(2, 50)), 2, ["id"], per=["key"]
    )
    assert "Partial" in result._jdf.queryExecution().executedPlan().toString()
    assert set(Counter(values(result, "key")).values()) == {2}


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = make_timeline_df(spark, make_timeline_rows(10, 400))
    result = salted_left_join(df, df.groupBy("key").count(), "key", spread_by="id")
    rows = values(
        result.withColumn("task", F.spark_partition_id()), "task", "key", "count"
    )
    key_counts = Counter(key for _, key, _ in rows if key)
    assert len(rows) == 400 and all(
        count == key_counts.get(key) for _, key, count in rows
    )
    assert (
        max(Counter(partition_id for partition_id, *_ in rows).values())
        < key_counts["hot"] / 2
    )


def test_as_of_join_matches_latest_state_at_or_before_probe(spark):
    probes = make_timeline_rows(3, 150)
    states = list({row[1:]: row for row in make_timeline_rows(4, 12)}.values())
    states_df = make_timeline_df(spark, states, "since").withColumnRenamed(
        "id", "state"
    )
    result = as_of_join(
        make_timeline_df(spark, probes), states_df, ["key"], "at", "since", "id"
    )

    def get_latest_state(key, ts):
        candidates = [
            (since, state) for state, k, since in states if k == key and since <= ts
        ]
        return max(candidates)[1] if candidates else None

    expected = [(n, get_latest_state(key, ts)) for n, key, ts in probes]
    assert_same_rows(result.select("id", "state").collect(), expected)


def test_count_events_in_range_includes_start_and_excludes_end(spark):
    probes = make_timeline_rows(5, 80)
    events = make_timeline_rows(6, 120)
    result = count_events_in_range(
        make_timeline_df(spark, probes),
        make_timeline_df(spark, events),
        ["key"],
        "at",
        -4 * MINUTE,
        MINUTE,
    )
    expected = []
    for n, key, ts in probes:
        in_range = [
            t for _, k, t in events if k == key and ts - 4 * MINUTE <= t < ts + MINUTE
        ]
        expected.append((n, key, ts, len(in_range), min(in_range, default=None)))
    assert_same_rows(result.collect(), expected)


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    timestamps = [NOW, NOW + HOUR, NOW + 2 * HOUR + MICROSECOND]
    df = make_timeline_df(spark, [(n, None, ts) for n, ts in enumerate(timestamps)])
    assert values(sessionize_intervals(df, ["key"], "at", "at", HOUR), "episode") == [
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "run_count, broadcast_limit", [(8, 10_000), (300, 10_000), (300, 0)]
)
def test_multi_run_aggregates_match_individual_runs(
    spark, monkeypatch, run_count, broadcast_limit
):
    monkeypatch.setattr(runs, "MAX_BROADCAST_ROWS", broadcast_limit)
    events = make_timeline_rows(7, 400, minutes=240)
    scheduled = [row for row in make_timeline_rows(8, run_count) if row[1]]
    multi_run = MultiRun.listed_in(
        make_timeline_df(spark, scheduled, "run_timestamp"), ["key"]
    )
    agg_spec = Tally(by=(), sums=("id", "n"))
    result = multi_run.trailing(
        make_timeline_df(spark, events).withColumn("n", F.lit(1)), "at", HOUR, agg_spec
    )

    expected = set()
    for _, key, run_time in scheduled:
        event_ids = [
            n for n, k, ts in events if k == key and run_time - HOUR <= ts <= run_time
        ]
        expected.add((key, run_time, sum(event_ids), len(event_ids)))
    assert_same_rows(result.collect(), expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_limit)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    nodes = list(range(130))
    random.Random(9).shuffle(nodes)
    path = nodes[:70]
    star = nodes[70:120]
    cycle = nodes[120:]
    edges = [
        *pairwise(path),
        *((star[0], n) for n in star[1:]),
        *pairwise(cycle + cycle[:1]),
    ]
    result = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    assert values(result) == sorted(
        (n, min(group)) for group in (path, star, cycle) for n in group
    )
