"""Test that reports built from a shared table scan match those computed independently."""

import pytest

from telemark.functions.periods import HOUR, MICROSECOND, WEEK
from telemark.jobs import runner
from telemark.operators import quality, workload
from telemark.sources.telemetry import read_source
from tests.support import (
    NOW,
    assert_same_rows,
    make_df,
    request,
    query_history_row,
    values,
)


def test_quality_reports_match_for_rollup_and_raw_requests(spark, dirty_folder):
    run_times = [NOW - 23 * HOUR, NOW]
    boundaries = [as_of - weeks * WEEK for as_of in run_times for weeks in range(3)]
    boundary_rows = [
        request(
            boundary + offset * MICROSECOND,
            "edge",
            latency=100 + offset,
            output_tokens=offset,
        )
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    requests = read_source(spark, "requests", dirty_folder)
    requests = requests.unionByName(make_df("requests", boundary_rows * 3))
    rollup = quality.build_quality_rollup(requests, run_times).cache()
    for report in (
        quality.quality_signals,
        quality.quality_baseline,
        quality.daily_quality,
    ):
        for as_of in run_times:
            assert_same_rows(
                report(rollup, as_of).collect(), values(report(requests, as_of))
            )
    rollup.unpersist()


def test_pooled_stddev_is_numerically_stable_for_large_values():
    rows = [request(latency=2**40 + offset) for offset in (-1, 0, 1)]
    rollup = quality.build_quality_rollup(make_df("requests", rows * 7), [NOW])
    (stddev,) = values(quality.quality_signals(rollup, NOW), "latency_stddev")
    assert stddev == pytest.approx((14 / 20) ** 0.5, rel=1e-12)


def test_daily_rankings_match_standalone_reports(spark, dirty_folder):
    history = read_source(spark, "query_history", dirty_folder)
    reports = (
        workload.query_patterns,
        workload.failed_queries,
        workload.top_query_users,
    )
    for ranking, report in zip(
        workload.compute_daily_rankings(history, NOW), reports, strict=True
    ):
        assert ranking.dtypes == report(history, NOW).dtypes and not ranking.isEmpty()
        assert_same_rows(ranking.collect(), values(report(history, NOW)))


@pytest.mark.parametrize(
    "monitor, table, row, passes",
    [
        ("quality", "requests", request(), 1),
        ("queries", "query_history", query_history_row(), 2),
    ],
)
def test_monitors_limit_table_scans_and_do_not_rescan_on_retry(
    spark, store, monitor, table, row, passes
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = make_df(table, [row] * 10)
    for _ in range(2):
        runner.run_monitor(
            monitor, {table: df.mapInArrow(count_rows, df.schema)}, store, NOW
        )
    assert rows_read.value == 10 * passes
