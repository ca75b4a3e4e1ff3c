"""Tests that streams converge to the batch result regardless of arrival order or interruptions."""

from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from telemark.functions.periods import DAY, HOUR
from telemark.jobs import serving_metrics
from telemark.operators.usage import usage_by_product
from telemark.queries import get_sql_statements
from telemark.sources.store import Store
from telemark.sources.telemetry import Telemetry, table_path
from telemark.streaming import alerts, partials, rollups
from telemark.streaming.streams import STREAMS, run_stream_once, start_stream
from telemark.streaming.stretches import MAX_RANGES, RangeSet
from tests.support import (
    NOW,
    TODAY,
    make_arrow_table,
    assert_same_rows,
    event,
    finding,
    make_df,
    request,
    usage_row,
    values,
)

_file_numbers = count()


def write_input_file(folder, table: str, rows) -> None:
    """Append a Parquet file to a table from a list of dicts or an Arrow table."""
    table_dir = Path(table_path(str(folder), table))
    table_dir.mkdir(exist_ok=True)
    rows = make_arrow_table(table, rows) if isinstance(rows, list) else rows
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{next(_file_numbers)}.parquet")


def run_stream(name, folder, store):
    return run_stream_once(name, Telemetry.streamed(store.spark, str(folder)), store)


def test_usage_report_from_stream_output_matches_billing(spark, store, dirty_folder):
    daily_usage_df = run_stream("daily_usage", dirty_folder, store)
    billing_df = Telemetry.in_folder(spark, dirty_folder)["billing"]
    assert_same_rows(
        *(usage_by_product(df, NOW).collect() for df in (daily_usage_df, billing_df))
    )


def test_late_correction_retracts_anomaly(store, tmp_path):
    write_input_file(
        tmp_path,
        "billing",
        [
            usage_row(TODAY - days_ago * DAY, n)
            for days_ago, n in enumerate((50, 8, 12))
        ],
    )
    assert values(run_stream("cost_anomalies", tmp_path, store), "usage_date") == [
        TODAY
    ]
    write_input_file(tmp_path, "billing", [usage_row(TODAY - 14 * DAY, 70)])
    assert values(run_stream("cost_anomalies", tmp_path, store), "usage_date") == []


def test_late_finding_merges_episodes_across_midnight(store, tmp_path):
    def make_finding(finding_id: int) -> dict:
        run_timestamp = NOW + (1.25 + finding_id / 2) * HOUR
        return {
            "finding_id": finding_id,
            "monitor": "security",
            "run_timestamp": run_timestamp,
        }

    write_input_file(
        tmp_path, "past_findings", [make_finding(0), make_finding(2), make_finding(3)]
    )
    assert values(run_stream("alert_episodes", tmp_path, store), "report_count") == [
        1,
        2,
    ]
    write_input_file(tmp_path, "past_findings", [make_finding(1)])
    assert values(run_stream("alert_episodes", tmp_path, store), "report_count") == [4]
    write_input_file(
        tmp_path,
        "past_findings",
        [make_finding(1) | {"finding_id": 9}, make_finding(4), make_finding(-2)],
    )
    assert values(run_stream("alert_episodes", tmp_path, store), "report_count") == [
        1,
        6,
    ]


def test_restart_recovers_daily_results_lost_by_failed_batch(
    store, tmp_path, monkeypatch
):
    write_input_file(tmp_path, "requests", [request(NOW - 10 * HOUR)])
    run_stream("endpoint_sla", tmp_path, store)
    write_input_file(tmp_path, "requests", [request(), request()])
    original_replace_days = Store.replace_days

    def clear_partitions_and_fail(self, table, rows, days):
        original_replace_days(self, table, rows.limit(0), days)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Store, "replace_days", clear_partitions_and_fail)
        with pytest.raises(StreamingQueryException):
            run_stream("endpoint_sla", tmp_path, store)
    for _ in range(2):
        assert (
            values(run_stream("endpoint_sla", tmp_path, store), "request_count")
            == [1] * 4 + [2] * 4
        )


def test_compaction_limits_late_batch_file_count_and_recovers_from_failure(
    store, monkeypatch
):
    monkeypatch.setattr(partials, "MAX_LOOSE_BATCHES", 3)
    original_write_note = partials.write_note
    failed_paths = []
    input_file_counts = []

    def fail_second_compaction_once(spark, path, line):
        if line == "5" and "_merged" in path and not failed_paths:
            failed_paths.append(path)
            raise InterruptedError
        original_write_note(spark, path, line)

    monkeypatch.setattr(partials, "write_note", fail_second_compaction_once)
    for batch_id in range(10):
        late_df = make_df(
            "requests", [request(NOW - DAY, f"e{batch_id % 2}", latency=batch_id)]
        )
        table = rollups.SERVING_METRICS.open({"requests": late_df}, store)
        try:
            table.absorb(table.rows, batch_id)
        except InterruptedError:
            table.absorb(table.rows, batch_id)
        input_file_counts.append(len(table.partials.read([TODAY - DAY]).inputFiles()))
    assert failed_paths and input_file_counts == [1, 2, 1, 2, 3, 1, 2, 3, 1, 2]
    assert values(table.read(), "endpoint_name", "request_count", "p50_latency_ms") == [
        ("e0", 5, 4.0),
        ("e1", 5, 5.0),
    ]


def test_batch_recomputes_only_affected_keys(store):
    def process_batch(batch_id, *endpoints):
        requests_df = make_df(
            "requests", [request(endpoint=name) for name in endpoints]
        )
        table = rollups.SERVING_METRICS.open({"requests": requests_df}, store)
        table.absorb(table.rows, batch_id)
        return table

    table = process_batch(0, "quiet", None)
    store.replace_days(
        table.results, table.read().withColumn("request_count", F.lit(99)), [TODAY]
    )
    assert values(process_batch(1, None).read(), "endpoint_name", "request_count") == [
        (None, 2),
        ("quiet", 99),
    ]


def test_running_stream_deduplicates_events(spark, store, tmp_path):
    events = [
        event("dropTable", request_params={"resource": "t"}),
        event("grantPermission", None),
    ]
    Path(table_path(str(tmp_path), "audit_events")).mkdir()
    inputs = Telemetry.streamed(spark, str(tmp_path), files_per_batch=1)
    query = start_stream(
        "security_events", inputs, store, every=timedelta(milliseconds=200)
    )
    try:
        write_input_file(tmp_path, "audit_events", events * 2)
        query.processAllAvailable()
        write_input_file(
            tmp_path,
            "audit_events",
            [*events, event("deleteCluster"), event("getTable")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    output_rows = (
        STREAMS["security_events"](inputs, store).read().sort("event_id").collect()
    )
    assert [(row.category, row.target, row.request_params) for row in output_rows] == [
        ("deletion", "t", {"resource": "t"}),
        ("permission_change", None, None),
        ("deletion", None, None),
    ]


def test_incremental_load_applies_late_data_and_recovers_from_failure(
    store, monkeypatch
):
    on_time_request = request(latency=10, ingest_time=NOW)
    late_requests = [request(latency=10 * n, ingest_time=NOW + n * DAY) for n in (2, 3)]
    requests_df = make_df(
        "requests", [on_time_request, on_time_request, *late_requests, request(None)]
    )
    serving_metrics.load_increment(requests_df, store, NOW)
    serving_metrics.load_increment(requests_df, store, NOW)

    def fail_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Store, "replace_days", fail_write)
        with pytest.raises(InterruptedError):
            serving_metrics.load_increment(requests_df, store, NOW + 2 * DAY)
    assert not serving_metrics.get_last_increment(store).finished

    metrics_df = serving_metrics.load_all(requests_df, store)
    assert values(metrics_df, "hour_start", "request_count", "p50_latency_ms") == [
        (NOW, 3, 20)
    ]
    assert serving_metrics.get_last_increment(store) == (
        2,
        NOW + 2 * DAY,
        NOW + 3 * DAY,
        True,
    )


@pytest.mark.parametrize(
    "alerts_of, table, row, expected",
    [
        (alerts.sla_alerts, "requests", partial(request, latency=1001), 4),
        (alerts.error_rate_alerts, "requests", partial(request, status=500), 6),
        (
            alerts.burst_alerts,
            "audit_events",
            partial(event, "create", service_name="tokens"),
            12 + 6,
        ),
        (alerts.audit_volume_alerts, "audit_events", partial(event, "getTable"), 3),
        (alerts.ended_episodes, "past_findings", partial(finding, "security"), 1),
    ],
)
def test_alert_is_emitted_once_after_window_closes(
    spark, tmp_path, alerts_of, table, row, expected
):
    def ingest_and_count_alerts(rows: list[dict]) -> int:
        write_input_file(tmp_path, table, rows)
        writer = alerts_of(Telemetry.streamed(spark, str(tmp_path))[table]).writeStream
        writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
        writer.trigger(availableNow=True).start(
            str(tmp_path / "sent")
        ).awaitTermination()
        return spark.read.parquet(str(tmp_path / "sent")).count()

    assert ingest_and_count_alerts([row(NOW)] * 100) == 0
    assert ingest_and_count_alerts([row(NOW + DAY)]) == expected
    assert ingest_and_count_alerts([row(NOW)] * 100) == expected


@settings(database=None)
@given(
    st.sets(st.integers(0, 400), min_size=1, max_size=120),
    st.integers(0, 3),
    st.integers(0, 3),
)
def test_range_set_covers_all_input_intervals(hours, hours_before, hours_after):
    range_set = RangeSet.of((NOW + hour * HOUR for hour in hours), HOUR)
    ranges = range_set.widened(hours_before * HOUR, hours_after * HOUR).ranges
    bounds = [bound for pair in ranges for bound in pair]
    assert bounds == sorted(set(bounds)) and len(ranges) <= MAX_RANGES
    for hour in hours:
        interval_start, interval_end = (
            NOW + (hour - hours_before) * HOUR,
            NOW + (hour + 1 + hours_after) * HOUR,
        )
        assert any(
            start <= interval_start and interval_end <= end for start, end in ranges
        )
