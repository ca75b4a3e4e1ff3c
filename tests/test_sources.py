"""Test schema enforcement on read, export loading and idempotent store writes."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from telemark.functions.periods import DAY, HOUR, MICROSECOND, filter_lookback
from telemark.operators import security, serving
from telemark.session import get_shared_dir
from telemark.sources import folders
from telemark.sources.exports import compute_control_totals, load_exports
from telemark.sources.schemas import INPUT_COLUMNS, SchemaError, conform_to_schema
from telemark.sources.store import Table
from telemark.sources.telemetry import Telemetry, read_source
from telemark.streaming.streams import run_stream_once
from tests.support import (
    NOW,
    TODAY,
    make_arrow_table,
    get_data_dir,
    event,
    make_df,
    request,
    query_history_row,
    usage_row,
    values,
)

NOTES = Table("notes", {"id": "bigint", "at": "timestamp"}, key=("id",), dated_by="at")


def write_export(
    export_dir: Path, name: str, rows: list[dict], table: str | None = None
) -> str:
    """Write rows as JSON Lines. If `table` is given, fill its missing columns with nulls."""
    export_dir.mkdir(exist_ok=True)
    null_defaults = dict.fromkeys(INPUT_COLUMNS[table]) if table else {}
    lines = (
        json.dumps(null_defaults | row | {"unknown": 1}, default=str) for row in rows
    )
    (export_dir / f"{name}.json").write_text("\n".join(lines))
    return str(export_dir)


def get_scan_metadata(df) -> str:
    return (
        df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .toString()
    )


def test_schema_error_reports_missing_column_or_nested_field():
    with pytest.raises(
        SchemaError, match="requests lacks required columns: latency_ms"
    ):
        conform_to_schema(make_df("requests").drop("latency_ms"), "requests")
    invalid_df = make_df("billing").withColumn(
        "usage_metadata", F.struct(F.lit("a").alias("job"))
    )
    with pytest.raises(SchemaError, match="usage_metadata.endpoint_name"):
        conform_to_schema(invalid_df, "billing")


def test_conform_to_schema_drops_extra_fields_and_casts_types():
    raw_df = make_df("audit_events", [event()]).withColumns(
        {
            "extra": F.lit(1),
            "response": F.struct(
                F.lit("denied").alias("error"), F.lit("403").alias("status_code")
            ),
            "event_time": F.lit("2025-06-26 22:00:00").cast("timestamp_ntz"),
        }
    )
    conformed_df = conform_to_schema(raw_df, "audit_events")
    assert dict(conformed_df.dtypes) == INPUT_COLUMNS["audit_events"]
    assert values(conformed_df, "response.status_code", "event_time") == [(403, NOW)]


def test_reads_inputs_from_catalog(spark):
    make_df("billing", [usage_row()]).createOrReplaceGlobalTempView("billing")
    make_df("requests", [request()] * 2).createOrReplaceTempView("gateway_log")
    inputs = Telemetry.in_catalog(spark, "global_temp", {"requests": "gateway_log"})
    assert (inputs["billing"].count(), inputs["requests"].count()) == (1, 2)


def test_lookback_is_inclusive_and_baseline_excludes_upper_bound():
    times = [
        NOW + MICROSECOND,
        NOW,
        NOW - HOUR,
        NOW - HOUR - MICROSECOND,
        NOW - DAY,
        None,
    ]
    requests = make_df("requests", map(request, times))
    naive_now = datetime(2025, 6, 26, 22)
    assert (
        values(filter_lookback(requests, "event_time", naive_now, HOUR), "event_time")
        == times[2:0:-1]
    )
    assert (
        values(filter_lookback(requests, "event_time", NOW, DAY, HOUR), "event_time")
        == times[4:2:-1]
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    inputs = Telemetry.in_folder(spark, get_data_dir("sf0.001"))
    scan = get_scan_metadata(serving.compute_error_breakdown(inputs["requests"], NOW))
    assert (
        "GreaterThanOrEqual(event_time" in scan
        and "GreaterThanOrEqual(status_code,400)" in scan
    )
    assert "latency_ms" not in scan
    scan = get_scan_metadata(security.failed_logins(inputs["audit_events"], NOW))
    assert "GreaterThanOrEqual(event_time" in scan and "In(action_name" in scan
    assert "request_params" not in scan


def test_load_preserves_values_and_ingests_each_file_once(spark, tmp_path):
    event_time = NOW - MICROSECOND
    rows_by_table = {
        "audit_events": [
            event(at=event_time, request_params={"a": None, "ü": "line\nbreak"}),
            event(at=None, user="", request_params={}, response=None),
            event(user=None),
        ],
        "billing": [usage_row(quantity="123456789012.000001"), usage_row(None, None)]
        * 2,
        "requests": [request(event_time, latency=2**53 + 1)],
        "query_history": [
            query_history_row("SELECT '\"'", compute={"type": None, "warehouse_id": ""})
        ],
    }
    exports = {
        name: write_export(tmp_path / name, "one", rows, name)
        for name, rows in rows_by_table.items()
    }
    location = str(tmp_path / "tables")
    for _ in range(2):
        load_exports(spark, exports, location)

    loaded = Telemetry.in_folder(spark, location)
    for name, rows in rows_by_table.items():
        sort_key, *_ = columns = list(INPUT_COLUMNS[name])
        expected = make_df(name, rows).sort(sort_key).collect()
        assert loaded[name].select(columns).sort(sort_key).collect() == expected
    totals = compute_control_totals(loaded).filter(
        "source = 'audit_events' AND day IS NOT NULL"
    )
    assert values(totals) == [("audit_events", TODAY, 2, NOW, 2.0, 1)]


def test_loaded_tables_support_partition_pruning_and_streaming_reads(
    spark, store, tmp_path
):
    location = str(tmp_path / "tables")
    expected_count = 0
    for name, age in (("old", 9), ("new", 0)):
        rows = [request(NOW - age * DAY)] * 3
        load_exports(
            spark,
            {"requests": write_export(tmp_path / "in", name, rows, "requests")},
            location,
        )
        windows = run_stream_once(
            "endpoint_sla", Telemetry.streamed(spark, location), store
        )
        expected_count += 4 * len(rows)
        assert sum(values(windows, "request_count")) == expected_count
    metrics = serving.compute_endpoint_metrics(
        read_source(spark, "requests", location), NOW
    )
    assert "PartitionFilters -> [isnotnull(utc_day" in get_scan_metadata(metrics)
    assert values(metrics, "request_count") == [3]


def test_load_reports_column_missing_from_all_records(spark, tmp_path):
    sparse_rows = [
        {"workspace_id": "a"},
        {"workspace_id": "b", "workspace_url": "b.example"},
    ]
    location = str(tmp_path / "tables")
    with pytest.raises(SchemaError, match="workspace_url"):
        load_exports(
            spark,
            {"workspaces": write_export(tmp_path / "short", "a", sparse_rows[:1])},
            location,
        )
    load_exports(
        spark,
        {"workspaces": write_export(tmp_path / "sparse", "a", sparse_rows)},
        location,
    )
    assert read_source(spark, "workspaces", location).count() == 2


@pytest.mark.parametrize("kind", ["json", "parquet"])
def test_incremental_load_reports_file_with_missing_column_and_commits_nothing(
    spark, tmp_path, kind
):
    export_dir = tmp_path / "my exports"
    location = str(tmp_path / "tables")
    export_dir.mkdir()

    def write_file(name, status, *dropped_columns):
        arrow_table = make_arrow_table(
            "requests", [request(status=status)]
        ).drop_columns(list(dropped_columns))
        if kind == "json":
            write_export(export_dir, name, arrow_table.to_pylist())
        else:
            pq.write_table(arrow_table, export_dir / f"{name}.parquet")

    def load():
        load_exports(spark, {"requests": str(export_dir)}, location, kind)

    write_file("a", 500)
    load()
    write_file("b", None)
    write_file("c", 503, "status_code")
    with pytest.raises(
        SchemaError, match=rf"requests: [^;]*/c\.{kind} lacks status_code$"
    ):
        load()
    assert values(read_source(spark, "requests", location), "status_code") == [500]
    write_file("c", 503)
    load()
    write_file("d", 404, "latency_ms")
    with pytest.raises(SchemaError, match="lacks latency_ms"):
        load()
    (export_dir / f"d.{kind}").unlink()
    load()
    assert values(read_source(spark, "requests", location), "status_code") == [
        None,
        500,
        503,
    ]


def test_retrying_load_interrupted_before_commit_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    rows = [request(NOW - age * DAY) for age in range(3)]
    exports = {"requests": write_export(tmp_path / "in", "a", rows, "requests")}
    location = str(tmp_path)
    move_contents = folders.move_contents

    def fail_after_first_partition(*args):
        move_contents(*args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(folders, "move_contents", fail_after_first_partition)
        with pytest.raises(StreamingQueryException):
            load_exports(spark, exports, location)
    # Staged or loaded files are not parsed again, so corrupting this one does not affect retries.
    (tmp_path / "in" / "a.json").write_text("{")
    for _ in range(2):
        load_exports(spark, exports, location)
    loaded_df = read_source(spark, "requests", location)
    assert values(loaded_df, "request_id") == [row["request_id"] for row in rows]


def test_load_fails_on_malformed_value(spark, tmp_path):
    export_dir = write_export(
        tmp_path / "in", "a", [request(latency="slow")], "requests"
    )
    with pytest.raises(StreamingQueryException):
        load_exports(spark, {"requests": export_dir}, str(tmp_path / "tables"))


def test_loads_parquet_exports(spark, tmp_path):
    export_dir = str(tmp_path / "in")
    location = str(tmp_path / "tables")
    make_df("billing", [usage_row(), usage_row()]).withColumn(
        "extra", F.lit(1)
    ).write.parquet(export_dir)
    load_exports(spark, {"billing": export_dir}, location, "parquet")
    assert read_source(spark, "billing", location).count() == 2


def test_retrying_append_completes_partial_write(spark, store):
    notes = spark.createDataFrame(
        [(1, NOW), (2, NOW - DAY), (3, None)], "id long, at timestamp"
    )
    store.create(NOTES)
    assert spark.read.parquet(store.path(NOTES)).columns[:2] == ["id", "at"]
    store.append_new(NOTES, notes.filter("id <> 2"))
    store.append_new(NOTES, notes)
    store.create(NOTES)
    assert values(store.read(NOTES), "id") == [1, 2, 3]
    assert values(store.read(NOTES, [TODAY]), "id") == [1]


def test_store_does_not_overwrite_unmanaged_files(spark, store):
    unmanaged_dir = Path(store.path(NOTES))
    unmanaged_dir.mkdir(parents=True)
    (unmanaged_dir / "thesis.txt").write_text("the only copy")
    with pytest.raises(FileExistsError):
        store.replace(NOTES, spark.createDataFrame([(1, NOW)], "id long, at timestamp"))
    assert (unmanaged_dir / "thesis.txt").exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
