"""Tests for running the monitors as jobs, using mock models and synthetic replies."""

import json
from datetime import UTC, datetime, time

import pytest

from telemark.assistant.briefs import ENTRIES_PER_PROMPT
from telemark.assistant.inference import Model
from telemark.assistant.prompts import TOTALS_TITLE
from telemark.functions.periods import DAY, HOUR, MINUTE
from telemark.jobs import model_route, results, runner
from telemark.jobs.monitors import MONITORS
from telemark.jobs.schedules import DailySchedule, IntervalSchedule
from telemark.operators.dashboard import build_dashboard_page
from telemark.sources.schemas import SchemaError
from telemark.sources.store import Store
from telemark.sources.telemetry import MissingInputError, Telemetry
from tests.support import (
    NOW,
    assert_same_rows,
    get_data_dir,
    event,
    make_df,
    request,
    values,
)


@pytest.fixture
def inputs(spark):
    return Telemetry.in_folder(spark, get_data_dir("sf0.001"))


def read_results(store, monitor):
    return store.read(results.RESULT_TABLES[monitor])


def sections(prompt: str) -> dict[str, list]:
    blocks = (block.split("\n", 1) for block in prompt.split("\n\n"))
    return {title: json.loads(entries) for title, entries in blocks}


def test_daily_schedule_handles_dst_transition():
    saturday = datetime(2025, 3, 8, 11, tzinfo=UTC)
    assert DailySchedule(time(6)).due(saturday - HOUR, saturday + DAY) == [
        saturday,
        saturday + 23 * HOUR,
    ]
    assert IntervalSchedule(15 * MINUTE).due(NOW, NOW + 30 * MINUTE) == [
        NOW + 15 * MINUTE,
        NOW + 30 * MINUTE,
    ]


def test_initialize_store_reports_missing_inputs_and_preserves_rows(
    inputs, store, tmp_path
):
    with pytest.raises(MissingInputError, match="not found: billing, requests"):
        results.initialize_store(Telemetry.in_folder(store.spark, str(tmp_path)), store)
    with pytest.raises(MissingInputError, match="without rows: qa_pairs"):
        results.initialize_store(
            inputs.with_tables(qa_pairs=make_df("qa_pairs")), store
        )

    run = runner.run_monitor("queries", inputs, store, NOW)
    row_counts = dict(
        values(results.initialize_store(inputs, store), "table_name", "row_count")
    )
    assert row_counts["query_optimization_results"] == run.findings.count() == 20
    assert len(row_counts) == 13


def test_catalog_views_reflect_subsequent_runs(spark, inputs, store):
    results.create_result_views(store, "default")
    assert spark.table("query_optimization_results").count() == 0
    runner.run_monitor("queries", inputs, store, NOW)
    assert spark.table("query_optimization_results").count() == 20


def test_monitor_reports_missing_column(store):
    inputs = {"requests": make_df("requests").drop("status_code")}
    with pytest.raises(SchemaError, match="status_code"):
        runner.run_monitor("quality", inputs, store, NOW)


def test_runs_append_idempotently_and_empty_runs_are_recorded(store):
    inputs = {
        "requests": make_df(
            "requests", [request(model=name, status=500) for name in "ab"]
        )
    }
    assert runner.run_monitor("performance", inputs, store, NOW).report.count() == 2

    inputs["requests"] = inputs["requests"].union(
        make_df("requests", [request(endpoint="late")])
    )
    retried = runner.run_monitor("performance", inputs, store, NOW)
    assert values(retried.findings, "endpoint_name") == ["chat"] * 2
    assert (
        runner.run_monitor("performance", inputs, store, NOW + DAY).report.count() == 0
    )
    results_df = read_results(store, "performance")
    ledger_df = results.run_ledger(store)
    assert values(results_df, "run_timestamp", "endpoint_name") == [(NOW, "chat")] * 2
    assert values(ledger_df, "run_timestamp", "row_count") == [(NOW, 2), (NOW + DAY, 0)]


@pytest.mark.parametrize(
    "monitor, section_count",
    [
        ("cost", 5),
        ("performance", 2),
        ("quality", 3),
        ("queries", 4),
        ("security", 5),
        ("anomalies", 4),
    ],
)
def test_invalid_reply_triggers_fallback(inputs, store, monitor, section_count):
    runner.run_monitor(
        monitor, inputs, store, NOW, [Model("chatty", lambda *_: "No idea.")]
    )
    prompt = store.read(model_route.prompt_table(monitor)).first()
    assert len(sections(prompt.user_text)) == section_count
    assert any(sections(prompt.user_text).values())
    assert set(values(read_results(store, monitor), "raw_response")) == {"No idea."}


def test_large_input_is_paginated_and_every_page_gets_a_reply(store):
    def mock_model(_system_text, user_text, max_tokens, temperature):
        assert (max_tokens, temperature) == (4000, 0.3)
        metrics, baseline = (json.loads(line) for line in user_text.split("\n")[1::3])
        endpoints = {row["endpoint_name"] for row in metrics}
        assert endpoints == {row["endpoint_name"] for row in baseline}
        return json.dumps(
            {"endpoint_health": [row | {"status": "WARNING"} for row in metrics]}
        )

    rows = (
        request(ts, f"e{n}", latency=n)
        for n in range(600)
        for ts in (NOW, NOW - 2 * HOUR)
    )
    models = [Model("down", lambda *_: 1 / 0), Model("judge", mock_model)]
    runner.run_monitor(
        "performance", {"requests": make_df("requests", rows)}, store, NOW, models
    )

    replies = store.read(model_route.reply_table("performance"))
    assert values(replies, "page", "model_used", "attempts") == [
        (n, "judge", 2) for n in range(3)
    ]
    verdicts = values(
        read_results(store, "performance"), "sla_status", "avg_latency_ms"
    )
    assert verdicts == [("WARNING", n) for n in range(600)]


def test_high_volume_account_does_not_exceed_page_size_limit(store):
    attempts = [event(status=401, ip=f"2001:db8::{n}") for n in range(2000)] * 2
    audit_df = make_df("audit_events", attempts + [event("dropTable")] * 2000)
    inputs = {"audit_events": audit_df, "known_accounts": make_df("known_accounts")}
    runner.run_monitor("security", inputs, store, NOW)
    prompts = values(store.read(model_route.prompt_table("security")), "user_text")
    pages = list(map(sections, prompts))
    page_totals = [page.pop(f"## {TOTALS_TITLE}") for page in pages]
    assert all(
        sorted(total["count"] for total in totals) == [1, 2, 2000]
        for totals in page_totals
    )
    sizes = [sum(map(len, page.values())) for page in pages]
    assert sum(sizes) == 2000 + 3 and max(sizes) < ENTRIES_PER_PROMPT


def test_resumed_backfill_matches_incremental_runs(
    inputs, store, tmp_path, monkeypatch
):
    start = NOW - 20 * MINUTE
    monitors = ("security", "anomalies", "performance", "cost")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(results, "enter_runs", interrupt)
        with pytest.raises(InterruptedError):
            runner.backfill_runs(inputs, store, start, NOW - 10 * MINUTE, monitors)
    assert results.run_ledger(store).count() == 0
    ledger_df = runner.backfill_runs(inputs, store, start, NOW, monitors)

    incremental_store = Store(store.spark, str(tmp_path / "singly"))
    for run_time in MONITORS["security"].schedule.due(start, NOW):
        runner.backfill_runs(
            inputs, incremental_store, run_time - MINUTE, run_time, monitors
        )
    assert values(ledger_df) == values(results.run_ledger(incremental_store))
    assert ledger_df.count() == 4 + 2 + 2 + 1
    findings_df = results.read_stored_findings(store)
    assert_same_rows(
        findings_df.collect(), values(results.read_stored_findings(incremental_store))
    )

    page = build_dashboard_page(
        "overview", inputs.with_tables(past_findings=findings_df), NOW
    )
    assert values(page["cost"], "run_timestamp") == [NOW]
