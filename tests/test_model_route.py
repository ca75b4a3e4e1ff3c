"""Tests for verdicts across pagination, replays and interruptions, using mock models."""

import json
from collections import Counter

import pytest

from telemark.assistant.inference import Model
from telemark.assistant.prompts import TOTALS_TITLE
from telemark.functions.periods import DAY, HOUR, MINUTE
from telemark.jobs import model_route, results, runner
from telemark.jobs.monitors import MONITORS
from telemark.sources.store import Store
from tests.support import (
    NOW,
    TODAY,
    event,
    make_df,
    request,
    query_history_row,
    usage_row,
    values,
)


def sections(prompt: str) -> dict[str, list]:
    """Parse a prompt into a mapping of section title to entries."""
    lines = prompt.split("\n")
    return {
        title[3:]: json.loads(entries)
        for title, entries in zip(lines[::3], lines[1::3])
    }


def grade_deletions(_system_text, user_text, *_settings):
    """Rate ten or more deletions per user as critical; return non-JSON for pages with `garbler`."""
    if "garbler" in user_text:
        return "I am not sure."
    page = sections(user_text)
    title = "Deletions and secret changes"
    counts = Counter(entry["user_name"] for entry in page[title])
    for total in page.get(TOTALS_TITLE, []):
        if total["section"] == title:
            counts[total["name"]] = total["count"]
    return json.dumps(
        {
            "alerts": [
                {
                    "user_name": user,
                    "severity": "CRITICAL" if count >= 10 else "HIGH",
                    "description": count,
                }
                for user, count in counts.items()
            ]
        }
    )


def run_security_scan(store, events) -> list:
    inputs = {
        "audit_events": make_df("audit_events", events),
        "known_accounts": make_df("known_accounts"),
    }
    runner.run_monitor(
        "security", inputs, store, NOW, [Model("grader", grade_deletions)]
    )
    stored_df = store.read(results.RESULT_TABLES["security"])
    return values(stored_df, "user_name", "severity", "description")


def make_deletion_events(user: str, count: int) -> list[dict]:
    return [event("dropTable", user=user) for _ in range(count)]


def make_grant_events(count: int) -> list[dict]:
    return [event("grantPermission", user=f"user{number}") for number in range(count)]


@pytest.mark.parametrize("others", [100, 5000])
def test_mass_deletion_yields_one_critical_alert_at_any_event_volume(store, others):
    assert run_security_scan(
        store, make_deletion_events("eve", 12) + make_grant_events(others)
    ) == [("eve", "CRITICAL", "12")]


def test_alerts_are_deduplicated_across_pages_and_invalid_replies_are_isolated(store):
    events = (
        make_deletion_events("eve", 1200)
        + make_deletion_events("bob", 3)
        + make_deletion_events("garbler", 600)
        + make_grant_events(900)
    )
    assert run_security_scan(store, events) == [
        ("bob", "HIGH", "3"),
        ("eve", "CRITICAL", "1200"),
        ("system", "MEDIUM", "I am not sure."),
    ]
    assert values(store.read(results.model_ledger("security"))) == [
        (NOW, "grader", "mixed", 3)
    ]


def test_rule_fallback_applies_only_to_endpoints_on_failed_page(store):
    def mock_model(_system_text, user_text, *_settings):
        items = [
            row | {"status": "WARNING"} for row in sections(user_text)["The last hour"]
        ]
        return (
            "Pardon?" if '"e7"' in user_text else json.dumps({"endpoint_health": items})
        )

    inputs = {
        "requests": make_df(
            "requests", (request(endpoint=f"e{n}") for n in range(1200))
        )
    }
    runner.run_monitor("performance", inputs, store, NOW, [Model("judge", mock_model)])
    prompts = values(store.read(model_route.prompt_table("performance")), "user_text")
    (failed_page,) = (prompt for prompt in prompts if '"e7"' in prompt)
    stored = values(
        store.read(results.RESULT_TABLES["performance"]), "endpoint_name", "sla_status"
    )
    assert len(prompts) == 3
    assert stored == sorted(
        (f"e{n}", "HEALTHY" if f'"e{n}"' in failed_page else "WARNING")
        for n in range(1200)
    )


def test_anomalies_for_same_resource_are_on_same_page(store):
    history = [(4, 90), (3, 110), (1, 900)]
    rows = [
        request(NOW - age * HOUR, f"e{n}", ms, 500)
        for n in range(400)
        for age, ms in history
    ]
    inputs = {name: make_df(name) for name in ("billing", "audit_events")}
    runner.run_monitor(
        "anomalies", inputs | {"requests": make_df("requests", rows * 5)}, store, NOW
    )
    pages = list(
        map(
            sections,
            values(store.read(model_route.prompt_table("anomalies")), "user_text"),
        )
    )
    assert len(pages) == 2
    for _, slow, failing, _ in (page.values() for page in pages):
        assert {row["resource_name"] for row in slow} == {
            row["resource_name"] for row in failing
        }


def test_model_backfill_after_rule_backfill_runs_inference_once(store):
    inputs = {
        "requests": make_df(
            "requests", [request(NOW - 20 * MINUTE, model=m) for m in "ab"]
        )
    }
    reply = json.dumps(
        {"endpoint_health": [{"endpoint_name": "chat", "status": "WARNING"}]}
    )
    flaky = Model(
        "moody", lambda system_text, *_: reply if "22:00 UTC" in system_text else "No."
    )

    def backfill(*models):
        return runner.backfill_runs(
            inputs, store, NOW - 45 * MINUTE, NOW, ["performance"], models
        )

    assert values(backfill(), "row_count") == [0, 2, 2]
    for model in (flaky, Model("other", lambda *_: "{}")):
        assert values(backfill(model).drop("monitor")) == [
            (NOW - 30 * MINUTE, "moody", "fallback", 0),
            (NOW - 15 * MINUTE, "moody", "fallback", 2),
            (NOW, "moody", "reply", 1),
        ]
    assert values(backfill(), "row_count") == [0, 1, 2]
    assert values(results.read_stored_findings(store), "sla_status") == [
        "HEALTHY",
        "HEALTHY",
        "WARNING",
    ]


def make_fallback_inputs(monitor: str, names: str) -> dict:
    """Build one run with no reply, plus rows per name that trigger every monitor's fallback."""
    run = {"run_id": 1, "monitor": monitor, "workspace_id": "w1", "run_timestamp": NOW}
    tables = {
        "model_replies": [run],
        "requests": [request(endpoint=name) for name in names] * 10,
        "billing": [
            usage_row(TODAY - age * DAY, units, name)
            for name in names
            for age, units in enumerate((90, 9, 11))
        ],
        "query_history": [
            query_history_row(name, duration=200 - ord(name), statement_id=name)
            for name in names
        ],
        "audit_events": [event("dropTable", user=name) for name in names],
    }
    return {name: make_df(name, rows) for name, rows in tables.items()}


@pytest.mark.parametrize("monitor", MONITORS)
def test_late_arriving_rows_do_not_affect_resumed_or_completed_replay(
    store, monkeypatch, monitor
):
    append_new = Store.append_new

    def fail_after_one_row(self, table, rows, days=None):
        append_new(self, table, rows.sort("position").limit(1), days)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Store, "append_new", fail_after_one_row)
        with pytest.raises(InterruptedError):
            runner.replay(monitor, make_fallback_inputs(monitor, "bc"), store)
    late_inputs = make_fallback_inputs(monitor, "abc")
    resumed_rows = values(runner.replay(monitor, late_inputs, store))
    # A completed replay does not read the telemetry tables, so they can be omitted.
    assert (
        values(
            runner.replay(
                monitor, {"model_replies": late_inputs["model_replies"]}, store
            )
        )
        == resumed_rows
    )

    column, expected = {
        "cost": ("agent_name", ["ALL"]),
        "security": ("user_name", ["system"]),
        "queries": ("query_id", ["b", "c"]),
        "anomalies": ("resource_name", ["b", "c"]),
    }.get(monitor, ("endpoint_name", ["b", "c"]))
    assert values(store.read(results.RESULT_TABLES[monitor]), column) == expected
    assert len(resumed_rows) == len(expected)
