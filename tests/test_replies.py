"""Test the conversion of model replies to result rows against a per-run Python reference.

All replies in this module are synthetic, and many are intentionally malformed.
"""

import json
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from telemark.assistant import verdicts
from telemark.assistant.replies import REPLY_SCHEMAS, parse_replies, apply_reply_schema
from telemark.functions import actions
from telemark.functions.periods import DAY, HOUR, MINUTE, WEEK
from telemark.jobs import results, runner
from telemark.plans import runs
from telemark.sources.schemas import FINDING_COLUMNS
from telemark.sources.telemetry import Telemetry, table_path
from tests.support import NOW, assert_same_rows, make_df, values


def make_replies_df(*texts):
    rows = (
        {"run_id": n, "run_timestamp": NOW, "raw_response": t}
        for n, t in enumerate(texts)
    )
    return make_df("model_replies", rows)


def test_parse_replies_requires_single_strict_json_object():
    cases = [
        (' \n{"summary": "a\\"\\u00e9"}\r\n', "none", True, 'a"é'),
        (
            '```sql\nSELECT 1\n``` then ```json{"summary": "b"}``` done',
            "json",
            True,
            "b",
        ),
        ('see\n```\n{"summary": 7}', "bare", True, None),
        (
            '{"summary": "first", "summary": "last", "x": {"k": 1, "k": 2}}',
            "none",
            True,
            "last",
        ),
        ('```JSON\n{"summary": "c"}\n```', "bare", False, None),
        ('{"summary": "d"} Ask for more.', "none", False, None),
        ('{"summary": "d"},0]', "none", False, None),
        ('{"summary": "d"}{}', "none", False, None),
        ('[{"summary": "e"}]', "none", False, None),
        ("{'summary': 'f'}", "none", False, None),
        ('{"summary": "g", "n": NaN}', "none", False, None),
        ('{"summary": "h",}', "none", False, None),
        ('```json\n{"summary": "cut', "json", False, None),
        ("null", "none", False, None),
        ("", "none", False, None),
        (None, "none", False, None),
    ]
    parsed_df = parse_replies(make_replies_df(*(case[0] for case in cases)))
    actual = parsed_df.select("run_id", "fence", "parse_ok", "summary").collect()
    assert_same_rows(actual, [(n, *case[1:]) for n, case in enumerate(cases)])


def test_single_invalid_value_rejects_entire_reply():
    valid_replies = [
        "{}",
        '{"total_cost": "12.5", "cost_change_pct": -1e2, "findings": null, "other": [null]}',
        '{"total_cost": "lots", "total_cost": 3, "findings": "x", "findings": [{}]}',
    ]
    invalid_replies = [
        '{"total_cost": "$1,200"}',
        '{"total_cost": ""}',
        '{"total_cost": "12d"}',
        '{"total_cost": "NaN"}',
        '{"total_cost": true}',
        '{"total_cost": [1]}',
        '{"findings": [{"name": "a"}, "b"]}',
        '{"findings": [{"name": "a"}, null]}',
        '{"findings": {"name": "a"}}',
        '{"findings": "[{}]"}',
    ]
    parsed_df = apply_reply_schema(
        make_replies_df(*valid_replies, *invalid_replies), "cost"
    )
    assert values(parsed_df.filter("reply IS NOT NULL"), "run_id") == list(
        range(len(valid_replies))
    )


def test_mismatched_types_in_text_fields_are_serialized_as_json():
    reply = {
        "summary": {"b": 1, "a": [True]},
        "recommendations": "rest",
        "findings": [{"name": 7}],
    }
    result = verdicts.build_cost_verdicts(
        apply_reply_schema(make_replies_df(json.dumps(reply)), "cost")
    )
    assert values(result, "position", "agent_name", "summary", "recommendations") == [
        (0, "ALL", '{"b":1,"a":[true]}', '"rest"'),
        (1, "7", "", ""),
    ]


@pytest.fixture(params=["few runs", "crowded runs"])
def either_plan(request, monkeypatch):
    """Run the test with both the default plan and the plan used for much larger archives."""
    if request.param == "crowded runs":
        monkeypatch.setattr(runs, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(runs, "DENSE_OVERLAP", 0)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("monitor", REPLY_SCHEMAS)
def test_replay_matches_per_run_reference(
    spark, store, dirty_folder, workspaces, monitor
):
    expected = []
    for run in pq.read_table(table_path(dirty_folder, "model_replies")).to_pylist():
        if run["monitor"] == monitor:
            reference = SingleRunResults(run, workspaces[run["workspace_id"]])
            rows = getattr(reference, monitor)()
            start = 0 if monitor == "cost" else 1
            expected += [
                (run["run_id"], pos, *row) for pos, row in enumerate(rows, start)
            ]

    result = runner.replay(monitor, Telemetry.in_folder(spark, dirty_folder), store)
    rows = [row.asDict() for row in result.collect()]
    for row in rows:
        if row.get("recommendations"):
            row["recommendations"] = json.dumps(
                json.loads(row["recommendations"]), sort_keys=True
            )
    columns = ("run_id", "position", *FINDING_COLUMNS[monitor])
    assert_same_rows(([row[name] for name in columns] for row in rows), expected)
    assert store.read(results.RESULT_TABLES[monitor]).count() == len(expected)


def test_replay_is_idempotent(store):
    reply_json = json.dumps({"findings": [{"name": "a"}, {"name": "a"}]})
    replies_df = make_replies_df(reply_json, reply_json, "prose").fillna(
        {"monitor": "cost"}
    )
    for _ in range(2):
        runner.replay("cost", {"model_replies": replies_df}, store)
    stored_df = store.read(results.RESULT_TABLES["cost"])
    assert Counter(values(stored_df, "analysis_type", "raw_response")) == {
        ("weekly_summary", reply_json): 2,
        ("agent_finding", ""): 4,
        ("raw_analysis", "prose"): 1,
    }


@pytest.fixture(scope="module")
def workspaces(dirty_folder):
    """Return the telemetry rows grouped by workspace and table."""
    rows = defaultdict(lambda: defaultdict(list))
    for table in ("billing", "requests", "query_history", "audit_events"):
        for row in pq.read_table(table_path(dirty_folder, table)).to_pylist():
            rows[row["workspace_id"]][table].append(row)
    return rows


def validate_payload(payload, schema):
    """Return the payload with nulls dropped and numeric fields cast; raise on a schema mismatch."""
    fields = {key: item for key, item in payload.items() if item is not None}
    for name in fields.keys() & set(schema.numbers):
        fields[name] = float(fields[name])
    for name, item_schema in schema.lists.items():
        fields[name] = [
            validate_payload(item, item_schema)
            for item in list.copy(fields.get(name, []))
        ]
    return fields


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def nulls_last_key(*sort_values):
    return [(value is None, value) for value in sort_values]


def compute_error_rate(requests, scale):
    errors = sum((row["status_code"] or 0) >= 400 for row in requests)
    return float(
        (Decimal(errors) / len(requests)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    )


def get_latencies(requests):
    return [row["latency_ms"] for row in requests if row["latency_ms"] is not None]


class SingleRunResults:
    """Reference implementation that computes each monitor's expected rows for one archived run."""

    def __init__(self, run, tables):
        self.time = run["run_timestamp"]
        self.text = run["raw_response"] or ""
        self.tables = tables
        fence = next(
            (marker for marker in ("```json", "```") if marker in self.text), None
        )
        payload = (
            self.text.partition(fence)[2].partition("```")[0] if fence else self.text
        )
        try:
            self.reply = validate_payload(
                json.loads(payload), REPLY_SCHEMAS[run["monitor"]]
            )
            self.advice = json.dumps(
                self.reply.get("recommendations", []), sort_keys=True
            )
        except (ValueError, TypeError, AttributeError):
            self.reply = None

    def within(self, table, lookback, time_col="event_time"):
        rows = self.tables[table]
        return [
            r
            for r in rows
            if r[time_col] and self.time - lookback <= r[time_col] <= self.time
        ]

    def by_model(self, lookback):
        requests = self.within("requests", lookback)
        return group_by_key(
            requests, lambda row: (row["endpoint_name"], row["destination_name"])
        )

    def cost(self):
        if self.reply is None:
            yield "raw_analysis", "ALL", self.text[:500] or "No response", 0.0, 0.0, ""
            return
        metrics = (
            self.reply.get(name, 0.0) for name in ("total_cost", "cost_change_pct")
        )
        yield "weekly_summary", "ALL", self.reply.get(
            "summary", ""
        ), *metrics, self.advice
        for item in self.reply["findings"]:
            names = [item[key] for key in ("name", "agent_name") if key in item]
            yield "agent_finding", [*names, "unknown"][0], item.get(
                "finding", ""
            ), 0.0, 0.0, ""

    def performance(self):
        groups = []
        for (endpoint, model), rows in self.by_model(HOUR).items():
            latencies = get_latencies(rows)
            mean = statistics.fmean(latencies) if latencies else None
            p95 = float(np.percentile(latencies, 95)) if latencies else None
            sort_key = nulls_last_key(-mean if latencies else None, endpoint, model)
            groups.append(
                (sort_key, (endpoint, mean, p95, compute_error_rate(rows, 4)))
            )
        groups = [metrics for _, metrics in sorted(groups)]
        if self.reply is None:
            for endpoint, mean, p95, error_rate in groups:
                is_slow = (mean or 0) > 1000
                status = (
                    "CRITICAL"
                    if error_rate > 0.05
                    else "WARNING" if is_slow else "HEALTHY"
                )
                yield endpoint, mean, p95, error_rate, status, self.text[
                    :500
                ] or "No response", ""
            return
        slowest = {metrics[0]: metrics for metrics in reversed(groups)}
        for item in self.reply["endpoint_health"]:
            item = {
                "endpoint_name": "unknown",
                "status": "UNKNOWN",
                "details": "",
            } | item
            metrics = slowest.get(
                item["endpoint_name"], (item["endpoint_name"], 0.0, 0.0, 0.0)
            )
            yield *metrics, item["status"], item["details"], self.advice

    def quality(self):
        if self.reply is None:
            groups = self.by_model(WEEK)
            for group_key in sorted(
                groups, key=lambda group_key: nulls_last_key(*group_key)
            ):
                if len(groups[group_key]) >= 10:
                    score = 1 - compute_error_rate(groups[group_key], 6)
                    yield group_key[0], score, False, self.text[
                        :500
                    ] or "No response", ""
            return
        drifting = {alert.get("endpoint_name") for alert in self.reply["drift_alerts"]}
        for item in self.reply["quality_report"]:
            item = {
                "endpoint_name": "unknown",
                "overall_score": 0.0,
                "status": "",
            } | item
            name = item["endpoint_name"]
            summary = item.get("notes", item["status"])
            yield name, item["overall_score"], name in drifting, summary, self.advice

    def queries(self):
        if self.reply is None:
            finished = [
                (
                    -row["total_duration_ms"],
                    row["statement_id"],
                    row["statement_text"] or "",
                )
                for row in self.within("query_history", DAY, "start_time")
                if row["execution_status"] == "FINISHED"
                and (row["total_duration_ms"] or 0) > 0
            ]
            for neg_duration, statement_id, text in sorted(finished)[:5]:
                yield statement_id, text[:500], 0.0, float(-neg_duration), self.text[
                    :500
                ], "HIGH"
            return
        for item in self.reply["optimizations"]:
            item = defaultdict(str, {"priority": "MEDIUM"} | item)
            savings = item["estimated_savings"]
            yield (
                item.get("query_id", item["statement_id"]),
                item["query_text"][:500],
                float(savings) if type(savings) in (int, float) else 0.0,
                0.0,
                item["suggestion"],
                item["priority"],
            )

    def security(self):
        if self.reply is not None:
            for item in self.reply["alerts"]:
                item = defaultdict(
                    str, {"severity": "LOW", "alert_type": "unknown"} | item
                )
                yield [item[name] for name in FINDING_COLUMNS["security"]]
            return
        failures = Counter()
        volume = Counter()
        sensitive = False
        for row in self.within("audit_events", 30 * MINUTE):
            user = (row["user_identity"] or {}).get("email")
            action = row["action_name"]
            failed = ((row["response"] or {}).get("status_code") or 0) >= 400
            failures[user, row["source_ip_address"]] += (
                failed and action in actions.LOGIN_ACTIONS
            )
            volume[user, action, row["service_name"]] += 1
            sensitive |= action in actions.DELETION_ACTIONS
            sensitive |= (
                action in actions.SECRET_ACTIONS and row["service_name"] == "secrets"
            )
        if (
            sensitive
            or max(failures.values(), default=0) >= 2
            or max([0, *volume.values()]) >= 50
        ):
            description = self.text[:500] or "Scan completed"
            yield "MEDIUM", "security_scan", "system", description, "Review audit logs manually"

    def anomalies(self):
        if self.reply is not None:
            defaults = ("unknown", "unknown", "LOW", "", 0.0, 0.0, 0.0)
            for item in self.reply["anomalies"]:
                yield list(map(item.get, FINDING_COLUMNS["anomalies"], defaults))
            return
        today = self.time.date()
        series = defaultdict(Counter)
        for row in self.tables["billing"]:
            day = row["usage_date"]
            quantity = row["usage_quantity"]
            if day and quantity is not None and today - 14 * DAY <= day <= today:
                series["cost", row["sku_name"]][day] += quantity
        hourly_requests = group_by_key(
            self.within("requests", 2 * DAY),
            lambda row: (
                row["endpoint_name"],
                row["event_time"].timestamp() // 3600 * 3600,
            ),
        )
        for (endpoint, hour), rows in hourly_requests.items():
            if len(rows) >= 5 and get_latencies(rows):
                series["latency", endpoint][hour] = statistics.fmean(
                    get_latencies(rows)
                )

        baseline_cutoffs = {
            "cost": today,
            "latency": (self.time - 2 * HOUR).timestamp(),
        }
        for metric, resource in sorted(key for key in series if key[1] is not None):
            points = sorted(
                (ts, float(value)) for ts, value in series[metric, resource].items()
            )
            baseline = [value for ts, value in points if ts < baseline_cutoffs[metric]]
            for _, value in points[len(baseline) :] if len(set(baseline)) > 1 else ():
                mean = statistics.fmean(baseline)
                z = (value - mean) / statistics.stdev(baseline)
                if abs(z) > 2:
                    yield (
                        f"{metric}_spike",
                        resource,
                        "HIGH" if abs(z) > 3 else "MEDIUM",
                        f"{metric.title()} anomaly: z-score={z:.2f}",
                        value,
                        mean,
                        100 * (value - mean) / mean if mean else None,
                    )
