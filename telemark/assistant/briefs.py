"""Prompt specifications for each monitor: task instructions and evidence sections."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.assistant.prompts import Section
from telemark.assistant.replies import REPLY_SCHEMAS
from telemark.functions.periods import format_utc
from telemark.operators import quality, security, serving, usage, workload
from telemark.operators.facts import DAILY_USAGE_AGG
from telemark.operators.serving import ENDPOINT_MODEL_KEYS
from telemark.operators.sla import STANDARD_SLA
from telemark.plans.runs import (
    RunTimestamps,
    RunSpec,
    evaluate_batched_runs,
    as_runs,
    evaluate_per_run,
)
from telemark.plans.stacking import union_by_name
from telemark.session import materialize
from telemark.sources.telemetry import Inputs

ENTRIES_PER_PROMPT = 500


@dataclass(frozen=True)
class PromptSpec:
    """A monitor's `task` instructions and its `evidence` builder.

    `evidence` builds sections from the inputs, run timestamps and rule-based findings. The rows
    of every section include a `run_timestamp` column.
    """

    monitor: str
    task: str
    evidence: Callable[[Inputs, RunTimestamps, DataFrame], list[Section]]
    page_size: int | None = ENTRIES_PER_PROMPT

    def system_text(self, run_timestamp: Column) -> Column:
        """Build a run's system prompt: the task and the response schema required for storage."""
        return F.format_string(
            "%s\nThis is the %s monitor's run of %s. Answer with one JSON object of this shape: %s",
            F.lit(self.task),
            F.lit(self.monitor),
            format_utc(run_timestamp),
            F.lit(REPLY_SCHEMAS[self.monitor].outline),
        )


def build_cost_sections(
    billing: DataFrame, as_of: datetime, per: Sequence[str] = ()
) -> list[Section]:
    """Build the five usage reports in one scan.

    Their size is bounded by top-k limits and the number of SKUs.
    """
    rollup = DAILY_USAGE_AGG(usage.get_recent_usage(billing, as_of, since=14), per)
    daily_rollup = materialize(rollup.fillna({"total_dbus": 0}))

    def build_ranked_section(
        name: str, title: str, report_fn: Callable, *name_columns: str
    ) -> Section:
        return Section(
            name,
            title,
            report_fn(daily_rollup, as_of, per=per),
            name_columns,
            "total_dbus",
        )

    daily_totals = usage.daily_usage(daily_rollup, as_of, per=per).withColumnRenamed(
        "daily_dbus", "total_dbus"
    )
    return [
        build_ranked_section(
            "current",
            "This week by SKU, product and endpoint",
            usage.usage_by_sku_endpoint,
            "sku_name",
            "billing_origin_product",
            "endpoint_name",
        ),
        build_ranked_section(
            "previous", "Last week by SKU", usage.previous_week_usage, "sku_name"
        ),
        build_ranked_section(
            "products",
            "This week by product",
            usage.usage_by_product,
            "billing_origin_product",
        ),
        build_ranked_section(
            "serving",
            "This week's serving",
            usage.serving_usage,
            "endpoint_name",
            "sku_name",
        ),
        Section("daily", "Two weeks by date", daily_totals, ("usage_date",)),
    ]


def _build_cost_evidence(
    inputs: Inputs, times: RunTimestamps, _findings: DataFrame
) -> list[Section]:
    """Build cost sections once per date. Billing has a daily grain, so same-day runs share them."""
    runs_by_date = [list(date_runs) for _, date_runs in groupby(times, datetime.date)]
    return [
        replace(
            daily_sections[0],
            rows=union_by_name(
                section.rows.withColumn("run_timestamp", F.explode(F.lit(runs)))
                for section, runs in zip(daily_sections, runs_by_date)
            ),
        )
        for daily_sections in zip(
            *(build_cost_sections(inputs["billing"], runs[0]) for runs in runs_by_date)
        )
    ]


def _build_performance_evidence(
    inputs: Inputs, times: RunTimestamps, findings: DataFrame
) -> list[Section]:
    metrics = findings.drop("sla_status", "summary", "recommendations")
    baseline = serving.compute_endpoint_baselines(inputs["requests"], times)
    return [
        Section(
            "metrics", "The last hour", metrics, ENDPOINT_MODEL_KEYS, "avg_latency_ms"
        ),
        Section("baseline", "The day before that", baseline, ("endpoint_name",)),
    ]


def _build_quality_evidence(
    inputs: Inputs, times: RunTimestamps, findings: DataFrame
) -> list[Section]:
    baseline_columns = [
        name for name in findings.columns if name.startswith("baseline_")
    ]
    assessment_columns = (
        "overall_score",
        "status",
        "drift_detected",
        "summary",
        "recommendations",
    )
    findings_with_baseline = findings.dropna("all", subset=baseline_columns)
    baseline = findings_with_baseline.select(
        "run_timestamp", "endpoint_name", *baseline_columns
    ).distinct()
    trend = evaluate_per_run(
        times, partial(quality.daily_quality, inputs["quality_rollup"])
    )
    return [
        Section(
            "signals",
            "This week",
            findings.drop(*baseline_columns, *assessment_columns),
            ENDPOINT_MODEL_KEYS,
        ),
        Section("baseline", "The week before", baseline, ("endpoint_name",)),
        Section("trend", "Two weeks by day", trend, ("endpoint_name", "day")),
    ]


def _build_query_evidence(
    inputs: Inputs, times: RunTimestamps, findings: DataFrame
) -> list[Section]:
    slowest = findings.drop(
        "position", "query_text", "priority", "optimization_suggestion"
    )
    rankings = {
        as_of: workload.compute_daily_rankings(inputs["query_history"], as_of)
        for as_of in times
    }
    patterns, failures, users = (
        evaluate_per_run(times, lambda as_of: rankings[as_of][index])
        for index in range(3)
    )
    return [
        Section("slowest", "Slowest statements", slowest, ("query_id",), "duration_ms"),
        Section(
            "patterns",
            "Heaviest patterns",
            patterns,
            ("query_pattern",),
            "total_bytes_read",
        ),
        Section(
            "failures", "Frequent failures", failures, ("query_text",), "failure_count"
        ),
        Section("users", "Heaviest users", users, ("executed_by",), "total_bytes_read"),
    ]


def _build_security_evidence(
    inputs: Inputs, times: RunTimestamps, findings: DataFrame
) -> list[Section]:
    def build_burst_section(check: security.Check) -> Section:
        alerts = findings.filter(F.col("alert_type") == check.alert_type).select(
            "run_timestamp",
            "user_name",
            *check.split_by,
            "event_count",
            "first_time",
            "last_time",
        )
        title = f"Users with {check.min_events} or more {check.events}"
        return Section(check.alert_type, title, alerts, ("user_name",), "event_count")

    def build_event_section(
        name: str, title: str, report_fn: Callable, lookback: timedelta
    ) -> Section:
        events = report_fn(
            inputs["audit_events"], times[-1], span=times[-1] - times[0] + lookback
        )
        events = events.withColumnRenamed("user_email", "user_name").distinct()

        def get_run_events(run_spec: RunSpec) -> DataFrame:
            return as_runs(run_spec).trailing_parts(
                events, "event_time", lookback, lambda df, _keys: df
            )

        run_events = evaluate_batched_runs(events, times, get_run_events).select(
            "run_timestamp", *events.columns
        )
        return Section(
            name,
            title,
            run_events,
            ("user_name", "event_id"),
            F.unix_micros("event_time"),
        )

    return [
        build_burst_section(security.FAILED_LOGINS),
        build_event_section(
            "permission_changes",
            "Permission changes",
            security.permission_changes,
            security.PERMISSION_CHANGES.span,
        ),
        build_burst_section(security.TOKEN_BURST),
        build_burst_section(security.HIGH_VOLUME),
        build_event_section(
            "sensitive_actions",
            "Deletions and secret changes",
            security.sensitive_actions,
            security.SCAN_WINDOW,
        ),
    ]


def _build_anomaly_evidence(
    _inputs: Inputs, _times: RunTimestamps, findings: DataFrame
) -> list[Section]:
    titles = {
        "cost_spike": "SKUs with unusual usage today",
        "latency_spike": "Endpoints with unusual latency",
        "error_rate_spike": "Endpoints with many errors",
        "audit_volume": "Users with very many actions",
    }
    metrics = findings.drop("severity", "description")
    abs_deviation = F.abs("deviation_pct")
    return [
        Section(
            anomaly_type,
            title,
            metrics.filter(F.col("anomaly_type") == anomaly_type),
            ("resource_name",),
            abs_deviation,
        )
        for anomaly_type, title in titles.items()
    ]


PROMPT_SPECS = {
    spec.monitor: spec
    for spec in (
        PromptSpec(
            "cost",
            "You review a platform's usage, given in billing units of about "
            f"${usage.FLAT_RATE} each. State this week's cost and its change from last week, "
            "what stands out per SKU or endpoint, and how to spend less.",
            _build_cost_evidence,
            page_size=None,
        ),
        PromptSpec(
            "performance",
            "You check serving endpoints against their limits: mean latency under "
            f"{STANDARD_SLA.avg_latency_ms} ms, 95th percentile under "
            f"{STANDARD_SLA.p95_latency_ms} ms, errors under {STANDARD_SLA.error_rate_pct}%. "
            "Call each endpoint HEALTHY, WARNING or CRITICAL, and say why.",
            _build_performance_evidence,
        ),
        PromptSpec(
            "quality",
            "You judge endpoints by their errors and by how steady their latency and output are. "
            f"Score each from 0 to 1. Under {quality.GOOD_ERROR_THRESHOLD_PCT}% errors is good, over "
            f"{quality.DEGRADED_ERROR_THRESHOLD_PCT}% is degraded, and errors or latency above "
            f"{quality.DRIFT_FACTOR} times last week's are drift.",
            _build_quality_evidence,
        ),
        PromptSpec(
            "queries",
            "You review a day's SQL workload. For each slow statement, suggest a change, estimate "
            "the dollars that it would save, and rate it HIGH, MEDIUM or LOW.",
            _build_query_evidence,
            page_size=None,
        ),
        PromptSpec(
            "security",
            "You review recent audit activity. Raise CRITICAL for an attack in progress, HIGH for "
            "what is probably hostile, MEDIUM for what needs a look, and LOW for oddities of "
            "trusted accounts.",
            _build_security_evidence,
        ),
        PromptSpec(
            "anomalies",
            "You review unusual measurements of cost, serving and audit activity. Rate each "
            "CRITICAL, HIGH, MEDIUM or LOW, and describe its likely cause and related anomalies.",
            _build_anomaly_evidence,
        ),
    )
}
