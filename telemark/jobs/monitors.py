"""Definitions of the six monitors: their input tables, schedules, and detection logic."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, time
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.assistant import verdicts
from telemark.functions.grades import severity_rank
from telemark.functions.periods import HOUR, MINUTE
from telemark.jobs.schedules import DailySchedule, IntervalSchedule
from telemark.operators import (
    anomalies,
    findings,
    quality,
    security,
    serving,
    sla,
    usage,
    workload,
)
from telemark.plans.runs import RunTimestamps, evaluate_batched_runs, evaluate_per_run
from telemark.plans.stacking import union_by_name
from telemark.session import materialize_as_table
from telemark.sources.telemetry import Inputs


@dataclass(frozen=True)
class Monitor:
    """A scheduled analysis.

    `detect` applies the rules at ascending UTC timestamps, and `identity` lists the columns that
    uniquely identify a finding within a run. `interpret` builds findings from model replies
    instead. `report` selects what needs attention from the stored findings and the ledger; if
    `reports_latest_run` is set, it receives only the latest run's day partition.

    If the evidence can span multiple prompts, `verdict_about` lists a verdict's subject and type
    columns, and `leniency` is its sort key (lower is more severe). `reduce` may add a rollup for
    the given timestamps to the inputs, shared by the rules and the evidence queries.
    """

    name: str
    reads: tuple[str, ...]
    schedule: IntervalSchedule | DailySchedule
    detect: Callable[[Inputs, RunTimestamps], DataFrame]
    identity: tuple[str, ...]
    interpret: Callable[[DataFrame, Inputs], DataFrame]
    report: Callable[[DataFrame, DataFrame], DataFrame]
    reports_latest_run: bool = True
    verdict_about: tuple[str, ...] = ()
    leniency: Callable[[], Column] = severity_rank
    reduce: Callable[[Inputs, RunTimestamps], Inputs] = lambda inputs, times: inputs


def _detect_cost_findings(inputs: Inputs, times: RunTimestamps) -> DataFrame:
    """Compute findings once per date and copy them to each run, since billing has daily granularity."""
    runs_by_date = (list(group) for _, group in groupby(times, datetime.date))
    cost_findings = union_by_name(
        usage.build_cost_findings(inputs["billing"], run_times[0]).withColumn(
            "run_timestamp", F.explode(F.lit(run_times))
        )
        for run_times in runs_by_date
    )
    recommendation_rules = {
        "Find out whether the rise in usage is intended.": F.col("alert")
    }
    return cost_findings.withColumn(
        "recommendations", _build_recommendations(recommendation_rules)
    )


def _detect_performance_findings(inputs: Inputs, times: RunTimestamps) -> DataFrame:
    requests = inputs["requests"]
    metrics = evaluate_batched_runs(
        requests, times, lambda runs: serving.compute_endpoint_metrics(requests, runs)
    )
    summary = F.format_string(
        "%d of %d requests failed; mean latency %s ms.",
        "error_count",
        "request_count",
        F.round("avg_latency_ms").cast("bigint"),
    )
    recommendation_rules = {
        "Break the errors down by status code.": F.col("sla_status") == "CRITICAL",
        "Add capacity or shorten the requests.": F.col("sla_status") == "WARNING",
    }
    return sla.with_sla_status(metrics).withColumns(
        {
            "summary": summary,
            "recommendations": _build_recommendations(recommendation_rules),
        }
    )


def _with_quality_rollup(inputs: Inputs, times: RunTimestamps) -> Inputs:
    rollup = materialize_as_table(
        quality.build_quality_rollup(inputs["requests"], times)
    )
    return {**inputs, "quality_rollup": rollup}


def _detect_quality_findings(inputs: Inputs, times: RunTimestamps) -> DataFrame:
    def build_findings(as_of: datetime) -> DataFrame:
        signals = quality.quality_signals(inputs["quality_rollup"], as_of)
        baseline = quality.quality_baseline(inputs["quality_rollup"], as_of)
        return quality.build_quality_findings(signals, baseline)

    summary = F.format_string(
        "Quality is %s, with %.2f%% errors.", "status", "error_rate_pct"
    )
    recommendation_rules = {
        "Fix the most frequent error.": F.col("status") == "degraded",
        "Review what changed since last week.": F.col("drift_detected"),
    }
    return evaluate_per_run(times, build_findings).withColumns(
        {
            "summary": summary,
            "recommendations": _build_recommendations(recommendation_rules),
        }
    )


def _detect_query_findings(inputs: Inputs, times: RunTimestamps) -> DataFrame:
    def build_findings(as_of: datetime) -> DataFrame:
        return workload.build_query_findings(
            workload.get_expensive_queries(inputs["query_history"], as_of)
        )

    return evaluate_per_run(times, build_findings)


def _detect_security_findings(inputs: Inputs, times: RunTimestamps) -> DataFrame:
    events = inputs["audit_events"]
    known_accounts = inputs["known_accounts"]
    return evaluate_batched_runs(
        events,
        times,
        lambda runs: security.build_security_alerts(events, runs, known_accounts),
    )


def _detect_anomaly_findings(inputs: Inputs, times: RunTimestamps) -> DataFrame:
    tables = inputs["billing"], inputs["requests"], inputs["audit_events"]
    detected = evaluate_batched_runs(
        tables[0], times, lambda runs: anomalies.detect_all_anomalies(*tables, runs)
    )
    return anomalies.with_description(detected)


def _build_recommendations(rules: dict[str, Column]) -> Column:
    """Build a JSON array of the recommendations whose conditions are true."""
    applicable = (F.when(condition, text) for text, condition in rules.items())
    return F.to_json(F.array_compact(F.array(*applicable)))


MONITORS = {
    monitor.name: monitor
    for monitor in (
        Monitor(
            "cost",
            reads=("billing",),
            schedule=IntervalSchedule(HOUR),
            detect=_detect_cost_findings,
            identity=("analysis_type", "agent_name"),
            interpret=lambda replies, inputs: verdicts.build_cost_verdicts(replies),
            report=lambda stored, ledger: findings.get_latest_cost_summary(stored),
            reports_latest_run=False,
        ),
        Monitor(
            "performance",
            reads=("requests",),
            schedule=IntervalSchedule(15 * MINUTE),
            detect=_detect_performance_findings,
            identity=serving.ENDPOINT_MODEL_KEYS,
            interpret=lambda replies, inputs: verdicts.build_performance_verdicts(
                replies, inputs["requests"]
            ),
            report=findings.open_sla_violations,
            verdict_about=("endpoint_name",),
            leniency=lambda: severity_rank(
                "sla_status", ("CRITICAL", "WARNING", "HEALTHY")
            ),
        ),
        Monitor(
            "quality",
            reads=("requests",),
            schedule=DailySchedule(time(8)),
            detect=_detect_quality_findings,
            identity=serving.ENDPOINT_MODEL_KEYS,
            interpret=lambda replies, inputs: verdicts.build_quality_verdicts(
                replies, inputs["requests"]
            ),
            report=findings.drifting_endpoints,
            verdict_about=("endpoint_name",),
            leniency=lambda: F.col("overall_score"),
            reduce=_with_quality_rollup,
        ),
        Monitor(
            "queries",
            reads=("query_history",),
            schedule=DailySchedule(time(6)),
            detect=_detect_query_findings,
            identity=("position",),
            interpret=lambda replies, inputs: verdicts.build_query_verdicts(
                replies, inputs["query_history"]
            ),
            report=lambda stored, ledger: findings.get_latest_run_findings(
                stored, "queries", ledger
            ),
        ),
        Monitor(
            "security",
            reads=("audit_events", "known_accounts"),
            schedule=IntervalSchedule(5 * MINUTE),
            detect=_detect_security_findings,
            identity=("alert_type", "user_name", *security.GROUPING_COLUMNS),
            interpret=lambda replies, inputs: verdicts.build_security_verdicts(
                replies, inputs["audit_events"]
            ),
            report=findings.urgent_security_alerts,
            verdict_about=("user_name", "alert_type"),
        ),
        Monitor(
            "anomalies",
            reads=("billing", "requests", "audit_events"),
            schedule=IntervalSchedule(10 * MINUTE),
            detect=_detect_anomaly_findings,
            identity=("anomaly_type", "resource_name", "hour_start", "action_name"),
            interpret=lambda replies, inputs: verdicts.build_anomaly_verdicts(
                replies, inputs["billing"], inputs["requests"]
            ),
            report=findings.latest_anomaly_counts,
            verdict_about=("resource_name", "anomaly_type"),
        ),
    )
}
