"""Run a monitor once, backfill missed runs, or replay archived model replies."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial
from logging import getLogger
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.assistant.inference import Model
from telemark.assistant.replies import apply_reply_schema
from telemark.assistant.verdicts import with_excerpts
from telemark.functions.periods import DAY, utc
from telemark.jobs import model_route, results
from telemark.jobs.monitors import MONITORS, Monitor
from telemark.plans.stacking import union_with_label
from telemark.session import materialize, run_concurrently
from telemark.sources.store import Store
from telemark.sources.telemetry import Inputs, validate_inputs

log = getLogger(__name__)

LOGGED_REPORT_ROWS = 20


@dataclass(frozen=True)
class MonitorRun:
    """A run's detailed rule-based findings and a report of stored findings that need attention."""

    findings: DataFrame
    report: DataFrame


def run_monitor(
    name: str,
    inputs: Inputs,
    store: Store,
    as_of: datetime,
    models: Sequence[Model] = (),
) -> MonitorRun:
    """Run one of the `MONITORS` at `as_of` and store its prompt and findings.

    Without `models`, store the rule-based findings. Otherwise, store the findings from the first
    reply, or the monitor's fallback if that reply is invalid. Detailed rule-based findings are
    persisted, so rerunning with the same `as_of` reuses them without rescanning the inputs.
    """
    monitor, as_of = MONITORS[name], utc(as_of)
    get_tables = cache(
        partial(monitor.reduce, validate_inputs(inputs, monitor.reads), [as_of])
    )
    details_path = f"monitor_details/{name}/{as_of:%Y-%m-%d/%H%M%S.%f}"
    findings = store.once(details_path, lambda: monitor.detect(get_tables(), [as_of]))
    if pending_runs := _get_pending_runs(store, name, [as_of], models):
        if models:
            model_route.evaluate_runs(
                store, monitor, get_tables(), pending_runs, findings, models
            )
        else:
            run_concurrently(
                store.spark,
                call,
                [
                    partial(
                        model_route.store_prompts,
                        store,
                        name,
                        get_tables(),
                        pending_runs,
                        findings,
                    ),
                    partial(
                        _store_rule_findings, store, monitor, findings, pending_runs
                    ),
                ],
            )
            results.enter_runs(store, name, pending_runs)

    report = get_latest_report(name, store)
    for row in report.take(LOGGED_REPORT_ROWS):
        log.info("%s monitor: %s", name, row.asDict())
    return MonitorRun(findings, report)


def get_latest_report(name: str, store: Store) -> DataFrame:
    """Return a report of the monitor's stored findings that need attention."""
    monitor = MONITORS[name]
    days = (
        results.get_latest_run_day(store, name) if monitor.reports_latest_run else None
    )
    return monitor.report(
        results.read_stored_findings(store, [name], days),
        results.run_ledger(store, [name], days),
    )


def backfill_runs(
    inputs: Inputs,
    store: Store,
    after: datetime,
    until: datetime,
    monitors: Sequence[str] = tuple(MONITORS),
    models: Sequence[Model] = (),
) -> DataFrame:
    """Backfill missing scheduled runs in `(after, until]` and return the ledger rows for that range.

    With `models`, a run is pending until they have evaluated it, even if the rules already have;
    the returned rows then include `model_used` and `route`. Monitors run concurrently. Each
    evaluates one day's runs in a single job and stores them before starting the next day, so an
    interruption loses at most one daily batch per monitor.
    """
    after, until = utc(after), utc(until)
    tables = validate_inputs(
        inputs, {table for name in monitors for table in MONITORS[name].reads}
    )

    def backfill_monitor(name: str) -> None:
        monitor, start = MONITORS[name], after
        store.create(results.RESULT_TABLES[name])
        while start < until:
            scheduled_runs = monitor.schedule.due(start, min(start + DAY, until))
            if pending_runs := _get_pending_runs(store, name, scheduled_runs, models):
                batch_inputs = monitor.reduce(tables, pending_runs)
                findings = monitor.detect(batch_inputs, pending_runs)
                if models:
                    findings = materialize(findings)
                    model_route.evaluate_runs(
                        store, monitor, batch_inputs, pending_runs, findings, models
                    )
                else:
                    _store_rule_findings(store, monitor, findings, pending_runs)
                    results.enter_runs(store, name, pending_runs)
            start += DAY

    run_concurrently(store.spark, backfill_monitor, monitors)
    if models:
        model_runs = {name: store.read(results.model_ledger(name)) for name in monitors}
        ledger = union_with_label("monitor", model_runs)
    else:
        ledger = results.run_ledger(store, monitors)
    run_timestamp = F.col("run_timestamp")
    return ledger.filter(
        (run_timestamp > F.lit(after)) & (run_timestamp <= F.lit(until))
    )


def replay(name: str, inputs: Inputs, store: Store) -> DataFrame:
    """Replay the monitor's runs from `inputs["model_replies"]`, storing findings once per run.

    Previously replayed runs are skipped without reparsing replies or recomputing metrics.
    Returns the stored findings of all replayed runs.
    """
    ledger = results.replay_ledger(name)
    model_route.resume_commit(store, name, ledger)
    archived = (
        inputs["model_replies"]
        .filter(F.col("monitor") == name)
        .selectExpr(
            "run_id",
            "workspace_id",
            "run_timestamp",
            "raw_response",
            "model_name AS model_used",
        )
    )
    replies = apply_reply_schema(store.unstored(ledger, archived), name)
    if not replies.isEmpty():
        verdicts = MONITORS[name].interpret(with_excerpts(replies), inputs)
        model_route.commit_verdicts(store, name, ledger, verdicts, replies)
    return results.read_replayed_findings(store, name)


def _get_pending_runs(
    store: Store, name: str, times: Sequence[datetime], models: Sequence[Model]
) -> list[datetime]:
    model_route.resume_commit(store, name, results.model_ledger(name))
    return results.get_unfinished_runs(store, name, times, by_models=bool(models))


def _store_rule_findings(
    store: Store, monitor: Monitor, findings: DataFrame, times: Sequence[datetime]
) -> None:
    rule_findings = findings.withColumn("raw_response", F.lit(""))
    results.append_results(store, monitor.name, rule_findings, monitor.identity, times)
