"""Result tables, ledgers of completed runs, and one-time store initialization."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from logging import getLogger

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.periods import from_micros, utc
from telemark.plans.runs import MultiRun
from telemark.plans.stacking import union_by_name, union_with_label
from telemark.session import materialize, run_concurrently
from telemark.sources.schemas import FINDING_COLUMNS, INPUT_COLUMNS, Columns
from telemark.sources.store import Days, Store, Table
from telemark.sources.telemetry import Inputs, MissingInputError

log = getLogger(__name__)

REQUIRED_INPUTS = (
    "billing",
    "requests",
    "query_history",
    "audit_events",
    "quality_scores",
    "qa_pairs",
)
# Unique key for rows derived from model replies.
REPLY_ROW_KEY = ("run_id", "position")

_MODEL_OUTCOME_COLUMNS = {"model_used": "string", "route": "string"}
_RESULT_TABLE_NAMES = {
    "cost": "cost_analysis_results",
    "performance": "performance_results",
    "quality": "quality_results",
    "queries": "query_optimization_results",
    "security": "security_results",
    "anomalies": "anomaly_results",
}
RESULT_TABLES = {
    monitor: Table(
        name,
        {
            "run_timestamp": "timestamp",
            **FINDING_COLUMNS[monitor],
            "raw_response": "string",
            "finding_id": "bigint",
        },
        key=("run_timestamp", "finding_id"),
        dated_by="run_timestamp",
    )
    for monitor, name in _RESULT_TABLE_NAMES.items()
}
CHAT_HISTORY = Table(
    "chat_history",
    {
        "message_id": "bigint",
        "timestamp": "timestamp",
        "session_id": "string",
        "user_message": "string",
        "assistant_response": "string",
        "model_used": "string",
    },
    key=("message_id",),
    dated_by="timestamp",
)


def count_table_rows(tables: Inputs) -> DataFrame:
    """Return the row count of each table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def create_result_tables(store: Store) -> list[Table]:
    """Create any missing result tables and return all seven table definitions."""
    tables = [*RESULT_TABLES.values(), CHAT_HISTORY]
    run_concurrently(store.spark, store.create, tables)
    return tables


def create_result_views(store: Store, namespace: str) -> None:
    """Register the result tables as catalog views for SQL users and dashboards."""
    for table in create_result_tables(store):
        escaped_path = store.path(table).replace("`", "``")
        store.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {namespace}.{table.name} "
            f"AS SELECT {', '.join(table.columns)} FROM parquet.`{escaped_path}`"
        )


def initialize_store(
    inputs: Inputs, store: Store, *, allow_empty: bool = False
) -> DataFrame:
    """Validate the required inputs, create the result tables, and report each table's row count.

    Raises `MissingInputError` listing any missing or empty inputs. With `allow_empty`, empty
    inputs are instead reported with `ok` set to false.
    """
    input_dfs = run_concurrently(
        store.spark, lambda name: _opened(inputs, name), REQUIRED_INPUTS
    )
    required = dict(zip(REQUIRED_INPUTS, input_dfs))
    if missing := [name for name, df in required.items() if df is None]:
        raise MissingInputError(f"Input tables not found: {', '.join(missing)}")

    input_counts = materialize(count_table_rows(required)).withColumn(
        "ok", F.col("row_count") > 0
    )
    if empty := [row.table_name for row in input_counts.filter(~F.col("ok")).collect()]:
        if not allow_empty:
            raise MissingInputError(f"Input tables without rows: {', '.join(empty)}")
        log.warning("Input tables without rows: %s", ", ".join(empty))

    result_dfs = {
        table.name: store.read(table) for table in create_result_tables(store)
    }
    result_counts = count_table_rows(result_dfs).withColumn("ok", F.lit(True))
    report = union_with_label("role", {"input": input_counts, "result": result_counts})
    return report.select("table_name", "role", "row_count", "ok")


def append_results(
    store: Store,
    monitor: str,
    rows: DataFrame,
    identity: Sequence[str],
    times: Sequence[datetime] | None = None,
    *,
    by_models: bool = False,
) -> None:
    """Append findings to the monitor's table. `identity` is a finding's unique key within a run.

    Finding IDs are deterministic hashes, so retries skip rows that were already written.
    Passing the runs' `times` limits the duplicate check to their day partitions.
    """
    table = RESULT_TABLES[monitor]
    findings = rows.withColumn(
        "finding_id", _compute_finding_id(monitor, identity, by_models)
    )
    store.append_new(
        table, findings, None if times is None else get_day_partitions(times)
    )
    store.create(table)


def enter_runs(store: Store, monitor: str, times: Sequence[datetime]) -> None:
    """Record rule-based runs as completed, with their stored finding counts (including zero)."""
    days = get_day_partitions(times)
    findings = store.read(RESULT_TABLES[monitor], days).select(
        "run_timestamp", "finding_id"
    )
    due_runs = MultiRun.at(store.spark, times).table
    runs = (
        union_by_name([findings.filter(_is_rule_finding()), due_runs])
        .groupBy("run_timestamp")
        .agg(
            F.count("finding_id").alias("row_count"),
            F.bool_or(F.isnull("finding_id")).alias("is_due"),
        )
    )
    store.append_new(_rule_ledger(monitor), runs.filter("is_due"), days)


def get_unfinished_runs(
    store: Store, monitor: str, times: Sequence[datetime], *, by_models: bool = False
) -> list[datetime]:
    """Return the `times` with no completed run. With `by_models`, only model-based runs count."""
    days = get_day_partitions(times)
    completed_times = set()
    for ledger in [model_ledger(monitor)] if by_models else _get_ledger_tables(monitor):
        if store.days(ledger) & days:
            recorded_runs = store.read(ledger, days).select(
                F.unix_micros("run_timestamp")
            )
            completed_times.update(
                from_micros(row[0]) for row in recorded_runs.collect()
            )
    return [time for time in map(utc, times) if time not in completed_times]


def get_latest_run_day(store: Store, monitor: str) -> Days:
    """Return a list with the day of the latest completed run, or an empty list if there is none."""
    return sorted(
        day for ledger in _get_ledger_tables(monitor) for day in store.days(ledger)
    )[-1:]


def run_ledger(
    store: Store,
    monitors: Iterable[str] = tuple(RESULT_TABLES),
    days: Days | None = None,
) -> DataFrame:
    """Return one row per completed run with its finding count, preferring model ledger entries."""

    def read_runs(name: str) -> DataFrame:
        rule_runs = store.read(_rule_ledger(name), days)
        if not store.exists(model_ledger(name)):
            return rule_runs
        model_runs = store.read(model_ledger(name), days).select(*rule_runs.columns)
        return rule_runs.join(model_runs, "run_timestamp", "left_anti").union(
            model_runs
        )

    return union_with_label("monitor", {name: read_runs(name) for name in monitors})


def read_stored_findings(
    store: Store,
    monitors: Iterable[str] = tuple(RESULT_TABLES),
    days: Days | None = None,
) -> DataFrame:
    """Union the monitors' result tables into the schema used by reports and dashboards.

    Model-based findings supersede rule-based findings from the same run.
    """

    def read_current_findings(name: str) -> DataFrame:
        findings = store.read(RESULT_TABLES[name], days)
        if not store.exists(model_ledger(name)):
            return findings
        model_runs = store.read(model_ledger(name), days).selectExpr(
            "run_timestamp AS judged_run"
        )
        is_superseded = (
            F.col("run_timestamp") == F.col("judged_run")
        ) & _is_rule_finding()
        return findings.join(model_runs, is_superseded, "left_anti")

    all_findings = union_with_label(
        "monitor", {name: read_current_findings(name) for name in monitors}
    )
    return all_findings.selectExpr(
        *(
            (
                name
                if name in all_findings.columns
                else f"CAST(NULL AS {data_type}) AS {name}"
            )
            for name, data_type in INPUT_COLUMNS["past_findings"].items()
        )
    )


def read_replayed_findings(store: Store, monitor: str) -> DataFrame:
    """Read the stored findings of the monitor's replayed runs, with their `run_id` and `position`."""
    positions = F.explode(F.sequence(F.lit(0), F.col("row_count").cast("int")))
    run_positions = store.read(replay_ledger(monitor)).withColumn("position", positions)
    ids = run_positions.withColumn(
        "finding_id", _compute_finding_id(monitor, REPLY_ROW_KEY, by_models=True)
    )
    table = RESULT_TABLES[monitor]
    return ids.join(store.read(table), list(table.key)).select(
        *REPLY_ROW_KEY, *FINDING_COLUMNS[monitor], "run_timestamp", "raw_response"
    )


def model_ledger(monitor: str) -> Table:
    """Return the ledger table for the monitor's completed model-based runs."""
    return _build_ledger_table("model_ledger", monitor, {}, _MODEL_OUTCOME_COLUMNS)


def replay_ledger(monitor: str) -> Table:
    """Return the ledger table that tracks which archived runs have been replayed."""
    return _build_ledger_table(
        "replay_ledger", monitor, {"run_id": "bigint"}, _MODEL_OUTCOME_COLUMNS
    )


def get_day_partitions(times: Sequence[datetime]) -> set[date]:
    """Return the UTC day partitions for the runs at `times`."""
    return {utc(time).date() for time in times}


def _rule_ledger(monitor: str) -> Table:
    return _build_ledger_table("run_ledger", monitor, {}, {})


def _get_ledger_tables(monitor: str) -> list[Table]:
    return [_rule_ledger(monitor), model_ledger(monitor)]


def _build_ledger_table(
    name: str, monitor: str, key: Columns, outcome: Columns
) -> Table:
    """Define a ledger table, partitioned by monitor so that monitors can run concurrently."""
    key = {"run_timestamp": "timestamp", **key}
    columns = {**key, **outcome, "row_count": "bigint"}
    return Table(f"{name}/monitor={monitor}", columns, tuple(key), "run_timestamp")


def _compute_finding_id(
    monitor: str, identity: Sequence[str], by_models: bool
) -> Column:
    """Hash a finding's key into an ID that is even for rule-based runs and odd for model-based runs."""
    # xxhash64 skips nulls, so prefix each value with a null indicator to avoid collisions.
    parts = (part for name in identity for part in (F.isnull(name), F.col(name)))
    return F.xxhash64(F.lit(monitor), "run_timestamp", *parts).bitwiseAND(-2) + int(
        by_models
    )


def _is_rule_finding() -> Column:
    return F.col("finding_id") % 2 == 0


def _opened(inputs: Inputs, name: str) -> DataFrame | None:
    try:
        return inputs[name]
    except (KeyError, MissingInputError):
        return None
