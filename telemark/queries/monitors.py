"""Monitor job entry points: setup, single runs, backfills and replays of archived responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from telemark.functions.periods import DAY
from telemark.jobs import results, runner
from telemark.queries import AS_OF
from telemark.sources.store import Store
from telemark.sources.telemetry import Telemetry, read_sources


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each required input table."""
    tables = read_sources(spark, location, *results.REQUIRED_INPUTS)
    return results.count_table_rows(dict(zip(results.REQUIRED_INPUTS, tables)))


def setup_result_tables(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Check the inputs for data, create the result tables and return one row per table."""
    inputs = Telemetry.in_folder(spark, location)
    return results.initialize_store(
        inputs, store or Store.scratch(spark), allow_empty=True
    )


def cost_monitor(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Store this week's spend and week-over-week change, platform-wide and per SKU."""
    return _run_monitor("cost", spark, location, as_of, store).select(
        "run_timestamp",
        "analysis_type",
        "agent_name",
        "current_dbus",
        "previous_dbus",
        "total_cost",
        "cost_change_pct",
        "alert",
        "top_spender",
        "summary",
    )


def performance_monitor(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Store the last hour's metrics and SLA status per endpoint and model."""
    return _run_monitor("performance", spark, location, as_of, store).select(
        "run_timestamp",
        "endpoint_name",
        "model_name",
        "request_count",
        "error_count",
        "error_rate",
        "avg_latency_ms",
        "p50_latency_ms",
        "p95_latency_ms",
        "p99_latency_ms",
        "input_tokens",
        "output_tokens",
        "total_tokens",
        "sla_status",
    )


def quality_monitor(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Store the weekly quality score and drift flag per endpoint and model."""
    return _run_monitor("quality", spark, location, as_of, store).select(
        "run_timestamp",
        "endpoint_name",
        "model_name",
        "total_requests",
        "error_rate_pct",
        "overall_score",
        "status",
        "drift_detected",
    )


def query_monitor(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Store the last day's 20 slowest queries, with cost, priority and recommendations."""
    return _run_monitor("queries", spark, location, as_of, store).select(
        "run_timestamp",
        "position",
        "query_id",
        "query_text",
        "executed_by",
        "start_time",
        "duration_ms",
        "execution_duration_ms",
        "read_bytes",
        "read_rows",
        "produced_rows",
        "read_files",
        "spilled_local_bytes",
        "from_result_cache",
        "compute_type",
        "warehouse_id",
        "estimated_cost",
        "priority",
        "optimization_suggestion",
    )


def security_monitor(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Run one security scan and store its alerts with severity levels."""
    return _run_monitor("security", spark, location, as_of, store).select(
        "run_timestamp",
        "alert_type",
        "user_name",
        "source_ip_address",
        "service_name",
        "action_name",
        "event_count",
        "severity",
        "description",
        "action_recommended",
    )


def anomaly_monitor(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Run one anomaly scan and store its findings with severity levels."""
    return _run_monitor("anomalies", spark, location, as_of, store).select(
        "run_timestamp",
        "anomaly_type",
        "resource_name",
        "hour_start",
        "action_name",
        "metric_value",
        "baseline_value",
        "z_score",
        "deviation_pct",
        "severity",
    )


def scheduled_runs_catch_up(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Backfill the last day's missed runs for all six monitors and return the run log."""
    inputs = Telemetry.in_folder(spark, location)
    return runner.backfill_runs(
        inputs, store or Store.scratch(spark), as_of - DAY, as_of
    )


def cost_reply_results(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Store archived cost responses as summaries and findings, falling back to raw analyses."""
    return _replay_archived_replies("cost", spark, location, store)


def performance_reply_results(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Store archived SLA statuses with measured metrics, falling back to rule-based statuses."""
    return _replay_archived_replies("performance", spark, location, store).drop(
        "recommendations"
    )


def quality_reply_results(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Store archived quality scores and drift flags, falling back to error-based scores."""
    return _replay_archived_replies("quality", spark, location, store).drop(
        "recommendations"
    )


def query_reply_results(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Store archived query optimizations, falling back to each run's five slowest queries."""
    return _replay_archived_replies("queries", spark, location, store)


def security_reply_results(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Store archived security alerts, falling back to a manual review alert if warranted."""
    return _replay_archived_replies("security", spark, location, store)


def anomaly_reply_results(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Store archived anomalies, falling back to each run's cost and latency z-scores."""
    return _replay_archived_replies("anomalies", spark, location, store)


def _run_monitor(
    monitor: str,
    spark: SparkSession,
    location: str,
    as_of: datetime,
    store: Store | None,
) -> DataFrame:
    inputs = Telemetry.in_folder(spark, location)
    return runner.run_monitor(
        monitor, inputs, store or Store.scratch(spark), as_of
    ).findings


def _replay_archived_replies(
    monitor: str, spark: SparkSession, location: str, store: Store | None
) -> DataFrame:
    inputs = Telemetry.in_folder(spark, location)
    findings_df = runner.replay(monitor, inputs, store or Store.scratch(spark))
    return findings_df.drop("run_timestamp", "raw_response")
