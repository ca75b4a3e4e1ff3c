"""Streaming queries that run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from telemark.sources.store import Store
from telemark.sources.telemetry import Telemetry
from telemark.streaming.streams import run_stream_once


def stream_endpoint_sla(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Return metrics and SLA status per endpoint and model (1-hour window, 15-minute slide)."""
    return _drain("endpoint_sla", spark, location, store)


def stream_security_bursts(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Detect bursts of failed logins, new tokens and repeated actions (5-minute window slide)."""
    return _drain("security_bursts", spark, location, store)


def stream_security_events(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Return each permission change, deletion and secret change exactly once."""
    events_df = _drain("security_events", spark, location, store)
    return events_df.drop("workspace_id", "request_params")


def stream_threshold_anomalies(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Detect error-rate spikes and abnormal audit volume (10-minute window slide)."""
    return _drain("threshold_anomalies", spark, location, store)


def stream_daily_usage(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Return usage per date, SKU, product and endpoint, including late-arriving corrections."""
    return _drain("daily_usage", spark, location, store)


def stream_cost_anomalies(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Detect daily usage anomalies per SKU against a trailing two-week baseline."""
    return _drain("cost_anomalies", spark, location, store)


def stream_latency_anomalies(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Detect hourly latency anomalies per endpoint against a trailing two-day baseline."""
    return _drain("latency_anomalies", spark, location, store)


def stream_alert_episodes(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Deduplicate repeated alerts from overlapping security scans into one episode each."""
    return _drain("alert_episodes", spark, location, store)


def _drain(
    name: str, spark: SparkSession, location: str, store: Store | None
) -> DataFrame:
    return run_stream_once(
        name, Telemetry.streamed(spark, location), store or Store.scratch(spark)
    )
