"""Queries for serving latency, errors, throughput and SLA compliance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from telemark.jobs import serving_metrics
from telemark.operators import releases, serving, sketches, sla
from telemark.queries import AS_OF
from telemark.sources.store import Store
from telemark.sources.telemetry import read_source, read_sources


def endpoint_metrics(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last hour's latency percentiles, errors and tokens per endpoint and model."""
    return serving.compute_endpoint_metrics(
        read_source(spark, "requests", location), as_of
    )


def endpoint_baseline(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return per-endpoint latency, error rate and throughput for the day before the last hour."""
    return serving.compute_endpoint_baseline(
        read_source(spark, "requests", location), as_of
    )


def performance_vs_baseline(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each endpoint's metrics for the last hour with its one-day baseline."""
    return serving.performance_vs_baseline(
        read_source(spark, "requests", location), as_of
    )


def hourly_latency(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's latency per hour, endpoint and workspace."""
    requests_df = read_source(spark, "requests", location)
    return serving.compute_hourly_latency(requests_df, as_of).orderBy(
        "hour_start", "endpoint_name"
    )


def throughput_profile(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's request rate per endpoint, with its busiest and quietest minute."""
    return serving.throughput_profile(read_source(spark, "requests", location), as_of)


def error_breakdown(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's errors per endpoint and status code."""
    return serving.compute_error_breakdown(
        read_source(spark, "requests", location), as_of
    )


def endpoint_uptime(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each endpoint's 30-day availability against a 99.9% target."""
    return serving.compute_endpoint_uptime(
        read_source(spark, "requests", location), as_of
    )


def sla_status_job(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last hour's metrics per endpoint and model, with the monitor's SLA status."""
    return sla.with_sla_status(endpoint_metrics(spark, location, as_of))


def sla_status_live(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the dashboard's SLA status per endpoint and workspace for the last hour."""
    return sla.compute_live_sla_status(read_source(spark, "requests", location), as_of)


def sla_violations(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last hour's SLA violations per endpoint and model."""
    return sla.detect_sla_violations(endpoint_metrics(spark, location, as_of))


def sla_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Return SLA breach periods and their durations per endpoint and threshold."""
    return sla.find_sla_breach_periods(read_source(spark, "requests", location))


def deployment_impact(spark: SparkSession, location: str) -> DataFrame:
    """Compare each deployment with the endpoint's previous one and flag rollback candidates."""
    return releases.deployment_impact(
        *read_sources(spark, location, "deployments", "requests")
    )


def approx_latency_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate latency percentiles per endpoint and day, per endpoint, and overall."""
    return sketches.approx_latency_percentiles(read_source(spark, "requests", location))


def hourly_serving_metrics_upsert(
    spark: SparkSession, location: str, increments: int = 3, store: Store | None = None
) -> DataFrame:
    """Upsert hourly serving metrics from new requests in ingestion order and return the table."""
    requests_df = read_source(spark, "requests", location)
    return serving_metrics.load_all(
        requests_df, store or Store.scratch(spark), increments=increments
    )
