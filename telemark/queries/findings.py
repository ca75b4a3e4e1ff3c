"""Queries over the stored findings log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from telemark.jobs import publishing
from telemark.operators import findings, incidents
from telemark.queries import AS_OF
from telemark.sources.store import Store
from telemark.sources.telemetry import read_source


def latest_run(
    spark: SparkSession, location: str, monitor: str = "performance"
) -> DataFrame:
    """Return all findings from a monitor's latest run."""
    return findings.get_latest_run_findings(
        read_source(spark, "past_findings", location), monitor
    )


def recent_results(
    spark: SparkSession, location: str, monitor: str = "security", limit: int = 50
) -> DataFrame:
    """Return a monitor's most recent findings across runs."""
    return findings.get_recent_findings(
        read_source(spark, "past_findings", location), monitor, limit
    )


def latest_cost_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest weekly cost summary."""
    return findings.get_latest_cost_summary(
        read_source(spark, "past_findings", location)
    )


def open_sla_violations(spark: SparkSession, location: str) -> DataFrame:
    """Return findings from the latest serving run whose SLA status is not healthy."""
    return findings.open_sla_violations(read_source(spark, "past_findings", location))


def drifting_endpoints(spark: SparkSession, location: str) -> DataFrame:
    """Return endpoints with drift detected in the latest quality run."""
    return findings.drifting_endpoints(read_source(spark, "past_findings", location))


def urgent_security_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return critical and high-severity alerts from the latest security run."""
    return findings.urgent_security_alerts(
        read_source(spark, "past_findings", location)
    )


def latest_anomaly_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the latest run's anomalies by type and severity."""
    return findings.latest_anomaly_counts(read_source(spark, "past_findings", location))


def latest_run_reports(spark: SparkSession, location: str) -> DataFrame:
    """Report the actionable findings from each monitor's latest run."""
    return findings.build_latest_run_reports(
        read_source(spark, "past_findings", location)
    )


def alert_queue(spark: SparkSession, location: str) -> DataFrame:
    """Return all active alerts in one ranked list."""
    return findings.build_alert_queue(read_source(spark, "past_findings", location))


def security_counts(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the last hour's security alerts by severity."""
    return findings.count_security_alerts(
        read_source(spark, "past_findings", location), as_of
    )


def anomaly_counts(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the last hour's anomalies by type and severity."""
    return findings.count_anomalies(
        read_source(spark, "past_findings", location), as_of
    )


def top_security_alerts(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the five most severe security alerts from the last hour."""
    return findings.get_top_security_alerts(
        read_source(spark, "past_findings", location), as_of
    )


def recent_anomaly_sample(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the five most recent anomalies from the last hour."""
    return findings.get_recent_anomalies(
        read_source(spark, "past_findings", location), as_of
    )


def anomaly_history(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize one week of anomalies by type and resource, with resolution status."""
    return findings.build_anomaly_history(
        read_source(spark, "past_findings", location), as_of
    )


def security_risk_score(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute per-user and platform risk scores (0-100) from the last day's alerts."""
    return findings.compute_security_risk_score(
        read_source(spark, "past_findings", location), as_of
    )


def anomaly_incidents(spark: SparkSession, location: str) -> DataFrame:
    """Group recurring anomalies on the same resource into incidents."""
    return incidents.group_anomalies_into_incidents(
        read_source(spark, "past_findings", location)
    )


def correlated_anomalies(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Correlate anomalies of different types within 15 minutes and store strong correlations."""
    findings_df = read_source(spark, "past_findings", location)
    return publishing.publish_correlations(findings_df, store or Store.scratch(spark))
