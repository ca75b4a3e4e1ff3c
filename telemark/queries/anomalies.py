"""Anomaly detection, root cause and trend queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.operators import anomalies, root_causes, trends
from telemark.queries import AS_OF
from telemark.sources.telemetry import read_source, read_sources


def cost_anomalies(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return SKUs whose usage today is an outlier against their two-week baseline."""
    billing_df = read_source(spark, "billing", location)
    return anomalies.cost_anomalies(billing_df, as_of).orderBy(F.abs("z_score").desc())


def latency_anomalies(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return recent hourly latency outliers against each endpoint's two-day baseline."""
    return anomalies.detect_latency_anomalies(
        read_source(spark, "requests", location), as_of
    )


def error_rate_anomalies(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return endpoints with an error rate above 5% in the last hour."""
    return anomalies.detect_error_rate_anomalies(
        read_source(spark, "requests", location), as_of
    )


def audit_volume_anomalies(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return users who performed the same action at least 100 times in the last 30 minutes."""
    audit_df = read_source(spark, "audit_events", location)
    return anomalies.detect_audit_volume_anomalies(audit_df, as_of).orderBy(
        F.desc("row_count")
    )


def zscore_findings(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return cost and latency anomalies with a severity and description."""
    tables = read_sources(spark, location, "billing", "requests")
    return anomalies.build_zscore_findings(*tables, as_of)


def all_anomalies(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the union of cost, latency, error-rate and audit-volume anomalies, with severities."""
    tables = read_sources(spark, location, "billing", "requests", "audit_events")
    return anomalies.detect_all_anomalies(*tables, as_of)


def root_cause_hypotheses(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank possible root causes of each current anomaly, with evidence and remediation."""
    tables = read_sources(spark, location, "billing", "requests", "audit_events")
    return root_causes.rank_root_cause_hypotheses(*tables, as_of)


def cost_spike_drivers(spark: SparkSession, location: str) -> DataFrame:
    """Return the workspaces and endpoints that contributed most to each SKU's daily cost spikes."""
    return trends.get_top_cost_spike_drivers(read_source(spark, "billing", location))


def robust_latency_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Return each endpoint's baseline latency, excluding past incidents."""
    return trends.robust_latency_baseline(read_source(spark, "requests", location))


def rolling_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Return daily outliers in each endpoint's six metrics, relative to the preceding week."""
    tables = read_sources(spark, location, "billing", "requests", "quality_scores")
    daily_metrics_df = trends.compute_daily_metrics(*tables, per=["endpoint_name"])
    return trends.detect_rolling_anomalies(
        daily_metrics_df, ["endpoint_name", "metric"]
    )


def compare_periods(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare seven platform metrics by day, by week, and between weekdays and weekends."""
    tables = read_sources(
        spark, location, "billing", "requests", "quality_scores", "past_findings"
    )
    return trends.compare_periods(trends.compute_platform_metrics(*tables), as_of)
