"""Dashboard queries. Each page is a single DataFrame with rows labelled by panel."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from telemark.operators import dashboard, digest, executive
from telemark.plans.stacking import union_with_label
from telemark.queries import AS_OF
from telemark.sources.telemetry import Telemetry, read_source, read_sources


def dashboard_overview(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the overview page: cost summary, live SLA status and quality, and last-hour alerts."""
    return _build_dashboard_page(
        "overview", Telemetry.in_folder(spark, location), as_of
    ).select(
        "panel",
        "endpoint_name",
        "workspace_id",
        "anomaly_type",
        "severity",
        "total_cost",
        "cost_change_pct",
        "avg_latency_ms",
        "error_rate",
        "sla_status",
        "overall_score",
        "finding_count",
    )


def dashboard_costs(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the cost page: latest analyses, daily usage by product and this week's usage by SKU."""
    renames = dict.fromkeys(
        ("agent_name", "billing_origin_product", "sku_name"), "name"
    )
    page_df = _build_dashboard_page(
        "costs", Telemetry.in_folder(spark, location), as_of, **renames
    )
    return page_df.select(
        "panel", "finding_id", "usage_date", "name", "summary", "total_dbus"
    )


def dashboard_performance(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the serving page: the latest run and hourly latency with workspace links."""
    return _build_dashboard_page(
        "performance", Telemetry.in_folder(spark, location), as_of
    ).select(
        "panel",
        "finding_id",
        "hour_start",
        "endpoint_name",
        "workspace_id",
        "workspace_url",
        "avg_latency_ms",
        "p95_latency_ms",
        "sla_status",
    )


def dashboard_quality(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the quality page: the latest run and 30 days of scores."""
    return _build_dashboard_page(
        "quality", Telemetry.in_folder(spark, location), as_of
    ).select(
        "panel",
        "finding_id",
        "day",
        "endpoint_name",
        "workspace_id",
        "overall_score",
        "drift_detected",
    )


def dashboard_findings(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the security, anomaly and query pages: latest findings and the last day's counts."""
    telemetry = Telemetry.in_folder(spark, location)
    renames = {
        **dict.fromkeys(("alert_type", "anomaly_type"), "kind"),
        **dict.fromkeys(("user_name", "resource_name", "query_id"), "subject"),
        **dict.fromkeys(("severity", "priority"), "grade"),
        **dict.fromkeys(("description", "optimization_suggestion"), "detail"),
    }
    monitors = ("security", "anomalies", "queries")
    pages = {
        name: _build_dashboard_page(name, telemetry, as_of, **renames)
        for name in monitors
    }
    return union_with_label("monitor", pages).select(
        "monitor",
        "panel",
        "finding_id",
        "run_timestamp",
        "kind",
        "subject",
        "grade",
        "detail",
        "finding_count",
    )


def endpoint_health(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize live latency and errors, weekly quality and drift, and daily cost per endpoint."""
    tables = read_sources(spark, location, "billing", "requests")
    return dashboard.endpoint_health(*tables, as_of)


def last_hour_digest(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the last hour's traffic, token cost, failed logins, queries and new findings."""
    table_names = (
        "requests",
        "prices",
        "audit_events",
        "query_history",
        "past_findings",
    )
    return digest.last_hour_digest(*read_sources(spark, location, *table_names), as_of)


def executive_summary(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize weekly cost, traffic, availability, quality, alerts and anomalies in one row."""
    tables = read_sources(
        spark, location, "billing", "requests", "quality_scores", "past_findings"
    )
    return executive.executive_summary(*tables, as_of)


def workspace_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Return one URL per workspace."""
    return dashboard.workspace_lookup(read_source(spark, "workspaces", location))


def _build_dashboard_page(
    page: str, telemetry: Telemetry, as_of: datetime, **renames: str
) -> DataFrame:
    panels = dashboard.build_dashboard_page(page, telemetry, as_of)
    panels = {name: df.withColumnsRenamed(renames) for name, df in panels.items()}
    return union_with_label("panel", panels)
