"""Reports on the findings log written by the monitors.

A monitor's latest run is selected before any other filter, so a clean run supersedes older issues.
A run without findings writes no rows to the log; pass the run `ledger` to include those runs.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.grades import SEVERITIES, lookup, severity_name, severity_rank
from telemark.functions.measures import null_to_zero
from telemark.functions.periods import DAY, HOUR, WEEK, filter_lookback
from telemark.plans.ordering import desc_sort_keys, with_row_number, top_n
from telemark.plans.stacking import union_with_label
from telemark.sources.schemas import FINDING_COLUMNS

URGENT_SEVERITIES = ("CRITICAL", "HIGH")
RISK_POINTS = {"CRITICAL": 25, "HIGH": 10, "MEDIUM": 3, "LOW": 1}
MAX_RISK_SCORE = 100

# The column that identifies the affected entity in each monitor's findings.
SUBJECT_COLUMNS = {
    "cost": "agent_name",
    "performance": "endpoint_name",
    "quality": "endpoint_name",
    "queries": "query_id",
    "security": "user_name",
    "anomalies": "resource_name",
}


def newest_first() -> list[Column]:
    """Return sort keys that order findings from newest to oldest."""
    return desc_sort_keys("run_timestamp", "finding_id")


def subject() -> Column:
    """Return the entity a finding refers to, based on its monitor."""
    return lookup(
        "monitor",
        {monitor: F.col(column) for monitor, column in SUBJECT_COLUMNS.items()},
    )


def alert_severity() -> Column:
    """Map a finding to the shared alert severity scale, or null if it is not an alert."""
    return lookup(
        "monitor",
        {
            "performance": lookup(
                "sla_status", {"CRITICAL": "CRITICAL", "WARNING": "HIGH"}
            ),
            "quality": F.when(F.col("drift_detected"), "MEDIUM"),
            "security": F.col("severity"),
            "anomalies": F.col("severity"),
        },
    )


def filter_by_monitor(findings: DataFrame, monitor: str) -> DataFrame:
    """Filter to one monitor's findings and select only its columns."""
    monitor_findings = findings.filter(F.col("monitor") == monitor)
    return monitor_findings.select(
        "finding_id", "run_timestamp", *FINDING_COLUMNS[monitor]
    )


def get_latest_findings_for_monitors(
    findings: DataFrame, monitors: Sequence[str], ledger: DataFrame | None = None
) -> DataFrame:
    """Return all findings from the latest run of each of the given monitors."""
    monitor_filter = F.col("monitor").isin(*monitors)
    runs = (findings if ledger is None else ledger).filter(monitor_filter)
    # At most one row per monitor, so this is always small enough to broadcast.
    latest_runs = runs.groupBy("monitor").agg(
        F.max("run_timestamp").alias("run_timestamp")
    )
    return findings.filter(monitor_filter).join(
        F.broadcast(latest_runs), ["monitor", "run_timestamp"], "semi"
    )


def get_latest_run_findings(
    findings: DataFrame, monitor: str, ledger: DataFrame | None = None
) -> DataFrame:
    """Return all findings from one monitor's latest run."""
    return filter_by_monitor(
        get_latest_findings_for_monitors(findings, [monitor], ledger), monitor
    )


def get_recent_findings(findings: DataFrame, monitor: str, limit: int) -> DataFrame:
    """Return a monitor's `limit` most recent findings across all runs."""
    return top_n(filter_by_monitor(findings, monitor), limit, newest_first())


def get_weekly_cost_summaries(findings: DataFrame) -> DataFrame:
    """Return the cost monitor's platform-wide weekly summaries."""
    return filter_by_monitor(findings, "cost").filter(
        F.col("analysis_type") == "weekly_summary"
    )


def get_latest_cost_summary(findings: DataFrame) -> DataFrame:
    """Return the latest weekly cost summary, even if a later run failed to produce one."""
    return top_n(get_weekly_cost_summaries(findings), 1, newest_first())


def open_sla_violations(
    findings: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Return the latest performance run's findings with a non-healthy status, most severe first."""
    violations = _get_actionable_findings(findings, "performance", ledger)
    return violations.orderBy(
        severity_rank("sla_status", ("CRITICAL", "WARNING")), "finding_id"
    )


def drifting_endpoints(
    findings: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Return the endpoints flagged for drift in the latest quality run."""
    return _get_actionable_findings(findings, "quality", ledger)


def urgent_security_alerts(
    findings: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Return critical and high severity alerts from the latest security run."""
    return _get_actionable_findings(findings, "security", ledger)


def latest_anomaly_counts(
    findings: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Count the latest run's anomalies by type and severity, most severe first."""
    latest_findings = get_latest_run_findings(findings, "anomalies", ledger)
    return _count_findings(
        latest_findings, "run_timestamp", "anomaly_type", "severity"
    ).orderBy(severity_rank())


def build_latest_run_reports(
    findings: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Build the four latest-run reports with a common schema in a single pass over the log."""
    monitors = ("performance", "quality", "security", "anomalies")
    is_reportable = lookup("monitor", _attention_conditions() | {"anomalies": True})

    def select_by_monitor(**columns: str) -> Column:
        return lookup(
            "monitor", {monitor: F.col(name) for monitor, name in columns.items()}
        )

    grade = select_by_monitor(
        performance="sla_status", security="severity", anomalies="severity"
    )
    report_rows = (
        get_latest_findings_for_monitors(findings, monitors, ledger)
        .filter(is_reportable)
        .select(
            "monitor",
            "run_timestamp",
            F.when(F.col("monitor") != "anomalies", F.col("finding_id")).alias(
                "finding_id"
            ),
            select_by_monitor(security="alert_type", anomalies="anomaly_type").alias(
                "kind"
            ),
            F.when(F.col("monitor") != "anomalies", subject()).alias("subject"),
            grade.alias("grade"),
            select_by_monitor(
                performance="avg_latency_ms", quality="overall_score"
            ).alias("value"),
        )
    )
    return _count_findings(report_rows, *report_rows.columns)


def count_security_alerts(
    findings: DataFrame, as_of: datetime, *, span: timedelta = HOUR
) -> DataFrame:
    """Count recent security alerts by severity, without deduplicating across runs."""
    return _count_findings(
        _get_findings_in_window(findings, "security", as_of, span), "severity"
    )


def count_anomalies(
    findings: DataFrame, as_of: datetime, *, span: timedelta = HOUR
) -> DataFrame:
    """Count recent anomalies by type and severity."""
    return _count_findings(
        _get_findings_in_window(findings, "anomalies", as_of, span),
        "anomaly_type",
        "severity",
    )


def get_top_security_alerts(
    findings: DataFrame, as_of: datetime, *, limit: int = 5
) -> DataFrame:
    """Return the last hour's top alerts by severity (critical, high, any other), then recency."""
    sort_keys = [severity_rank(order=URGENT_SEVERITIES), *newest_first()]
    return top_n(
        _get_findings_in_window(findings, "security", as_of, HOUR), limit, sort_keys
    )


def get_recent_anomalies(
    findings: DataFrame, as_of: datetime, *, limit: int = 5
) -> DataFrame:
    """Return the `limit` most recent anomalies from the last hour."""
    return top_n(
        _get_findings_in_window(findings, "anomalies", as_of, HOUR),
        limit,
        newest_first(),
    )


def build_alert_queue(
    findings: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Rank all active alerts from the latest runs by severity, then recency."""
    latest_findings = get_latest_findings_for_monitors(
        findings, ("performance", "quality", "security", "anomalies"), ledger
    )
    alerts = latest_findings.select(
        "finding_id",
        "monitor",
        "run_timestamp",
        alert_severity().alias("severity"),
        subject().alias("subject"),
    )
    is_active = F.col("severity").isNotNull() | F.col("monitor").isin(
        "security", "anomalies"
    )
    return with_row_number(
        alerts.filter(is_active), [severity_rank(), *newest_first()]
    ).select(
        "finding_id", "position", "monitor", "run_timestamp", "severity", "subject"
    )


def build_anomaly_history(
    findings: DataFrame,
    as_of: datetime,
    ledger: DataFrame | None = None,
    *,
    span: timedelta = WEEK,
) -> DataFrame:
    """Group anomalies in `span` by type and resource; mark those not in the latest run resolved."""
    runs = (findings if ledger is None else ledger).filter(
        F.col("monitor") == "anomalies"
    )
    latest_run_time = (
        filter_lookback(runs, "run_timestamp", as_of, span)
        .select(F.max("run_timestamp"))
        .scalar()
    )
    recent_anomalies = _get_findings_in_window(findings, "anomalies", as_of, span)
    history = recent_anomalies.groupBy("anomaly_type", "resource_name").agg(
        F.min("run_timestamp").alias("first_seen"),
        F.max("run_timestamp").alias("last_seen"),
        F.count_distinct("run_timestamp").alias("run_count"),
        severity_name(F.min(severity_rank())).alias("worst_severity"),
    )
    return history.withColumn("resolved", F.col("last_seen") < latest_run_time)


def compute_security_risk_score(
    findings: DataFrame, as_of: datetime, *, span: timedelta = DAY
) -> DataFrame:
    """Sum `RISK_POINTS` over the alerts in `span`, capped at 100, per user and platform-wide."""
    count_columns = {severity: f"{severity.lower()}_count" for severity in SEVERITIES}
    user_counts = (
        _get_findings_in_window(findings, "security", as_of, span)
        .groupBy("user_name")
        .agg(
            *(
                F.count_if(F.col("severity") == severity).alias(name)
                for severity, name in count_columns.items()
            )
        )
    )
    platform_counts = user_counts.agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in count_columns.values())
    )
    points = sum(
        F.col(name) * RISK_POINTS[severity] for severity, name in count_columns.items()
    )
    counts_by_scope = union_with_label(
        "scope", {"user": user_counts, "platform": platform_counts}
    )
    return counts_by_scope.withColumn(
        "risk_score", F.least(points, F.lit(MAX_RISK_SCORE)).cast("int")
    )


def _attention_conditions() -> dict[str, Column]:
    return {
        "performance": F.col("sla_status") != "HEALTHY",
        "quality": F.col("drift_detected"),
        "security": F.col("severity").isin(*URGENT_SEVERITIES),
    }


def _get_actionable_findings(
    findings: DataFrame, monitor: str, ledger: DataFrame | None
) -> DataFrame:
    return get_latest_run_findings(findings, monitor, ledger).filter(
        _attention_conditions()[monitor]
    )


def _get_findings_in_window(
    findings: DataFrame, monitor: str, as_of: datetime, span: timedelta
) -> DataFrame:
    return filter_by_monitor(
        filter_lookback(findings, "run_timestamp", as_of, span), monitor
    )


def _count_findings(findings: DataFrame, *keys: str) -> DataFrame:
    return findings.groupBy(*keys).agg(F.count("*").alias("finding_count"))
