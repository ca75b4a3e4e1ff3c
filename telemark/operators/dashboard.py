"""Dashboard datasets: each page is a dict mapping panel names to DataFrames."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.grades import first_match
from telemark.functions.measures import is_true, null_to_zero, share
from telemark.functions.periods import DAY, HOUR, WEEK, is_recent, filter_lookback
from telemark.operators import findings, quality, serving, sla, usage
from telemark.operators.facts import mean_latency_where, build_request_facts, sum_where
from telemark.sources.telemetry import Inputs

Panels = dict[str, DataFrame]

# Maximum number of stored findings listed on each page.
PAGE_SIZES = {"cost": 20, "queries": 20, "security": 50, "anomalies": 50}


def workspace_lookup(
    workspaces: DataFrame, facts: DataFrame | None = None
) -> DataFrame:
    """Return one URL per workspace (the max if several), left-joined onto `facts` if given."""
    urls = workspaces.groupBy("workspace_id").agg(
        F.max("workspace_url").alias("workspace_url")
    )
    return urls if facts is None else facts.join(urls, "workspace_id", "left")


def endpoint_health(
    billing: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize live latency and errors, weekly quality and drift, and daily cost per endpoint."""
    in_last_hour = is_recent("event_time", as_of, HOUR)
    in_last_week = is_recent("event_time", as_of, WEEK)
    has_endpoint = F.col("endpoint_name").isNotNull()

    def error_rate_where(condition: Column) -> Column:
        return share(sum_where("error_count", condition), F.count_if(condition))

    latency_drifted = quality.has_drifted(
        mean_latency_where(in_last_week), mean_latency_where(~in_last_week)
    )
    error_rate_drifted = quality.has_drifted(
        error_rate_where(in_last_week), error_rate_where(~in_last_week)
    )
    request_facts = build_request_facts(
        filter_lookback(requests, "event_time", as_of, 2 * WEEK)
    ).filter(has_endpoint)
    traffic = (
        request_facts.groupBy("endpoint_name")
        .agg(
            mean_latency_where(in_last_hour).alias("avg_latency_ms"),
            error_rate_where(in_last_hour).alias("error_rate"),
            (1 - error_rate_where(in_last_week)).alias("quality_score"),
            (latency_drifted | error_rate_drifted).alias("drift_detected"),
        )
        .filter(F.col("quality_score").isNotNull())
    )

    billing_days = 8
    recent_usage = usage.get_recent_usage(billing, as_of, billing_days - 1).filter(
        has_endpoint
    )
    daily_costs = recent_usage.groupBy("endpoint_name").agg(
        share(F.sum("total_dbus") * float(usage.FLAT_RATE), billing_days).alias(
            "daily_cost"
        )
    )

    rules = sla.live_status_conditions(F.col("avg_latency_ms"), F.col("error_rate"))
    rules["WARNING"] |= F.col("drift_detected")
    rules["UNKNOWN"] = F.col("error_rate").isNull()
    return traffic.join(daily_costs, "endpoint_name", "full").withColumns(
        {
            "drift_detected": is_true(F.col("drift_detected")),
            "daily_cost": null_to_zero("daily_cost"),
            "status": first_match(rules, "HEALTHY"),
        }
    )


def build_dashboard_page(page: str, inputs: Inputs, as_of: datetime) -> Panels:
    """Build a page from `PAGE_BUILDERS`. Stored results come from `inputs["past_findings"]`."""
    return PAGE_BUILDERS[page](inputs, as_of)


def _build_overview_panels(inputs: Inputs, as_of: datetime) -> Panels:
    findings_log = inputs["past_findings"]
    requests = inputs["requests"]
    return {
        "cost": findings.get_latest_cost_summary(findings_log),
        "performance": sla.compute_live_sla_status(requests, as_of),
        "quality": quality.compute_live_quality_score(requests, as_of),
        "security": findings.count_security_alerts(findings_log, as_of),
        "anomalies": findings.count_anomalies(findings_log, as_of),
    }


def _build_cost_panels(inputs: Inputs, as_of: datetime) -> Panels:
    return {
        "latest": _get_recent_findings_page(inputs, "cost"),
        "trend": usage.compute_daily_usage_by_product(inputs["billing"], as_of),
        "by_sku": usage.compute_usage_by_sku(inputs["billing"], as_of),
    }


def _build_performance_panels(inputs: Inputs, as_of: datetime) -> Panels:
    hourly_latency = serving.compute_hourly_latency(inputs["requests"], as_of)
    return {
        "latest": findings.get_latest_run_findings(
            inputs["past_findings"], "performance"
        ),
        "latency_trend": workspace_lookup(inputs["workspaces"], hourly_latency),
    }


def _build_quality_panels(inputs: Inputs, as_of: datetime) -> Panels:
    return {
        "latest": findings.get_latest_run_findings(inputs["past_findings"], "quality"),
        "trend": quality.compute_daily_quality_score(inputs["requests"], as_of),
    }


def _build_security_panels(inputs: Inputs, as_of: datetime) -> Panels:
    counts = findings.count_security_alerts(inputs["past_findings"], as_of, span=DAY)
    return {"recent": _get_recent_findings_page(inputs, "security"), "counts": counts}


def _build_anomaly_panels(inputs: Inputs, as_of: datetime) -> Panels:
    counts = findings.count_anomalies(inputs["past_findings"], as_of, span=DAY)
    return {"recent": _get_recent_findings_page(inputs, "anomalies"), "counts": counts}


def _build_query_panels(inputs: Inputs, _as_of: datetime) -> Panels:
    return {"recent": _get_recent_findings_page(inputs, "queries")}


def _get_recent_findings_page(inputs: Inputs, monitor: str) -> DataFrame:
    return findings.get_recent_findings(
        inputs["past_findings"], monitor, PAGE_SIZES[monitor]
    )


PAGE_BUILDERS: Mapping[str, Callable[[Inputs, datetime], Panels]] = {
    "overview": _build_overview_panels,
    "costs": _build_cost_panels,
    "performance": _build_performance_panels,
    "quality": _build_quality_panels,
    "security": _build_security_panels,
    "anomalies": _build_anomaly_panels,
    "queries": _build_query_panels,
}
