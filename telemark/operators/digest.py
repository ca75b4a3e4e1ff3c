"""Single-row digest of platform-wide activity over the last hour."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.functions.actions import is_failed_login
from telemark.functions.grades import lookup
from telemark.functions.measures import null_to_zero, share
from telemark.functions.periods import HOUR, is_recent, filter_lookback
from telemark.operators import spend, workload
from telemark.operators.facts import (
    REQUEST_SUM_COLUMNS,
    build_audit_facts,
    build_request_facts,
)
from telemark.operators.findings import subject
from telemark.plans.stacking import union_by_name
from telemark.plans.tally import Tally


def last_hour_digest(
    requests: DataFrame,
    prices: DataFrame,
    audit: DataFrame,
    query_history: DataFrame,
    findings: DataFrame,
    as_of: datetime,
    *,
    span: timedelta = HOUR,
) -> DataFrame:
    """Summarize traffic, token cost, failed logins, queries and findings new since the prior span."""
    is_expensive = F.col("total_duration_ms") > workload.HIGH_PRIORITY_THRESHOLD_MS
    metrics = union_by_name(
        [
            _summarize_serving(
                filter_lookback(requests, "event_time", as_of, span), prices
            ),
            _summarize_failed_logins(filter_lookback(audit, "event_time", as_of, span)),
            filter_lookback(query_history, "start_time", as_of, span).agg(
                F.count("*").alias("query_count"),
                F.count_if(is_expensive).alias("expensive_count"),
            ),
            _count_new_findings(findings, as_of, span),
        ]
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def _summarize_serving(requests: DataFrame, prices: DataFrame) -> DataFrame:
    model_totals = Tally(("model_name",), (*REQUEST_SUM_COLUMNS, "total_tokens"))(
        build_request_facts(requests)
    )
    cost = share("total_tokens", spend.TOKENS_PER_PRICE_UNIT) * F.col("unit_price")
    return model_totals.join(
        spend.get_unit_prices(prices, "model"), "model_name", "left"
    ).agg(
        null_to_zero(F.sum("request_count")).alias("request_count"),
        null_to_zero(F.sum("error_count")).alias("error_count"),
        share(F.sum("error_count"), F.sum("request_count")).alias("error_rate"),
        share(F.sum("latency_sum"), F.sum("latency_count")).alias("avg_latency_ms"),
        null_to_zero(F.sum(cost)).alias("token_cost"),
    )


def _summarize_failed_logins(audit: DataFrame) -> DataFrame:
    source_ip = F.col("source_ip_address")
    count_desc_key = F.when(source_ip.isNotNull(), F.struct(-F.col("count"), source_ip))
    return (
        build_audit_facts(audit)
        .filter(is_failed_login())
        .groupBy(source_ip)
        .count()
        .agg(
            null_to_zero(F.sum("count")).alias("failed_logins"),
            F.min_by(source_ip, count_desc_key).alias("top_failed_ip"),
        )
    )


def _count_new_findings(
    findings: DataFrame, as_of: datetime, span: timedelta
) -> DataFrame:
    type_by_monitor = {
        "anomalies": F.col("anomaly_type"),
        "security": F.col("alert_type"),
    }
    new_findings = (
        filter_lookback(findings, "run_timestamp", as_of, 2 * span)
        .filter(F.col("monitor").isin(*type_by_monitor))
        .groupBy("monitor", lookup("monitor", type_by_monitor), subject())
        .agg(F.bool_and(is_recent("run_timestamp", as_of, span)).alias("is_new"))
        .filter("is_new")
    )
    return new_findings.agg(
        F.count_if(F.col("monitor") == "anomalies").alias("new_anomalies"),
        F.count_if(F.col("monitor") == "security").alias("new_security_alerts"),
    )
