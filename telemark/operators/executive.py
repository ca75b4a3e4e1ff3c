"""Single-row weekly executive summary of platform-wide metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.functions.measures import null_to_zero, percent, share
from telemark.functions.periods import WEEK, filter_lookback
from telemark.operators import evaluations, findings, serving, usage
from telemark.operators.facts import build_request_facts
from telemark.plans.stacking import union_by_name


def executive_summary(
    billing: DataFrame,
    requests: DataFrame,
    quality_scores: DataFrame,
    findings_log: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Summarize the week's cost, traffic, availability, eval pass rate, alerts and anomalies."""
    cost = usage.build_weekly_cost_summary(billing, as_of)
    traffic = build_request_facts(
        filter_lookback(requests, "event_time", as_of, WEEK)
    ).agg(
        F.count("*").alias("request_count"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        percent(F.sum("error_count"), F.count("*")).alias("error_rate_pct"),
    )
    availability = serving.compute_endpoint_uptime(requests, as_of, span=WEEK).agg(
        (100 - percent(F.sum("down_minutes"), F.sum("active_minutes"))).alias(
            "uptime_pct"
        ),
        F.count_if(~F.col("meets_target")).alias("endpoints_below_target"),
    )
    passed_count = F.sum(F.col("pass_rate") * F.col("evaluations"))
    eval_summary = evaluations.build_eval_scorecard(quality_scores, as_of).agg(
        share(passed_count, F.sum("evaluations")).alias("eval_pass_rate")
    )
    alerts = findings.count_security_alerts(findings_log, as_of, span=WEEK)
    urgent_alerts = alerts.filter(
        F.col("severity").isin(*findings.URGENT_SEVERITIES)
    ).agg(null_to_zero(F.sum("finding_count")).alias("urgent_security_alerts"))
    anomalies = findings.build_anomaly_history(findings_log, as_of).agg(
        F.count_if(~F.col("resolved")).alias("open_anomalies"),
        F.count_if("resolved").alias("resolved_anomalies"),
    )
    metrics = union_by_name(
        [
            cost.select("total_cost", "cost_change_pct", "top_spender"),
            traffic,
            availability,
            eval_summary,
            urgent_alerts,
            anomalies,
        ]
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))
