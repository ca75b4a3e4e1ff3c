"""Build monitor result rows from model replies, with rule-based fallbacks for invalid replies.

The functions take the output of `apply_reply_schema`: `run_id`, `run_timestamp`, `raw_response`
and `reply`. Runs with a `workspace_id` are scoped to that workspace's telemetry. All fallback
runs share the same telemetry scans. Result rows omit the raw response, which
`with_raw_response` joins in as the final step.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.assistant.replies import extract_json_number
from telemark.functions.measures import is_true, null_to_zero
from telemark.operators import anomalies, quality, security, serving, sla, workload
from telemark.operators.serving import ENDPOINT_MODEL_KEYS
from telemark.plans.ordering import asc_sort_keys, desc_sort_keys, top_n
from telemark.plans.runs import MultiRun
from telemark.plans.stacking import union_by_name
from telemark.session import materialize
from telemark.sources.schemas import FINDING_COLUMNS

EXCERPT_LENGTH = 500


def with_excerpts(replies: DataFrame) -> DataFrame:
    """Truncate `raw_response` to the excerpt used in fallback rows; null it for valid replies."""
    return replies.withColumn(
        "raw_response", F.when(F.isnull("reply"), _truncate_response(""))
    )


def with_raw_response(verdicts: DataFrame, replies: DataFrame) -> DataFrame:
    """Join in `raw_response`. It is empty for cost findings, as their run's summary row has it."""
    text = _coalesce_text("raw_response")
    if "analysis_type" in verdicts.columns:
        text = F.when(F.col("analysis_type") == "agent_finding", "").otherwise(text)
    joined = verdicts.join(replies.select("run_id", "raw_response"), "run_id")
    return joined.withColumn("raw_response", text)


def build_cost_verdicts(replies: DataFrame) -> DataFrame:
    """Build a summary at position 0, then the findings. Fall back to a raw excerpt at position 0."""
    defaults = {
        "total_cost": F.lit(0.0),
        "cost_change_pct": F.lit(0.0),
        "recommendations": F.lit(""),
    }
    summary_columns = {"position": F.lit(0), "agent_name": F.lit("ALL")}
    summaries = replies.filter(F.col("reply").isNotNull()).withColumns(
        summary_columns
        | {
            "analysis_type": F.lit("weekly_summary"),
            "summary": _coalesce_text("reply.summary"),
            "total_cost": _double_or_zero("reply.total_cost"),
            "cost_change_pct": _double_or_zero("reply.cost_change_pct"),
            "recommendations": _serialize_recommendations(),
        }
    )
    findings = _explode_items(replies, "findings").withColumns(
        defaults
        | {
            "analysis_type": F.lit("agent_finding"),
            "agent_name": _coalesce_text(
                "item.name", "item.agent_name", default="unknown"
            ),
            "summary": _coalesce_text("item.finding"),
        }
    )
    fallback = _get_invalid_replies(replies).withColumns(
        summary_columns
        | defaults
        | {
            "analysis_type": F.lit("raw_analysis"),
            "summary": _truncate_response("No response"),
        }
    )
    return _union_results("cost", summaries, findings, fallback)


def build_performance_verdicts(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Join verdicts to the metrics of each endpoint's slowest model. Fall back to the SLA rule."""
    verdicts = _explode_items(replies, "endpoint_health").withColumns(
        {
            "endpoint_name": _coalesce_text("item.endpoint_name", default="unknown"),
            "sla_status": _coalesce_text("item.status", default="UNKNOWN"),
            "summary": _coalesce_text("item.details"),
            "recommendations": _serialize_recommendations(),
        }
    )
    runs = _get_runs(replies)
    all_metrics = sla.with_sla_status(
        serving.compute_endpoint_metrics(requests, runs, percentiles=[95])
    )
    required_metrics = _filter_required_metrics(
        all_metrics, runs, verdicts, _get_invalid_replies(replies)
    )
    metric_columns = ("avg_latency_ms", "p95_latency_ms", "error_rate")
    # Materialize once, since both the model verdicts and the fallback rows use these metrics.
    metrics = materialize(
        required_metrics.select(
            *runs.keys, *ENDPOINT_MODEL_KEYS, *metric_columns, "sla_status"
        )
    )
    slowest_first = desc_sort_keys("avg_latency_ms", *ENDPOINT_MODEL_KEYS)

    endpoint_keys = [*runs.keys, "endpoint_name"]
    slowest_models = top_n(metrics, 1, slowest_first, endpoint_keys).withColumnRenamed(
        "sla_status", "ruled"
    )
    verdicts = verdicts.join(slowest_models, endpoint_keys, "left").withColumns(
        {
            name: F.when(F.isnull("ruled"), 0.0).otherwise(F.col(name))
            for name in metric_columns
        }
    )

    fallback = (
        _get_invalid_replies(replies)
        .join(metrics, list(runs.keys))
        .withColumns(
            {
                "position": _row_number_in_run(slowest_first),
                "summary": _truncate_response("No response"),
                "recommendations": F.lit(""),
            }
        )
    )
    return _union_results("performance", verdicts, fallback)


def build_quality_verdicts(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the model's scores and drift flags. Fall back to a score based only on errors."""
    endpoint_name = _coalesce_text("item.endpoint_name", default="unknown")
    scores = _explode_items(replies, "quality_report").withColumns(
        {
            "endpoint_name": endpoint_name,
            "overall_score": _double_or_zero("item.overall_score"),
            "drift_detected": is_true(
                F.array_contains("reply.drift_alerts.endpoint_name", endpoint_name)
            ),
            "summary": _coalesce_text("item.notes", "item.status"),
            "recommendations": _serialize_recommendations(),
        }
    )
    fallback = _build_fallback_rows(
        replies, lambda runs: quality.compute_error_quality_score(requests, runs)
    )
    fallback = fallback.withColumns(
        {
            "position": _row_number_in_run(asc_sort_keys(*ENDPOINT_MODEL_KEYS)),
            "summary": _truncate_response("No response"),
            "recommendations": F.lit(""),
        }
    )
    return _union_results("quality", scores, fallback)


def build_query_verdicts(replies: DataFrame, query_history: DataFrame) -> DataFrame:
    """Return the model's optimizations. Fall back to the five slowest statements."""
    optimizations = _explode_items(replies, "optimizations").withColumns(
        {
            "query_id": _coalesce_text("item.query_id", "item.statement_id"),
            "query_text": F.substring(
                _coalesce_text("item.query_text"), 1, workload.FINDING_TEXT_LENGTH
            ),
            "estimated_cost": null_to_zero(
                extract_json_number(F.col("item.estimated_savings"))
            ),
            "duration_ms": F.lit(0.0),
            "optimization_suggestion": _coalesce_text("item.suggestion"),
            "priority": _coalesce_text("item.priority", default="MEDIUM"),
        }
    )
    fallback = _build_fallback_rows(
        replies, lambda runs: workload.build_slow_query_findings(query_history, runs)
    )
    fallback = fallback.withColumns(
        {
            "query_text": _coalesce_text("query_text"),
            "optimization_suggestion": _truncate_response(""),
        }
    )
    return _union_results("queries", optimizations, fallback)


def build_security_verdicts(replies: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the model's alerts. Fall back to one manual review alert if the audit log warrants it."""
    alerts = _explode_items(replies, "alerts").withColumns(
        {
            "severity": _coalesce_text("item.severity", default="LOW"),
            "alert_type": _coalesce_text("item.alert_type", default="unknown"),
            "user_name": _coalesce_text("item.user_name"),
            "description": _coalesce_text("item.description"),
            "action_recommended": _coalesce_text("item.action_recommended"),
        }
    )
    fallback = _build_fallback_rows(
        replies, lambda runs: security.build_security_scan_alert(audit, runs)
    )
    fallback = fallback.withColumns(
        {"position": F.lit(1), "description": _truncate_response("Scan completed")}
    )
    return _union_results("security", alerts, fallback)


def build_anomaly_verdicts(
    replies: DataFrame, billing: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the model's anomalies. Fall back to cost and latency z-score findings."""
    model_anomalies = _explode_items(replies, "anomalies").withColumns(
        {
            "anomaly_type": _coalesce_text("item.anomaly_type", default="unknown"),
            "resource_name": _coalesce_text("item.resource_name", default="unknown"),
            "severity": _coalesce_text("item.severity", default="LOW"),
            "description": _coalesce_text("item.description"),
            "metric_value": _double_or_zero("item.metric_value"),
            "baseline_value": _double_or_zero("item.baseline_value"),
            "deviation_pct": _double_or_zero("item.deviation_pct"),
        }
    )
    fallback = _build_fallback_rows(
        replies, lambda runs: anomalies.build_zscore_findings(billing, requests, runs)
    )
    sort_keys = asc_sort_keys("anomaly_type", "resource_name", "hour_start")
    return _union_results(
        "anomalies",
        model_anomalies,
        fallback.withColumn("position", _row_number_in_run(sort_keys)),
    )


def _get_runs(replies: DataFrame) -> MultiRun:
    scope_columns = ["workspace_id"] if "workspace_id" in replies.columns else []
    return MultiRun.listed_in(replies, scope_columns)


def _get_invalid_replies(replies: DataFrame) -> DataFrame:
    return replies.filter(F.col("reply").isNull())


def _filter_required_metrics(
    metrics: DataFrame, runs: MultiRun, verdicts: DataFrame, invalid_replies: DataFrame
) -> DataFrame:
    """Keep `metrics` for the endpoints in `verdicts`, and all metrics for runs in `invalid_replies`.

    Endpoint names are matched by a 32-bit hash, so collisions may retain extra rows.
    """
    name_hash = F.hash("endpoint_name")
    required = union_by_name(
        [
            verdicts.select(*runs.keys, name_hash.alias("name")),
            invalid_replies.select(*runs.keys),
        ]
    )
    required_by_run = required.groupBy(*runs.keys).agg(
        F.collect_set("name").alias("names"),
        F.bool_or(F.isnull("name")).alias("needs_all"),
    )
    is_required = F.col("needs_all") | F.array_contains("names", name_hash)
    return (
        runs.with_details(metrics, required_by_run)
        .filter(is_required)
        .select(*metrics.columns)
    )


def _build_fallback_rows(
    replies: DataFrame, rule: Callable[[MultiRun], DataFrame]
) -> DataFrame:
    """Join each invalid reply to the rows that `rule` produces for its run."""
    runs = _get_runs(_get_invalid_replies(replies))
    return _get_invalid_replies(replies).join(rule(runs), list(runs.keys))


def _explode_items(replies: DataFrame, field_name: str) -> DataFrame:
    items = replies.select(
        "*", F.posexplode(f"reply.{field_name}").alias("index", "item")
    )
    return items.withColumn("position", F.col("index") + 1)


def _union_results(monitor: str, *dfs: DataFrame) -> DataFrame:
    columns = ("run_id", "position", *FINDING_COLUMNS[monitor], "run_timestamp")
    return union_by_name(df.select(*columns) for df in dfs)


def _row_number_in_run(sort_keys: Sequence[Column]) -> Column:
    return F.row_number().over(Window.partitionBy("run_id").orderBy(*sort_keys))


def _coalesce_text(*columns: str, default: str = "") -> Column:
    return F.coalesce(*columns, F.lit(default))


def _double_or_zero(column: str) -> Column:
    return null_to_zero(F.col(column).cast("double"))


def _serialize_recommendations() -> Column:
    return F.coalesce(
        F.nullif(F.to_json("reply.recommendations"), F.lit("null")), F.lit("[]")
    )


def _truncate_response(default: str) -> Column:
    excerpt = F.substring("raw_response", 1, EXCERPT_LENGTH)
    return F.coalesce(F.nullif(excerpt, F.lit("")), F.lit(default))
