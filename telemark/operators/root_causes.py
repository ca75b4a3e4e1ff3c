"""Root cause hypotheses for current anomalies, with supporting evidence and remediations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.grades import lookup
from telemark.functions.measures import (
    FIRST_SERVER_ERROR_STATUS,
    clamp,
    is_error,
    null_to_zero,
    share,
)
from telemark.functions.periods import (
    EPOCH,
    HOUR,
    MINUTE,
    date_before,
    floor_time,
    is_recent,
    filter_lookback,
    to_micros,
    midnight,
    utc,
)
from telemark.operators import anomalies
from telemark.operators.facts import build_audit_facts, build_request_facts, sum_where
from telemark.operators.security import get_sensitive_events
from telemark.operators.trends import find_spike_consumers
from telemark.operators.usage import get_recent_usage
from telemark.plans.ordering import desc_sort_keys
from telemark.plans.stacking import explode_variants, union_by_name
from telemark.plans.tally import Tally
from telemark.session import materialize

REMEDIATIONS = {
    "consumer_growth": "Ask the consumer's owner what changed, and give it a budget alert.",
    "more_requests": "Confirm that the new traffic is wanted, then cache or reroute what you can.",
    "broad_growth": "Look for a platform-wide change of schedule, defaults or metering.",
    "usage_shortfall": "Wait for late billing records; if none come, look for a stopped workload.",
    "traffic_surge": "Add capacity to the endpoint, or rate-limit its newest callers.",
    "longer_requests": "Trim the prompts and cap the length of answers.",
    "model_switch": "Review the routing change, and move traffic back if it wasn't intended.",
    "workspace_changes": "Review the workspace's recent permission, secret and deletion events.",
    "server_faults": "Check the model server's health, and roll back its last release.",
    "rate_limiting": "Raise the quota, or make callers back off between retries.",
    "rejected_requests": "Check the callers' credentials and the format of their requests.",
    "failing_automation": "Lock the account until the source of the failed calls is known.",
    "single_source": "Find the job behind the address, and slow it down if it is unexpected.",
    "unexplained": "Nothing in the telemetry stands out: watch whether it persists.",
}

_ANOMALY_KEYS = ["anomaly_type", "resource_name", "hour_start", "action_name"]
_RATE_LIMITED_STATUS = 429
# Changes in the same workspace are only correlated with an anomaly, so they are down-weighted.
_COINCIDENCE_WEIGHT = 0.5
_TRAFFIC_AGG = Tally(
    by=("endpoint_name", "model_name", "workspace_id"),
    sums=("request_count", "error_count", "server_errors", "throttled", "total_tokens"),
    least=("first_time",),
)
_SENSITIVE_CHANGES_AGG = Tally(by=("workspace_id",), sums=("event_count",))
# Identifies a candidate time range for a serving anomaly and the end of its baseline period.
_RANGE_KEYS = ["anomaly_type", "range_start", "range_end", "baseline_end"]


def rank_root_cause_hypotheses(
    billing: DataFrame,
    requests: DataFrame,
    audit: DataFrame,
    as_of: datetime,
    *,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Rank each anomaly's root cause hypotheses by descending confidence.

    `confidence`, from 0 to 1, is the fraction of the observed load or errors attributable to a
    cause. Each anomaly's time range is compared with a baseline limited to the earlier period in
    which its endpoint existed. Data after `as_of` is ignored. An anomaly with no hypothesis at
    or above `min_confidence` is reported as unexplained.
    """
    as_of = utc(as_of)
    detected_anomalies = materialize(
        anomalies.detect_all_anomalies(billing, requests, audit, as_of)
    )
    traffic = materialize(_aggregate_traffic(requests, as_of))
    hypotheses = union_by_name(
        [
            _build_cost_hypotheses(billing, requests, detected_anomalies, as_of),
            _build_serving_hypotheses(
                _compare_endpoints_to_baseline(traffic, audit, as_of)
            ),
            _build_audit_hypotheses(audit, as_of),
        ]
    ).filter(F.col("confidence") >= min_confidence)

    join_key = F.struct(*_ANOMALY_KEYS, "upward").alias("subject")
    with_direction = detected_anomalies.withColumn(
        "upward", F.col("metric_value") >= F.col("baseline_value")
    )
    with_causes = (
        with_direction.select(join_key, *_ANOMALY_KEYS, "severity")
        .join(
            hypotheses.select(join_key, "cause", "confidence", "evidence"),
            "subject",
            "left",
        )
        .fillna({"cause": "unexplained", "confidence": 0.0, "evidence": ""})
    )
    rank_window = Window.partitionBy(*_ANOMALY_KEYS).orderBy(
        *desc_sort_keys("confidence", "evidence")
    )
    return with_causes.select(
        *_ANOMALY_KEYS,
        "severity",
        F.row_number().over(rank_window).alias("position"),
        "cause",
        "confidence",
        "evidence",
        lookup("cause", REMEDIATIONS).alias("remedy"),
    )


def _hypothesis_columns(
    confidence: Column, template: str, *values: Column | str
) -> dict[str, Column]:
    evidence = F.format_string(template, *values)
    return {"confidence": clamp(confidence, 0.0, 1.0), "evidence": evidence}


def _growth_share(factor_col: str) -> Column:
    """Return the fraction of the current value attributable to growth: 1 - 1 / factor."""
    return 1 - share(F.lit(1), factor_col)


def _build_cost_hypotheses(
    billing: DataFrame,
    requests: DataFrame,
    detected_anomalies: DataFrame,
    as_of: datetime,
) -> DataFrame:
    spikes = detected_anomalies.filter(F.col("anomaly_type") == "cost_spike")
    consumers = (
        find_spike_consumers(
            get_recent_usage(billing, as_of, anomalies.COST_BASELINE_DAYS)
        )
        .filter(F.col("usage_date") == date_before(as_of))
        .join(_compute_excess_traffic_share(requests, as_of), "endpoint_name", "left")
    )
    consumer_name = F.concat_ws(
        ", endpoint ", F.coalesce("workspace_id", F.lit("unknown")), "endpoint_name"
    )
    excess = F.col("excess_dbus")
    sku_metrics = consumers.groupBy(F.col("sku_name").alias("resource_name")).agg(
        F.max(F.struct(excess, consumer_name.alias("name")))["name"].alias("leader"),
        share(F.max(excess), F.sum(excess)).alias("led"),
        share(F.sum(excess * F.col("new_traffic")), F.sum(excess)).alias("served"),
        F.count("*").alias("consumers"),
    )
    growth_causes = explode_variants(
        "cause",
        {
            "consumer_growth": _hypothesis_columns(
                F.col("led"),
                "Workspace %s added %.0f%% of the extra usage",
                "leader",
                F.col("led") * 100,
            ),
            "more_requests": _hypothesis_columns(
                F.col("served"),
                "More requests account for %.0f%% of the extra usage",
                F.col("served") * 100,
            ),
            "broad_growth": _hypothesis_columns(
                1 - F.greatest("led", "served"),
                "%d consumers used more than usual",
                "consumers",
            ),
        },
    )
    billed_ratio = share("metric_value", "baseline_value")
    shortfall = _hypothesis_columns(
        1 - billed_ratio,
        "Only %.0f%% of a usual day is billed so far",
        billed_ratio * 100,
    )
    return union_by_name(
        [
            sku_metrics.select(
                "resource_name", F.lit(True).alias("upward"), growth_causes
            ),
            spikes.select(
                "resource_name",
                F.lit(False).alias("upward"),
                explode_variants("cause", {"usage_shortfall": shortfall}),
            ),
        ]
    ).withColumn("anomaly_type", F.lit("cost_spike"))


def _event_rate(count: Column, start: Column, end: Column) -> Column:
    """Return `count` per microsecond, using a minimum duration of one minute."""
    duration_micros = F.unix_micros(end) - F.unix_micros(start)
    return share(count, F.greatest(duration_micros, F.lit(to_micros(MINUTE))))


def _compute_excess_traffic_share(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the fraction of each endpoint's requests today in excess of its baseline rate."""
    baseline_start = midnight(date_before(as_of, anomalies.COST_BASELINE_DAYS))
    today_start = F.lit(midnight(as_of.date()))
    is_today = F.col("event_time") >= today_start
    baseline_rate = _event_rate(F.count_if(~is_today), F.min("event_time"), today_start)
    excess_share = 1 - share(
        baseline_rate, _event_rate(F.count_if(is_today), today_start, F.lit(as_of))
    )
    recent_requests = filter_lookback(
        requests, "event_time", as_of, as_of - baseline_start
    )
    return recent_requests.groupBy("endpoint_name").agg(
        clamp(excess_share, 0.0, 1.0).alias("new_traffic")
    )


def _aggregate_by_range(
    facts: DataFrame, aggregation: Tally, as_of: datetime
) -> DataFrame:
    """Apply `aggregation` to each time range (`_RANGE_KEYS`) and its baseline in one scan.

    The `recent` column is true for the range itself and false for its baseline.
    """
    recent_start = as_of - anomalies.LATENCY_RECENT_WINDOW
    error_start = as_of - anomalies.ERROR_RATE_WINDOW
    hourly_aggs = aggregation(
        filter_lookback(facts, "event_time", as_of, anomalies.LATENCY_BASELINE_WINDOW),
        [
            floor_time("event_time", HOUR).alias("hour"),
            is_recent("event_time", as_of, anomalies.ERROR_RATE_WINDOW).alias(
                "in_error_span"
            ),
        ],
    )

    def build_range_struct(
        anomaly_type: str, in_range: Column, *bounds: datetime
    ) -> Column:
        fields = (
            F.lit(value).alias(name)
            for name, value in zip(_RANGE_KEYS, (anomaly_type, *bounds))
        )
        return F.struct(*fields, in_range.alias("recent"))

    in_range = F.col("in_error_span")
    ranges = [
        build_range_struct(
            "error_rate_spike", in_range, error_start, as_of, error_start
        )
    ]
    start = recent_start + (EPOCH - recent_start) % HOUR
    baseline_end = start
    while start <= as_of:
        in_range = F.when(F.col("hour") == start, True).when(
            F.col("hour") < baseline_end, False
        )
        # Treat a partial hour as a full one so its first requests aren't extrapolated to a surge.
        ranges.append(
            build_range_struct(
                "latency_spike", in_range, start, start + HOUR, baseline_end
            )
        )
        start += HOUR
    with_ranges = hourly_aggs.select("*", F.inline(F.array(*ranges))).dropna(
        subset="recent"
    )
    return aggregation(with_ranges, [*_RANGE_KEYS, "recent"])


def _aggregate_traffic(requests: DataFrame, as_of: datetime) -> DataFrame:
    return _aggregate_by_range(
        build_request_facts(requests).withColumns(
            {
                "server_errors": is_error(
                    "status_code", FIRST_SERVER_ERROR_STATUS
                ).cast("int"),
                "throttled": (F.col("status_code") == _RATE_LIMITED_STATUS).cast("int"),
                "first_time": F.col("event_time"),
            }
        ),
        _TRAFFIC_AGG,
        as_of,
    )


def _compare_endpoints_to_baseline(
    traffic: DataFrame, audit: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare each endpoint's metrics in each time range with that range's baseline."""
    in_range = F.col("recent")
    in_baseline = ~F.col("recent")
    endpoint_keys = (*_RANGE_KEYS, "endpoint_name")

    def tokens_per_request(in_period: Column) -> Column:
        return share(
            sum_where("total_tokens", in_period), sum_where("request_count", in_period)
        )

    def error_share(count_col: str) -> Column:
        return share(sum_where(count_col, in_range), sum_where("error_count", in_range))

    def traffic_share(in_period: Column, key: str) -> Column:
        request_count = sum_where("request_count", in_period)
        group_count = null_to_zero(
            request_count.over(Window.partitionBy(*endpoint_keys, key))
        )
        return share(
            group_count, request_count.over(Window.partitionBy(*endpoint_keys))
        )

    change_ratios = _compute_sensitive_change_ratios(audit, as_of)
    shares = traffic.join(
        change_ratios, [*_RANGE_KEYS, "workspace_id"], "left"
    ).withColumns(
        {
            "model_gain": traffic_share(in_range, "model_name")
            - traffic_share(in_baseline, "model_name"),
            "exposure": traffic_share(in_range, "workspace_id")
            * _growth_share("change_factor"),
        }
    )
    baseline_rate = _event_rate(
        sum_where("request_count", in_baseline),
        F.min("first_time"),
        F.col("baseline_end"),
    )
    current_rate = _event_rate(
        sum_where("request_count", in_range), F.col("range_start"), F.col("range_end")
    )
    return shares.groupBy(
        *_RANGE_KEYS, F.col("endpoint_name").alias("resource_name")
    ).agg(
        share(current_rate, baseline_rate).alias("load"),
        share(tokens_per_request(in_range), tokens_per_request(in_baseline)).alias(
            "length"
        ),
        error_share("server_errors").alias("faults"),
        error_share("throttled").alias("throttled"),
        F.max(F.struct("model_gain", "model_name")).alias("switch"),
        F.max(F.struct("exposure", "workspace_id", "change_factor")).alias("changes"),
    )


def _build_serving_hypotheses(endpoints: DataFrame) -> DataFrame:
    def build_error_hypothesis(
        error_share: Column, description: str
    ) -> dict[str, Column]:
        return _hypothesis_columns(
            error_share, f"%.0f%% of recent errors are {description}", error_share * 100
        )

    common_causes = {
        "traffic_surge": _hypothesis_columns(
            _growth_share("load"), "Traffic is %.1f times the usual", "load"
        ),
        "model_switch": _hypothesis_columns(
            F.col("switch.model_gain"),
            "Model %s took over %.0f%% of the traffic",
            "switch.model_name",
            F.col("switch.model_gain") * 100,
        ),
        "workspace_changes": _hypothesis_columns(
            F.col("changes.exposure") * _COINCIDENCE_WEIGHT,
            "Workspace %s saw %.1f times its usual sensitive changes",
            "changes.workspace_id",
            "changes.change_factor",
        ),
    }
    causes_by_type = {
        "latency_spike": common_causes
        | {
            "longer_requests": _hypothesis_columns(
                _growth_share("length"),
                "Requests have %.1f times the usual tokens",
                "length",
            ),
        },
        "error_rate_spike": common_causes
        | {
            "server_faults": build_error_hypothesis(F.col("faults"), "server faults"),
            "rate_limiting": build_error_hypothesis(F.col("throttled"), "rate limits"),
            "rejected_requests": build_error_hypothesis(
                1 - F.col("faults") - F.col("throttled"), "rejections"
            ),
        },
    }
    hour_start = F.when(F.col("anomaly_type") == "latency_spike", F.col("range_start"))
    return union_by_name(
        endpoints.filter(F.col("anomaly_type") == anomaly_type).select(
            "anomaly_type",
            "resource_name",
            hour_start.alias("hour_start"),
            explode_variants("cause", causes),
        )
        for anomaly_type, causes in causes_by_type.items()
    ).withColumn("upward", F.lit(True))


def _compute_sensitive_change_ratios(audit: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the ratio of observed to expected sensitive changes per workspace and time range.

    The expected count is derived from the baseline rate, with a minimum of 1.
    """
    changes = get_sensitive_events(
        filter_lookback(audit, "event_time", as_of, anomalies.LATENCY_BASELINE_WINDOW)
    )
    counts = _aggregate_by_range(
        changes.withColumn("event_count", F.lit(1)), _SENSITIVE_CHANGES_AGG, as_of
    )
    baseline_start = F.lit(as_of - anomalies.LATENCY_BASELINE_WINDOW)
    baseline_rate = _event_rate(
        sum_where("event_count", ~F.col("recent")),
        baseline_start,
        F.col("baseline_end"),
    )
    expected_count = F.greatest(
        baseline_rate * (F.unix_micros("range_end") - F.unix_micros("range_start")),
        F.lit(1),
    )
    factor = share(sum_where("event_count", F.col("recent")), expected_count)
    return counts.groupBy(*_RANGE_KEYS, "workspace_id").agg(
        factor.alias("change_factor")
    )


def _build_audit_hypotheses(audit: DataFrame, as_of: datetime) -> DataFrame:
    recent_events = build_audit_facts(
        filter_lookback(audit, "event_time", as_of, anomalies.AUDIT_VOLUME_WINDOW)
    )
    calls_by_ip = recent_events.groupBy(
        "user_email", "action_name", "source_ip_address"
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(is_error("status_code")).alias("failures"),
    )
    user_metrics = calls_by_ip.groupBy(
        F.col("user_email").alias("resource_name"), "action_name"
    ).agg(
        share(F.sum("failures"), F.sum("calls")).alias("failing"),
        share(F.max("calls"), F.sum("calls")).alias("focus"),
        F.max(F.struct("calls", "source_ip_address")).alias("busiest"),
    )
    causes = explode_variants(
        "cause",
        {
            "failing_automation": _hypothesis_columns(
                F.col("failing"), "%.0f%% of the calls failed", F.col("failing") * 100
            ),
            "single_source": _hypothesis_columns(
                F.col("focus"),
                "%.0f%% of the calls came from %s",
                F.col("focus") * 100,
                "busiest.source_ip_address",
            ),
        },
    )
    return user_metrics.select(
        F.lit("audit_volume").alias("anomaly_type"),
        "resource_name",
        "action_name",
        F.lit(True).alias("upward"),
        causes,
    )
