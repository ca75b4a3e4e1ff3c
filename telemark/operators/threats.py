"""Audit log analysis: user and IP activity, permission drift and attack detection."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.functions.actions import is_failed_login, is_login
from telemark.functions.grades import first_match
from telemark.functions.measures import exceeds, is_true, is_error, null_to_zero, share
from telemark.functions.periods import (
    DAY,
    HOUR,
    MINUTE,
    is_recent,
    filter_lookback,
    time_bucket_index,
    utc,
)
from telemark.operators.facts import build_audit_facts, sum_where
from telemark.plans.components import connected_components
from telemark.plans.salting import salted_left_join
from telemark.plans.timelines import count_events_in_range
from telemark.session import materialize

GRANT_KEYS = ("securable", "principal", "privilege")


def suspicious_ips(
    audit: DataFrame,
    as_of: datetime,
    *,
    span: timedelta = 2 * DAY,
    high_threshold: int = 10,
    medium_threshold: int = 6,
) -> DataFrame:
    """Summarize activity per source IP and assign a risk level from its failed login count."""
    failure_count = F.count_if(is_failed_login())
    login_count = F.count_if(is_login())
    risk = first_match(
        {
            "HIGH": failure_count >= high_threshold,
            "MEDIUM": failure_count >= medium_threshold,
        },
        "LOW",
    )
    recent_events = build_audit_facts(filter_lookback(audit, "event_time", as_of, span))
    return (
        recent_events.filter(F.col("source_ip_address").isNotNull())
        .groupBy("source_ip_address")
        .agg(
            failure_count.alias("failed_logins"),
            (login_count - failure_count).alias("successful_logins"),
            (F.count("*") - login_count).alias("other_actions"),
            risk.alias("risk"),
        )
    )


def user_activity(
    audit: DataFrame, as_of: datetime, *, span: timedelta = 6 * HOUR
) -> DataFrame:
    """Count events, failures and distinct source IPs per user and action."""
    recent_events = build_audit_facts(filter_lookback(audit, "event_time", as_of, span))
    return recent_events.groupBy("user_email", "action_name").agg(
        F.count("*").alias("action_count"),
        F.count_if(is_error("status_code")).alias("failure_count"),
        F.count_distinct("source_ip_address").alias("ip_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def action_volume_vs_baseline(
    audit: DataFrame, as_of: datetime, *, baseline_days: int = 7, factor: float = 2
) -> DataFrame:
    """Compare each action's count in the last day with its baseline daily average.

    Actions with no baseline events also trigger an alert.
    """
    is_current = is_recent("event_time", as_of, DAY)
    current_count = F.count_if(is_current)
    baseline_per_day = share(F.count_if(~is_current), baseline_days)
    events = filter_lookback(audit, "event_time", as_of, (baseline_days + 1) * DAY)
    return events.groupBy("service_name", "action_name").agg(
        current_count.alias("current_count"),
        baseline_per_day.alias("baseline_per_day"),
        share(current_count, baseline_per_day).alias("ratio"),
        exceeds(current_count, baseline_per_day * factor).alias("alert"),
    )


def get_current_grants(audit: DataFrame, as_of: datetime) -> DataFrame:
    """Return the grants active at `as_of`, each with its latest grant time and grantor."""
    grant_states = (
        _get_grant_changes(audit, as_of)
        .groupBy(*GRANT_KEYS)
        .agg(F.max("change").alias("now"))
    )
    return grant_states.filter("now.held").select(
        *GRANT_KEYS, "now.changed_at", "now.changed_by"
    )


def detect_permission_drift(
    audit: DataFrame, as_of: datetime, *, span: timedelta = DAY
) -> DataFrame:
    """Return grants gained or lost over the lookback window, excluding reverted changes."""
    is_baseline = F.col("change.changed_at") <= F.lit(utc(as_of) - span)
    grant_states = (
        _get_grant_changes(audit, as_of)
        .groupBy(*GRANT_KEYS)
        .agg(
            F.max("change").alias("now"),
            F.max(F.when(is_baseline, F.col("change"))).alias("then"),
        )
    )
    return grant_states.filter(F.col("now.held") != is_true(F.col("then.held"))).select(
        *GRANT_KEYS,
        first_match({"gained": F.col("now.held")}, "lost").alias("drift"),
        "now.changed_at",
        "now.changed_by",
    )


def detect_logins_after_failures(
    audit: DataFrame, *, span: timedelta = 30 * MINUTE, min_failures: int = 10
) -> DataFrame:
    """Find likely account takeovers: successful logins after a burst of failures for that user."""
    login_columns = ["event_id", "event_time", "user_email", "source_ip_address"]
    logins = (
        build_audit_facts(audit)
        .filter(
            is_login()
            & F.col("event_time").isNotNull()
            & F.col("user_email").isNotNull()
        )
        .select(*login_columns, is_error("status_code").alias("failed"))
    )
    logins = materialize(
        _filter_burst_candidates(logins, span, min_failures).distinct()
    )

    # Count each login at two grains: per account (null `address`), and per account and source IP.
    scopes = F.array_distinct(F.array(F.lit(None), "source_ip_address"))
    scoped_logins = logins.withColumn("address", F.explode(scopes))
    failure_counts = count_events_in_range(
        scoped_logins.filter(~F.col("failed")).drop("failed"),
        scoped_logins.filter("failed"),
        ["user_email", "address"],
        "event_time",
        start=-span,
        end=timedelta(0),
    )
    is_account_scope = F.col("address").isNull()
    successful_logins = failure_counts.groupBy(*login_columns).agg(
        sum_where("nearby_count", is_account_scope).alias("failures_before"),
        null_to_zero(sum_where("nearby_count", ~is_account_scope)).alias(
            "same_ip_failures"
        ),
        F.min("nearby_first").alias("first_failure"),
    )
    return successful_logins.filter(F.col("failures_before") >= min_failures)


def detect_attack_campaigns(audit: DataFrame, *, min_failures: int = 2) -> DataFrame:
    """Find campaigns as connected components of accounts and IPs linked by repeated failed logins.

    Returns one row per edge. Each campaign is identified by its lexicographically smallest account.
    """
    edge_keys = ["user_email", "source_ip_address"]
    failures = (
        build_audit_facts(audit).filter(is_failed_login()).dropna(subset=edge_keys)
    )
    edges = materialize(
        failures.groupBy(*edge_keys)
        .agg(F.count_distinct("event_id").alias("failed_logins"))
        .filter(F.col("failed_logins") >= min_failures)
    )
    # The prefixes prevent node ID collisions and make accounts sort before addresses.
    account_node = F.concat(F.lit("account:"), "user_email")
    address_node = F.concat(F.lit("address:"), "source_ip_address")
    node_components = connected_components(
        edges.select(account_node.alias("account"), address_node.alias("address"))
    )
    is_account = F.col("node").startswith("account:")
    component_sizes = node_components.groupBy("component").agg(
        F.count_if(is_account).alias("campaign_accounts"),
        F.count_if(~is_account).alias("campaign_addresses"),
    )
    labeled_edges = materialize(
        salted_left_join(
            edges.withColumn("node", account_node),
            node_components,
            "node",
            "source_ip_address",
        )
    )
    return salted_left_join(
        labeled_edges, component_sizes, "component", F.concat(*edge_keys)
    ).select(
        *edges.columns,
        F.regexp_replace("component", "^account:", "").alias("campaign"),
        "campaign_accounts",
        "campaign_addresses",
    )


def _get_grant_changes(audit: DataFrame, as_of: datetime) -> DataFrame:
    """Return successful grants and revocations up to `as_of` as `change` structs.

    The structs sort by time, so the maximum for a grant is its latest change.
    """
    action = F.col("action_name")
    change = F.struct(
        F.col("event_time").alias("changed_at"),
        "event_id",
        (action == "grantPermission").alias("held"),
        F.col("user_email").alias("changed_by"),
    )
    return (
        build_audit_facts(audit)
        .filter(
            action.isin("grantPermission", "revokePermission")
            & ~is_error("status_code")
        )
        .filter(F.col("event_time") <= F.lit(utc(as_of)))
        .select(
            *(F.col("request_params")[key].alias(key) for key in GRANT_KEYS),
            change.alias("change"),
        )
        .dropna(subset=list(GRANT_KEYS))
    )


def _filter_burst_candidates(
    logins: DataFrame, span: timedelta, min_failures: int
) -> DataFrame:
    """Pre-filter logins to pairs of adjacent time buckets with enough failures for a burst.

    This is safe because a burst always falls within two adjacent buckets of width `span`.
    """
    bucket = time_bucket_index("event_time", span)
    candidate_buckets = (
        logins.filter("failed")
        .select("user_email", F.explode(F.array(bucket, bucket + 1)).alias("later"))
        .groupBy("user_email", "later")
        .count()
        .filter(F.col("count") >= min_failures)
        .select(
            "user_email",
            F.explode(F.array(F.col("later") - 1, "later")).alias("bucket"),
        )
    )
    candidate_logins = logins.withColumn("bucket", bucket).join(
        candidate_buckets, ["user_email", "bucket"], "left_semi"
    )
    return candidate_logins.select(*logins.columns)
