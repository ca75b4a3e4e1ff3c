"""Security checks that raise alerts for event bursts and sensitive actions in the audit log."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions import actions
from telemark.functions.grades import first_match, lookup
from telemark.functions.periods import HOUR, MINUTE, filter_lookback
from telemark.operators.facts import build_audit_facts
from telemark.plans.runs import RunSpec, as_runs
from telemark.plans.stacking import union_by_name
from telemark.plans.tally import Tally

SCAN_WINDOW = 30 * MINUTE


@dataclass(frozen=True)
class Check:
    """Alert rule that triggers when a user has at least `min_events` matching events in `span`.

    `split_by` lists additional grouping columns. Once the event count reaches `critical_from`,
    the alert is escalated to CRITICAL regardless of `severity`.
    """

    alert_type: str
    matches: Callable[[], Column]
    events: str
    advice: str
    severity: str
    span: timedelta = SCAN_WINDOW
    min_events: int = 1
    split_by: tuple[str, ...] = ()
    critical_from: int | None = None


FAILED_LOGINS = Check(
    "failed_logins",
    actions.is_failed_login,
    events="failed logins",
    advice="Block the address if it is unknown, and have the user reset their credentials.",
    severity="HIGH",
    min_events=2,
    split_by=("source_ip_address",),
    critical_from=10,
)
PERMISSION_CHANGES = Check(
    "permission_changes",
    actions.is_permission_change,
    events="permission changes",
    advice="Confirm that the changes were approved, and undo those that weren't.",
    severity="MEDIUM",
    span=HOUR,
    critical_from=10,
)
TOKEN_BURST = Check(
    "token_burst",
    actions.is_token_creation,
    events="new access tokens",
    advice="Ask what the tokens are for, and revoke those that aren't needed.",
    severity="MEDIUM",
    span=HOUR,
    min_events=2,
)
HIGH_VOLUME = Check(
    "high_volume",
    actions.is_any_action,
    events="calls of one action",
    advice="Find the automation behind the calls, and rate-limit it if it is unexpected.",
    severity="MEDIUM",
    min_events=50,
    split_by=("service_name", "action_name"),
)
DELETIONS = Check(
    "deletions",
    actions.is_deletion,
    events="deletions",
    advice="Confirm the deletions with their owners, and restore what is still needed.",
    severity="HIGH",
    critical_from=10,
)
SECRET_CHANGES = Check(
    "secret_changes",
    actions.is_secret_change,
    events="secret changes",
    advice="Confirm the changes, and rotate the secrets if nobody owns up to them.",
    severity="HIGH",
)
ALL_CHECKS = (
    FAILED_LOGINS,
    PERMISSION_CHANGES,
    TOKEN_BURST,
    HIGH_VOLUME,
    DELETIONS,
    SECRET_CHANGES,
)

GROUPING_COLUMNS = ("source_ip_address", "service_name", "action_name")
CHECK_COUNTS_AGG = Tally(
    by=("alert_type", "user_email", *GROUPING_COLUMNS),
    sums=("event_count",),
    least=("first_time",),
    greatest=("last_time",),
)

_EVENT_COLUMNS = (
    "event_time",
    "user_email",
    "service_name",
    "action_name",
    "source_ip_address",
)


def group_checks_by_window(checks: Sequence[Check]) -> dict[timedelta, list[Check]]:
    """Group checks by their lookback window."""
    return {
        span: [c for c in checks if c.span == span] for span in (c.span for c in checks)
    }


def match_events_to_checks(audit: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per event and matching check, with unused grouping columns set to null."""
    matched_types = F.array(
        *(F.when(check.matches(), check.alert_type) for check in checks)
    )
    grouping_exprs = {
        name: F.when(
            F.col("alert_type").isin(
                [c.alert_type for c in checks if name in c.split_by]
            ),
            F.col(name),
        )
        for name in GROUPING_COLUMNS
    }
    return (
        build_audit_facts(audit)
        .filter(reduce(or_, (check.matches() for check in checks)))
        .withColumn("alert_type", F.explode(matched_types))
        .filter(F.col("alert_type").isNotNull())
        .withColumns(grouping_exprs)
    )


def meets_alert_threshold(checks: Sequence[Check], event_count: Column) -> Column:
    """Return whether `event_count` reaches `min_events` for a `CHECK_COUNTS_AGG` row's check."""
    return event_count >= lookup(
        "alert_type", {check.alert_type: check.min_events for check in checks}
    )


def get_triggered_checks(
    audit: DataFrame, run_spec: RunSpec, checks: Sequence[Check]
) -> DataFrame:
    """Return the `CHECK_COUNTS_AGG` rows that meet their alert threshold.

    Checks with the same lookback window share one scan.
    """
    runs, count_dfs = as_runs(run_spec), []
    for span, window_checks in group_checks_by_window(checks).items():
        count_dfs.append(
            runs.trailing(
                match_events_to_checks(audit, window_checks),
                "event_time",
                span,
                CHECK_COUNTS_AGG,
            )
        )
    return union_by_name(count_dfs).filter(
        meets_alert_threshold(checks, F.col("event_count"))
    )


def failed_logins(
    audit: DataFrame, as_of: datetime, check: Check = FAILED_LOGINS
) -> DataFrame:
    """Find users with repeated failed logins from one IP address (default: last 30 minutes)."""
    return _detect_bursts(audit, as_of, check)


def detect_token_bursts(
    audit: DataFrame, as_of: datetime, check: Check = TOKEN_BURST
) -> DataFrame:
    """Find users who created multiple access tokens (default: last hour)."""
    return _detect_bursts(audit, as_of, check)


def detect_high_volume_actions(
    audit: DataFrame, as_of: datetime, check: Check = HIGH_VOLUME
) -> DataFrame:
    """Find users with a high call volume for a single action (default: last 30 minutes)."""
    return _detect_bursts(audit, as_of, check)


def permission_changes(
    audit: DataFrame, as_of: datetime, *, span: timedelta = HOUR
) -> DataFrame:
    """Return recent permission change attempts, with parameters formatted as `key=value;...`."""
    params = F.col("request_params")
    param_pairs = F.transform(
        F.sort_array(F.map_keys(params)),
        lambda key: F.concat(key, F.lit("="), F.coalesce(params[key], F.lit(""))),
    )
    recent_events = build_audit_facts(filter_lookback(audit, "event_time", as_of, span))
    return recent_events.filter(actions.is_permission_change()).select(
        "event_id",
        *_EVENT_COLUMNS,
        F.array_join(param_pairs, ";").alias("request_params"),
    )


def sensitive_actions(
    audit: DataFrame, as_of: datetime, *, span: timedelta = SCAN_WINDOW
) -> DataFrame:
    """Return recent attempts to delete a resource or change a secret."""
    recent_events = build_audit_facts(filter_lookback(audit, "event_time", as_of, span))
    sensitive_events = recent_events.filter(
        actions.is_deletion() | actions.is_secret_change()
    )
    return sensitive_events.select("event_id", *_EVENT_COLUMNS, "status_code")


def get_sensitive_events(audit: DataFrame) -> DataFrame:
    """Permission changes, deletions and secret changes of any time, with what they targeted."""
    categories = {
        "permission_change": actions.is_permission_change(),
        "deletion": actions.is_deletion(),
        "secret_change": actions.is_secret_change(),
    }
    params = F.col("request_params")
    return (
        build_audit_facts(audit)
        .filter(reduce(or_, categories.values()))
        .select(
            "event_id",
            first_match(categories).alias("category"),
            *_EVENT_COLUMNS,
            "status_code",
            F.coalesce(params["securable"], params["resource"]).alias("target"),
            "workspace_id",
            "request_params",
        )
    )


def build_security_alerts(
    audit: DataFrame,
    run_spec: RunSpec,
    known_accounts: DataFrame | None = None,
    checks: Sequence[Check] = ALL_CHECKS,
) -> DataFrame:
    """Build alerts with severity levels, downgrading MEDIUM to LOW for known accounts."""
    alerts = get_triggered_checks(audit, run_spec, checks)
    if known_accounts is None:
        alerts = alerts.withColumn("known", F.lit(False))
    else:
        known_users = known_accounts.select(
            "user_email", F.lit(True).alias("known")
        ).distinct()
        alerts = alerts.join(known_users, "user_email", "left")

    def lookup_by_alert_type(get_value: Callable[[Check], object]) -> Column:
        return lookup(
            "alert_type", {check.alert_type: get_value(check) for check in checks}
        )

    return alerts.select(
        *as_runs(run_spec).keys,
        "alert_type",
        F.col("user_email").alias("user_name"),
        *GROUPING_COLUMNS,
        "event_count",
        "first_time",
        "last_time",
        lookup_by_alert_type(_severity).alias("severity"),
        lookup_by_alert_type(_description).alias("description"),
        lookup_by_alert_type(lambda check: check.advice).alias("action_recommended"),
    )


def build_security_scan_alert(audit: DataFrame, run_spec: RunSpec) -> DataFrame:
    """Build one manual review alert per run if a login, volume or sensitive action check triggers.

    The severity is always MEDIUM.
    """
    runs = as_runs(run_spec)
    triggered_checks = get_triggered_checks(
        audit, run_spec, (FAILED_LOGINS, HIGH_VOLUME, DELETIONS, SECRET_CHANGES)
    )
    return (
        triggered_checks.groupBy(*runs.keys)
        .count()
        .filter(F.col("count") > 0)
        .select(
            *runs.keys,
            F.lit("MEDIUM").alias("severity"),
            F.lit("security_scan").alias("alert_type"),
            F.lit("system").alias("user_name"),
            F.lit("Review audit logs manually").alias("action_recommended"),
        )
    )


def _detect_bursts(audit: DataFrame, as_of: datetime, check: Check) -> DataFrame:
    return get_triggered_checks(audit, as_of, [check]).select(
        "user_email", *check.split_by, "event_count", "first_time", "last_time"
    )


def _severity(check: Check) -> Column:
    rules = {"CRITICAL": F.col("event_count") >= F.lit(check.critical_from)}
    if check.severity == "MEDIUM":
        rules["LOW"] = F.col("known")
    return first_match(rules, check.severity)


def _description(check: Check) -> Column:
    template = f"{check.events.capitalize()} in {check.span // MINUTE} minutes: %d"
    return F.concat_ws(", ", F.format_string(template, "event_count"), *check.split_by)
