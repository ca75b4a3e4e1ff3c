"""Security queries over the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.operators import security, sketches, threats
from telemark.queries import AS_OF
from telemark.sources.telemetry import read_source, read_sources


def failed_logins(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return users with repeated failed logins from one IP address in the last 30 minutes."""
    audit_df = read_source(spark, "audit_events", location)
    return security.failed_logins(audit_df, as_of).orderBy(
        F.desc("event_count"), "first_time"
    )


def token_bursts(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return users who created several access tokens in the last hour."""
    return security.detect_token_bursts(
        read_source(spark, "audit_events", location), as_of
    )


def high_volume_actions(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return users who performed the same action at least 50 times in the last 30 minutes."""
    audit_df = read_source(spark, "audit_events", location)
    return security.detect_high_volume_actions(audit_df, as_of).orderBy(
        F.desc("event_count"), "first_time"
    )


def permission_changes(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last hour's permission changes with their request parameters."""
    return security.permission_changes(
        read_source(spark, "audit_events", location), as_of
    )


def sensitive_actions(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """The last half hour's deletions and secret changes."""
    return security.sensitive_actions(
        read_source(spark, "audit_events", location), as_of
    )


def security_scan_alert(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a single manual review alert if activity in the last 30 minutes warrants it."""
    return security.build_security_scan_alert(
        read_source(spark, "audit_events", location), as_of
    )


def security_alerts(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return alerts from all security checks, with severity levels."""
    audit_df, known_accounts_df = read_sources(
        spark, location, "audit_events", "known_accounts"
    )
    return security.build_security_alerts(audit_df, as_of, known_accounts_df)


def suspicious_ips(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each source IP address seen in the last two days by its failed logins."""
    return threats.suspicious_ips(read_source(spark, "audit_events", location), as_of)


def user_activity(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize each user's activity over the last six hours."""
    return threats.user_activity(read_source(spark, "audit_events", location), as_of)


def action_volume_vs_baseline(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each action's volume in the last day with its daily baseline."""
    return threats.action_volume_vs_baseline(
        read_source(spark, "audit_events", location), as_of
    )


def current_grants(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return current privileges per principal and resource, reconstructed from the audit log."""
    return threats.get_current_grants(
        read_source(spark, "audit_events", location), as_of
    )


def permission_drift(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return grants added or revoked compared with a day earlier, and who changed them."""
    return threats.detect_permission_drift(
        read_source(spark, "audit_events", location), as_of
    )


def logins_after_failures(spark: SparkSession, location: str) -> DataFrame:
    """Return successful logins that follow a burst of failed attempts."""
    return threats.detect_logins_after_failures(
        read_source(spark, "audit_events", location)
    )


def attack_campaigns(spark: SparkSession, location: str) -> DataFrame:
    """Return accounts and IP addresses linked by repeated failed logins."""
    return threats.detect_attack_campaigns(read_source(spark, "audit_events", location))


def approx_active_principals(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct users and IP addresses per service and day, per service, and overall."""
    return sketches.approx_active_principals(
        read_source(spark, "audit_events", location)
    )
