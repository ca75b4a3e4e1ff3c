"""Time-based grouping of stored findings into incidents, alert episodes and correlations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.grades import first_match, severity_name, severity_rank
from telemark.functions.periods import (
    MICROSECOND,
    MINUTE,
    floor_time,
    shift_time,
    time_bucket_index,
)
from telemark.operators.facts import sum_where
from telemark.operators.findings import filter_by_monitor
from telemark.operators.security import SCAN_WINDOW
from telemark.plans.tally import Tally
from telemark.plans.timelines import count_events_in_range, sessionize_intervals
from telemark.session import materialize

CORRELATION_WINDOW = 15 * MINUTE
ALERT_KEYS = ("alert_type", "user_name")

# The bucket width equals the session gap, so findings in one bucket always share an episode.
OCCURRENCES_AGG = Tally(
    by=("bucket",),
    sums=("finding_count",),
    least=("first_seen", "severity_rank"),
    greatest=("last_seen",),
)

_ANOMALY_KEYS = ["run_timestamp", "anomaly_type", "resource_name"]


def build_occurrence_facts(findings: DataFrame, gap: timedelta) -> DataFrame:
    """Add the columns required by `OCCURRENCES_AGG`, using time buckets of width `gap`."""
    return findings.withColumns(
        {
            "bucket": floor_time("run_timestamp", gap),
            "finding_count": F.lit(1),
            "first_seen": F.col("run_timestamp"),
            "last_seen": F.col("run_timestamp"),
            "severity_rank": severity_rank(),
        }
    )


def alert_episodes(sightings: DataFrame, gap: timedelta = SCAN_WINDOW) -> DataFrame:
    """Sessionize alerts repeated by overlapping scans into one row per episode.

    `sightings` must have the columns required by `OCCURRENCES_AGG`.
    """
    buckets = OCCURRENCES_AGG(sightings, ALERT_KEYS)
    episodes = sessionize_intervals(buckets, ALERT_KEYS, "first_seen", "last_seen", gap)
    return (
        episodes.groupBy(*ALERT_KEYS, "episode")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("finding_count").alias("report_count"),
            severity_name(F.min("severity_rank")).alias("worst_severity"),
        )
        .drop("episode")
    )


def as_sightings(episodes: DataFrame, gap: timedelta = SCAN_WINDOW) -> DataFrame:
    """Convert `alert_episodes` output back to occurrence facts for merging with new findings."""
    return episodes.withColumns(
        {
            "bucket": floor_time("last_seen", gap),
            "finding_count": F.col("report_count"),
            "severity_rank": severity_rank("worst_severity"),
        }
    )


def group_anomalies_into_incidents(
    findings: DataFrame, *, gap: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """Sessionize each resource's anomalies into incidents, recording the first anomaly type."""
    occurrences = build_occurrence_facts(_get_valid_anomalies(findings), gap)
    by_type = OCCURRENCES_AGG(occurrences, ["resource_name", "anomaly_type"])
    buckets = by_type.groupBy("resource_name", "bucket").agg(
        F.min(F.struct("first_seen", "anomaly_type")).alias("opener"),
        F.max("last_seen").alias("last_seen"),
        F.sum("finding_count").alias("finding_count"),
        F.collect_list("anomaly_type").alias("types"),
        F.min("severity_rank").alias("severity_rank"),
    )
    incidents = sessionize_intervals(
        buckets, ["resource_name"], "opener.first_seen", "last_seen", gap
    )
    distinct_types = F.array_distinct(F.flatten(F.collect_set("types")))
    return (
        incidents.groupBy("resource_name", "episode")
        .agg(
            F.min("opener")["first_seen"].alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("finding_count").alias("finding_count"),
            F.size(distinct_types).cast("bigint").alias("type_count"),
            F.min("opener")["anomaly_type"].alias("first_type"),
            severity_name(F.min("severity_rank")).alias("worst_severity"),
        )
        .drop("episode")
    )


def correlate_anomalies(
    findings: DataFrame, *, within: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """For each anomaly, count the anomalies of other types in its time window.

    A correlation is strong on the same resource and moderate otherwise. To avoid generating
    pairs, nearby anomalies are counted in four scopes (all, same type, same resource and both),
    and the correlation counts are derived by inclusion-exclusion.
    """
    anomalies = materialize(
        _get_valid_anomalies(findings).select(*_ANOMALY_KEYS).distinct()
    )
    scoped = anomalies.withColumn(
        "of_type", F.explode(F.array(F.lit(None), "anomaly_type"))
    )
    scoped = scoped.withColumn(
        "on_resource", F.explode(F.array(F.lit(None), "resource_name"))
    )
    nearby_counts = count_events_in_range(
        scoped,
        scoped,
        ["of_type", "on_resource"],
        "run_timestamp",
        -within,
        within + MICROSECOND,
    )
    count = F.col("nearby_count")
    signed_counts = nearby_counts.withColumn(
        "n", F.when(F.col("of_type").isNull(), count).otherwise(-count)
    )
    strong_count = sum_where("n", F.col("on_resource").isNotNull())
    correlations = signed_counts.groupBy(*_ANOMALY_KEYS).agg(
        strong_count.alias("strong_count"),
        (sum_where("n", F.col("on_resource").isNull()) - strong_count).alias(
            "moderate_count"
        ),
    )
    strength_rules = {
        "STRONG": F.col("strong_count") > 0,
        "MODERATE": F.col("moderate_count") > 0,
    }
    return _with_strong_types(correlations, anomalies, within).withColumn(
        "strength", first_match(strength_rules, "NONE")
    )


def find_strongly_correlated_pairs(
    findings: DataFrame, *, within: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """Return unique pairs of anomalies of different types on one resource, at most `within` apart.

    The join key is the resource, time bucket and partner type, so the cost of the join scales
    with the number of output pairs.
    """
    anomalies = _get_valid_anomalies(findings).select(*_ANOMALY_KEYS).distinct()
    bucketed = anomalies.withColumn(
        "bucket", time_bucket_index("run_timestamp", within)
    )
    partners = bucketed.withColumnsRenamed(
        {"run_timestamp": "partner_timestamp", "anomaly_type": "partner_type"}
    )
    join_keys = ["resource_name", "bucket"]
    candidates = (
        anomalies.withColumn(
            "bucket", _explode_adjacent_buckets("run_timestamp", within)
        )
        .join(partners.select(*join_keys, "partner_type").distinct(), join_keys)
        .filter(F.col("anomaly_type") < F.col("partner_type"))
    )
    in_window = F.col("partner_timestamp").between(
        shift_time("run_timestamp", -within), shift_time("run_timestamp", within)
    )
    pairs = candidates.join(partners, [*join_keys, "partner_type"]).filter(in_window)
    return pairs.select(*_ANOMALY_KEYS, "partner_timestamp", "partner_type")


def _get_valid_anomalies(findings: DataFrame) -> DataFrame:
    return filter_by_monitor(findings, "anomalies").dropna(
        subset=["anomaly_type", "resource_name"]
    )


def _explode_adjacent_buckets(time_col: str, width: timedelta) -> Column:
    return F.explode(
        F.sequence(
            time_bucket_index(time_col, width) - 1,
            time_bucket_index(time_col, width) + 1,
        )
    )


def _with_strong_types(
    correlations: DataFrame, anomalies: DataFrame, within: timedelta
) -> DataFrame:
    """Add `strong_types`, using only each anomaly type's first and last timestamp per bucket."""
    nearby_ranges = (
        anomalies.groupBy(
            "resource_name", "anomaly_type", time_bucket_index("run_timestamp", within)
        )
        .agg(
            F.min("run_timestamp").alias("first"), F.max("run_timestamp").alias("last")
        )
        .withColumn("bucket", _explode_adjacent_buckets("first", within))
        .groupBy("resource_name", "bucket")
        .agg(F.collect_list(F.struct("anomaly_type", "first", "last")).alias("nearby"))
    )
    strong_matches = F.filter(
        "nearby",
        lambda other: (other["anomaly_type"] != F.col("anomaly_type"))
        & (other["first"] <= shift_time("run_timestamp", within))
        & (other["last"] >= shift_time("run_timestamp", -within)),
    )
    strong_types = F.array_join(
        F.sort_array(F.array_distinct(strong_matches["anomaly_type"])), ","
    )
    return (
        correlations.withColumn("bucket", time_bucket_index("run_timestamp", within))
        .join(nearby_ranges, ["resource_name", "bucket"])
        .select(*correlations.columns, strong_types.alias("strong_types"))
    )
