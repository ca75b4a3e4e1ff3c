"""Tests for reports built from stored findings."""

from telemark.functions.periods import HOUR, MICROSECOND, MINUTE
from telemark.jobs import publishing
from telemark.operators import findings, incidents
from telemark.sources.telemetry import read_source
from tests.support import NOW, finding, make_df, values


def anomaly_row(anomaly_type, resource="chat", at=NOW, **overrides) -> dict:
    return finding(
        "anomalies", at, anomaly_type=anomaly_type, resource_name=resource, **overrides
    )


def test_healthy_latest_run_supersedes_older_findings():
    past_findings = make_df(
        "past_findings",
        [
            finding("performance", NOW - HOUR, sla_status="CRITICAL"),
            finding("performance", sla_status="HEALTHY"),
            finding("security", NOW - HOUR, severity="HIGH"),
            finding("security", NOW - HOUR, severity="high"),
        ],
    )
    assert values(
        findings.build_latest_run_reports(past_findings), "monitor", "grade"
    ) == [("security", "HIGH")]


def test_empty_latest_run_in_run_log_resolves_anomalies(spark):
    past_findings = make_df("past_findings", [anomaly_row("cost_spike", at=NOW - HOUR)])
    run_log = spark.createDataFrame(
        [("anomalies", NOW)], "monitor string, run_timestamp timestamp"
    )
    assert findings.build_alert_queue(past_findings).count() == 1
    assert findings.build_alert_queue(past_findings, run_log).count() == 0
    assert values(findings.build_anomaly_history(past_findings, NOW), "resolved") == [
        False
    ]
    assert values(
        findings.build_anomaly_history(past_findings, NOW, run_log), "resolved"
    ) == [True]


def test_risk_score_increases_with_severity_and_is_capped_at_100():
    alerts = [
        ("0", "low"),
        ("1", "LOW"),
        ("2", "MEDIUM"),
        ("3", "HIGH"),
        ("4", "CRITICAL"),
    ]
    alerts += [("5", "CRITICAL")] * 9
    past_findings = make_df(
        "past_findings",
        (finding("security", user_name=u, severity=s) for u, s in alerts),
    )
    user_scores = findings.compute_security_risk_score(past_findings, NOW).filter(
        "scope = 'user'"
    )
    scores = [score for _, score in values(user_scores, "user_name", "risk_score")]
    assert scores == [0, 1, 3, 10, 25, 100]


def test_correlation_and_incident_grouping_include_15_minute_boundary():
    window_end = NOW + 15 * MINUTE
    past_findings = make_df(
        "past_findings",
        [
            anomaly_row("b"),
            anomaly_row("b"),
            anomaly_row("a", severity="LOW"),
            anomaly_row("a", "other"),
            anomaly_row("c", at=window_end, severity="HIGH"),
            anomaly_row("d", at=window_end + 15 * MINUTE + MICROSECOND, severity="odd"),
            anomaly_row(None),
            anomaly_row("e", None),
        ],
    )
    correlations = incidents.correlate_anomalies(past_findings).drop("run_timestamp")
    assert values(correlations) == [
        ("a", "chat", 2, 0, "b,c", "STRONG"),
        ("a", "other", 0, 2, "", "MODERATE"),
        ("b", "chat", 2, 1, "a,c", "STRONG"),
        ("c", "chat", 2, 1, "a,b", "STRONG"),
        ("d", "chat", 0, 0, "", "NONE"),
    ]
    chat_incidents = incidents.group_anomalies_into_incidents(past_findings).filter(
        "resource_name = 'chat'"
    )
    assert values(
        chat_incidents, "finding_count", "type_count", "first_type", "worst_severity"
    ) == [
        (1, 1, "d", None),
        (4, 3, "a", "HIGH"),
    ]


def test_each_strongly_correlated_pair_is_written_once(spark, store, dirty_folder):
    past_findings = read_source(spark, "past_findings", dirty_folder)
    publishing.publish_correlations(past_findings, store)
    correlations = publishing.publish_correlations(past_findings, store)
    pairs = values(store.read(publishing.CORRELATED_PAIRS))
    assert (
        2 * len(pairs)
        == 2 * len(set(pairs))
        == sum(values(correlations, "strong_count"))
        > 0
    )
