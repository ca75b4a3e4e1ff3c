"""Test the security scan and threat detection. All accounts and IP addresses are synthetic."""

from telemark.functions.periods import DAY, HOUR, MICROSECOND, MINUTE
from telemark.operators import security, threats
from tests.support import NOW, assert_same_rows, event, make_df, values


def repeat(count, action="login", **overrides) -> list[dict]:
    return [event(action, **overrides) for _ in range(count)]


def test_alert_thresholds_and_severities():
    audit_events = make_df(
        "audit_events",
        [
            *(
                row
                for n in (1, 2, 9, 10)
                for row in repeat(n, user=f"failed {n}", status=401)
            ),
            *(row for n in (49, 50) for row in repeat(n, "getTable", user=f"busy {n}")),
            *repeat(50, "getTable", user="robot"),
            *repeat(1, "dropTable", user="robot", status=403),
            *repeat(10, "grantPermission", user="robot", at=NOW - HOUR),
            *repeat(2, "create", user=None, service_name="tokens"),
            *repeat(2, "create", user="elsewhere", service_name="jobs"),
            *repeat(1, "putSecret", user="elsewhere", service_name="apps"),
            *repeat(1, "putSecret", user="keeper", service_name="secrets"),
            *repeat(1, "dropTable", user="earlier", at=NOW - 30 * MINUTE - MICROSECOND),
        ],
    )
    known_accounts = make_df(
        "known_accounts",
        [{"user_email": user} for user in ("robot", "robot", "BUSY 50")],
    )
    alerts = security.build_security_alerts(audit_events, NOW, known_accounts)
    assert_same_rows(
        alerts.select("user_name", "alert_type", "severity").collect(),
        [
            ("failed 2", "failed_logins", "HIGH"),
            ("failed 9", "failed_logins", "HIGH"),
            ("failed 10", "failed_logins", "CRITICAL"),
            ("busy 50", "high_volume", "MEDIUM"),
            ("robot", "high_volume", "LOW"),
            ("robot", "deletions", "HIGH"),
            ("robot", "permission_changes", "CRITICAL"),
            (None, "token_burst", "MEDIUM"),
            ("keeper", "secret_changes", "HIGH"),
        ],
    )


def test_permission_changes_alone_do_not_trigger_manual_review():
    grants = repeat(3, "grantPermission")
    assert (
        security.build_security_scan_alert(make_df("audit_events", grants), NOW).count()
        == 0
    )
    audit_events = make_df(
        "audit_events", grants + repeat(3, "dropSchema") + repeat(2, status=401)
    )
    assert security.build_security_scan_alert(audit_events, NOW).count() == 1


def test_request_params_are_serialized_in_key_order():
    param_maps = [{"b": None, "a=": "x", "a": "y;z"}, {}, None]
    audit_events = make_df(
        "audit_events", (event("grantPermission", request_params=m) for m in param_maps)
    )
    changes = security.permission_changes(audit_events, NOW).sort("event_id").collect()
    assert [row.request_params for row in changes] == ["a=y;z;a==x;b=", "", None]


def test_permission_drift_reports_net_state_changes():
    def make_change(action, securable, age, **overrides):
        params = {"securable": securable, "principal": "team", "privilege": "READ"}
        return event(
            f"{action}Permission", NOW - age, request_params=params, **overrides
        )

    audit_events = make_df(
        "audit_events",
        [
            make_change("grant", "undone", 2 * HOUR),
            make_change("revoke", "undone", HOUR),
            make_change("grant", "old", DAY),
            make_change("grant", "new", DAY - MICROSECOND),
            make_change("grant", "taken", 2 * DAY),
            make_change("revoke", "taken", HOUR),
            make_change("revoke", "tied", HOUR),
            make_change("grant", "tied", HOUR),
            make_change("grant", "refused", HOUR, status=403),
            make_change("grant", "future", -HOUR),
        ],
    )
    assert values(
        threats.detect_permission_drift(audit_events, NOW), "securable", "drift"
    ) == [
        ("new", "gained"),
        ("taken", "lost"),
        ("tied", "gained"),
    ]
    assert values(threats.get_current_grants(audit_events, NOW), "securable") == [
        "new",
        "old",
        "tied",
    ]


def test_login_is_flagged_only_after_ten_distinct_earlier_failures(many_tasks):
    start = NOW - 30 * MINUTE
    failures = repeat(4, at=start, status=401) + repeat(
        6, at=NOW - MINUTE, status=401, ip=None
    )
    successes = [
        event(at=NOW, status=None),
        event(at=NOW, ip=None),
        event(at=NOW + MICROSECOND),
        event(at=NOW - MINUTE),
    ]
    flagged_logins = threats.detect_logins_after_failures(
        make_df("audit_events", (failures + successes) * 2)
    )
    assert values(
        flagged_logins,
        "event_id",
        "failures_before",
        "same_ip_failures",
        "first_failure",
    ) == [
        (successes[0]["event_id"], 10, 4, start),
        (successes[1]["event_id"], 10, 0, start),
    ]


def test_campaigns_link_transitively_without_conflating_users_and_ips():
    edges = [("c", "1"), ("b", "1"), ("b", "2"), ("a", "2"), ("1", "a"), ("z", None)]
    rows = [
        row for user, ip in edges for row in repeat(2, user=user, ip=ip, status=401)
    ]
    rows += repeat(1, user="1", ip="2", status=401) * 2
    campaigns = threats.detect_attack_campaigns(make_df("audit_events", rows))
    assert values(campaigns) == [
        ("1", "a", 2, "1", 1, 1),
        ("a", "2", 2, "a", 3, 2),
        ("b", "1", 2, "a", 3, 2),
        ("b", "2", 2, "a", 3, 2),
        ("c", "1", 2, "a", 3, 2),
    ]
