"""Tests for prompts, inference, chat and tuning. All chat turns and models are synthetic."""

import json

import pytest

from telemark.assistant.answers import NO_FINDINGS, build_chat_answers
from telemark.assistant.context import add_question_context, with_system_text
from telemark.assistant.inference import Model
from telemark.functions.periods import DAY, HOUR, MICROSECOND, MINUTE
from telemark.jobs import chat, publishing, tuning
from telemark.sources.telemetry import read_source
from tests.support import NOW, TODAY, get_data_dir, finding, make_df, usage_row, values


def make_messages_df(*texts, times=None, **overrides):
    times = times or [NOW] * len(texts)
    return make_df(
        "chat_messages",
        (
            {
                "message_id": message_id,
                "asked_at": asked_at,
                "message": text,
                **overrides,
            }
            for message_id, (text, asked_at) in enumerate(zip(texts, times))
        ),
    )


def test_evidence_is_ordered_and_keeps_nulls(store):
    billing = make_df(
        "billing",
        [
            usage_row(TODAY, 5, None),
            usage_row(TODAY, 5, "b"),
            usage_row(TODAY - DAY, 7, "c"),
            usage_row(TODAY, -1, "refund"),
            usage_row(TODAY, None, "unmetered"),
            usage_row(TODAY - 9 * DAY, workspace_id="w2"),
            usage_row(workspace_id=None),
        ],
    )
    sections = publishing.publish_cost_prompts(billing, store, NOW).collect()
    evidence = {
        (row.workspace_id, row.section): json.loads(row.evidence) for row in sections
    }

    assert len(evidence) == 10
    assert [
        (entry["sku_name"], entry["total_dbus"]) for entry in evidence["w1", "current"]
    ] == [
        ("c", 7),
        ("b", 5),
        (None, 5),
        ("unmetered", 0),
        ("refund", -1),
    ]
    assert evidence["w1", "current"][0] == {
        "sku_name": "c",
        "billing_origin_product": "serving",
        "endpoint_name": None,
        "total_dbus": 7,
        "record_count": 1,
    }
    assert evidence["w1", "daily"] == [
        {"usage_date": "2025-06-25", "total_dbus": 7},
        {"usage_date": "2025-06-26", "total_dbus": 9},
    ]
    assert evidence["w1", "products"] == [
        {"billing_origin_product": "serving", "total_dbus": 16, "sku_count": 4}
    ]
    assert evidence["w2", "current"] == []
    prompts = values(store.read(publishing.WORKSPACE_COST_PROMPTS), "user_text")
    assert [prompt.count("## ") for prompt in prompts] == [5, 5]


def test_models_fall_back_in_order_without_repeat_calls(store, tmp_path):
    call_log_path = tmp_path / "calls"

    def make_stub_model(name: str, supported_inputs: str) -> Model:
        def call(system_text, text, max_tokens, temperature):
            with call_log_path.open("a") as call_log:
                call_log.write(".")
            if text not in supported_inputs:
                raise TimeoutError
            return f"{name} {bool(system_text)} {max_tokens} {temperature}"

        return Model(name, call)

    for _ in range(2):
        replies = chat.infer_chat_replies(
            make_messages_df(*"abc"),
            [make_stub_model("one", "a"), make_stub_model("two", "ab")],
            store,
        )
        assert values(replies) == [
            (0, "one True 4000 0.5", "one", 1),
            (1, "two True 4000 0.5", "two", 2),
            (2, None, None, 2),
        ]
    assert len(call_log_path.read_text()) == 5


def test_non_string_reply_counts_as_failure(store):
    models = [Model("odd", lambda *_: {"text": "hi"}), Model("plain", lambda *_: "hi")]
    assert values(chat.infer_chat_replies(make_messages_df("a"), models, store)) == [
        (0, "hi", "plain", 2)
    ]


def test_chat_history_drops_empty_messages_and_deduplicates(store):
    first_batch = make_messages_df(
        " ", "", None, 'it\'s "quoted"', reply="📈" * 2001, model_name=""
    )
    chat.append_chat_history(first_batch.union(first_batch), store)
    history = chat.append_chat_history(
        make_messages_df(" ", "", None, "again", "new"), store
    )
    assert values(
        history, "message_id", "user_message", "assistant_response", "model_used"
    ) == [
        (0, " ", "📈" * 2000, "none"),
        (3, 'it\'s "quoted"', "📈" * 2000, "none"),
        (4, "new", chat.UNAVAILABLE_MESSAGE, "none"),
    ]
    assert len(set(filter(None, values(history, "session_id")))) == 3


def test_alert_context_expires_after_exactly_one_hour(many_tasks):
    start = NOW - 10 * MINUTE
    critical_alert = finding("security", start, severity="CRITICAL")
    later_alerts = [
        finding("security", NOW + 5 * MINUTE, severity=None) for _ in range(6)
    ]
    times = [
        start - MICROSECOND,
        start,
        start + HOUR,
        start + HOUR + MICROSECOND,
        NOW + DAY,
    ]
    alerts = make_df("past_findings", [*later_alerts, critical_alert])
    context = add_question_context(make_messages_df(*"abcde", times=times), alerts)
    ids = [row["finding_id"] for row in (critical_alert, *later_alerts)]
    assert [
        alert_ids
        for _, alert_ids in values(context, "message_id", "security_alerts.finding_id")
    ] == [
        [],
        ids[:1],
        ids[:5],
        ids[1:6],
        [],
    ]


@pytest.fixture
def log():
    return make_df(
        "past_findings",
        [
            finding(
                "cost",
                NOW - HOUR,
                analysis_type="weekly_summary",
                agent_name="ALL",
                total_cost=70.0,
                summary="Spend is level.",
            ),
            finding(
                "performance",
                NOW - HOUR,
                endpoint_name="invoice-bot",
                avg_latency_ms=1500.0,
                sla_status="WARNING",
            ),
            finding(
                "performance", NOW - HOUR, endpoint_name="search", sla_status="CRITICAL"
            ),
            finding(
                "performance",
                NOW + HOUR,
                endpoint_name="invoice-bot",
                avg_latency_ms=7.0,
            ),
        ],
    )


def test_answers_cite_subject_findings_as_of_question_time(log):
    questions = make_messages_df(
        "INVOICE-BOT: latency, please.",
        "Any timeouts at all?",
        "What did we spend on search?",
        "How are things?",
        "Were there odd logins?",
    )
    answers = build_chat_answers(questions, log).sort("message_id").collect()
    assert [(row.topic, row.subject, len(row.finding_ids)) for row in answers] == [
        ("performance", "invoice-bot", 1),
        ("performance", None, 1),
        ("cost", "search", 1),
        ("general", None, 2),
        ("security", None, 0),
    ]
    assert (
        "2025-06-26 21:00 UTC" in answers[0].answer and "1500 ms" in answers[0].answer
    )
    assert "search; CRITICAL" in answers[1].answer
    assert "$70.00" in answers[2].answer and "none on search" in answers[2].answer
    assert answers[4].answer == NO_FINDINGS


def test_answers_match_question_metric_and_intent():
    performance_rows = [
        (1, "alpha", "CRITICAL", 700.0, 0.4),
        (2, "beta", "WARNING", 3200.0, 0.02),
        (3, "gamma", "HEALTHY", 50.0, 0.01),
        (4, "delta", "HEALTHY", None, 0.0),
    ]
    columns = (
        "finding_id",
        "endpoint_name",
        "sla_status",
        "avg_latency_ms",
        "error_rate",
    )
    costs = [
        (5, "weekly_summary", "ALL", 90.0),
        (6, "agent_finding", "beta", 60.0),
        (7, "agent_finding", "gamma", 30.0),
    ]
    past_findings = make_df(
        "past_findings",
        [
            *(
                finding("performance", **dict(zip(columns, row)))
                for row in performance_rows
            ),
            finding("performance", NOW - HOUR, finding_id=20, avg_latency_ms=9000.0),
            *(
                finding(
                    "cost",
                    NOW - HOUR,
                    finding_id=n,
                    analysis_type=analysis_type,
                    agent_name=name,
                    total_cost=cost,
                )
                for n, analysis_type, name, cost in costs
            ),
            finding(
                "cost", finding_id=21, analysis_type="raw_analysis", agent_name="ALL"
            ),
            *(finding("quality", finding_id=n, overall_score=n / 10) for n in (8, 9)),
        ],
    )
    expected_citations = {
        "Which endpoint has the highest latency?": [2],
        "I want the lowest latency, not the highest.": [3],
        "Which endpoint is the slowest?": [2],
        "Where do we see the highest error share?": [1],
        "Who has the best error rate?": [4],
        "Which agent costs the most?": [6],
        "What did we spend?": [5],
        "Who has the worst score?": [8],
        "List the endpoints that break their SLA.": [1, 2],
        "How many endpoints are unhealthy?": [1],
        "Are there any latency SLA violations?": [1, 2],
        "Which agents have quality drift?": [],
    }
    answers = (
        build_chat_answers(make_messages_df(*expected_citations), past_findings)
        .sort("message_id")
        .collect()
    )
    assert [row.finding_ids for row in answers] == list(expected_citations.values())
    assert (
        "highest mean latency is: beta" in answers[0].answer
        and "3200 ms" in answers[0].answer
    )
    assert "beta; $60.00" in answers[5].answer and "$90.00" in answers[6].answer
    assert (
        "2 endpoint finding(s) that aren't healthy: alpha, beta." in answers[8].answer
    )
    assert "2 endpoint finding(s) that aren't healthy, led by" in answers[9].answer


def test_system_prompt_includes_all_endpoint_statuses(log):
    (system_text,) = values(
        with_system_text(make_messages_df("How are things?"), log), "system_text"
    )
    assert json.loads(system_text.split("\n")[1])["endpoints"] == [
        {
            "endpoint_name": "invoice-bot",
            "sla_status": "WARNING",
            "avg_latency_ms": 1500.0,
        },
        {"endpoint_name": "search", "sla_status": "CRITICAL"},
    ]


def test_new_questions_are_answered_and_logged(log, store):
    echo_model = Model("echo", lambda system_text, *_: system_text)
    chat.answer_and_log(make_messages_df("What is the cost?"), log, store, [echo_model])
    history = chat.answer_and_log(
        make_messages_df("What is the cost?", "And the bill?"), log, store
    )
    rows = values(history, "message_id", "model_used", "assistant_response")
    assert [row[:2] for row in rows] == [(0, "echo"), (1, "rules")]
    assert all("Spend is level." in row[2] for row in rows)


def test_training_snapshot_overwrites_previous_unless_empty(store):
    for question in ("old", ""):
        pairs = [{"pair_id": n, "question": question, "answer": "a"} for n in (1, 2)]
        tuning.publish_training_data(make_df("qa_pairs", pairs), store)
    with pytest.raises(ValueError):
        tuning.publish_training_data(make_df("qa_pairs"), store)
    assert values(store.read(tuning.TRAINING_DATA)) == [("", "a", "general")] * 2


def test_tuning_is_retried_after_failure_and_skipped_when_running_or_completed(
    spark, store
):
    train_df = tuning.build_training_pairs(
        read_source(spark, "qa_pairs", get_data_dir("sf0.01"))
    )

    def fail_training(*_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        tuning.tune_assistant(train_df, store, fail_training)
    report = tuning.tune_assistant(
        train_df, store, lambda pairs, _: pairs.groupBy().count()
    ).collect()
    assert [(row.state, row["count"]) for row in report] == [
        ("COMPLETED", train_df.count())
    ]
    rerun_report = tuning.tune_assistant(
        train_df.repartition(3), store, fail_training
    ).collect()
    assert sorted(rerun_report) == sorted(report)

    subset_df = train_df.filter("category = 'cost'")
    tuning.record_tuning_state(
        store, tuning.compute_dataset_version(subset_df), "RUNNING"
    )
    assert values(tuning.tune_assistant(subset_df, store, fail_training), "state") == [
        "RUNNING"
    ]
    with pytest.raises(InterruptedError):
        tuning.tune_assistant(
            subset_df, store, fail_training, abandoned_after=MICROSECOND
        )
