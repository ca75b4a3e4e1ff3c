"""LLM evaluation for monitors, with exactly-once storage of prompts, replies, and verdicts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark.assistant.briefs import PROMPT_SPECS
from telemark.assistant.inference import REPLY_COLUMNS, Model, infer_with_cache
from telemark.assistant.prompts import build_evidence, format_prompt, hash_subject
from telemark.assistant.replies import apply_reply_schema
from telemark.assistant.verdicts import with_excerpts, with_raw_response
from telemark.functions.grades import first_match
from telemark.jobs import results
from telemark.jobs.monitors import Monitor
from telemark.plans.runs import MultiRun
from telemark.plans.stacking import union_by_name
from telemark.session import materialize, run_concurrently
from telemark.sources.staging import StagingArea
from telemark.sources.store import Store, Table
from telemark.sources.telemetry import Inputs

_PAGE_KEY_COLUMNS = {"run_timestamp": "timestamp", "page": "bigint"}


def prompt_table(monitor: str) -> Table:
    """Return the table definition for each run's prompts, whether or not they are sent to a model."""
    columns = _PAGE_KEY_COLUMNS | {
        "system_text": "string",
        "user_text": "string",
        "subjects": "array<bigint>",
    }
    return Table(
        f"monitor_prompts/monitor={monitor}",
        columns,
        tuple(_PAGE_KEY_COLUMNS),
        "run_timestamp",
    )


def reply_table(monitor: str) -> Table:
    """Return the table definition for the model replies to each prompt."""
    name = f"monitor_replies/monitor={monitor}"
    return Table(
        name,
        _PAGE_KEY_COLUMNS | REPLY_COLUMNS,
        tuple(_PAGE_KEY_COLUMNS),
        "run_timestamp",
    )


def store_prompts(
    store: Store,
    name: str,
    inputs: Inputs,
    times: Sequence[datetime],
    findings: DataFrame,
) -> DataFrame:
    """Store and return the prompt pages for the runs at `times`, at least one page per run.

    Retries reuse the pages from the first attempt so that cached replies still match them.
    """
    spec = PROMPT_SPECS[name]
    table = prompt_table(name)
    days = results.get_day_partitions(times)
    runs = MultiRun.at(store.spark, times).table
    keys = ["run_timestamp"]
    sections = spec.evidence(inputs, times, findings)
    prompts = build_evidence(sections, keys, spec.page_size, always=runs).withColumns(
        {
            "system_text": spec.system_text(F.col("run_timestamp")),
            "user_text": format_prompt(sections),
        }
    )
    store.finish_appends(table)
    store.append_whole(table, prompts.join(store.read(table, days), keys, "left_anti"))
    return store.read(table, days).join(runs, keys, "left_semi")


def evaluate_runs(
    store: Store,
    monitor: Monitor,
    inputs: Inputs,
    times: Sequence[datetime],
    findings: DataFrame,
    models: Sequence[Model],
) -> None:
    """Evaluate the runs at `times` with `models`, store the verdicts, and update the ledger.

    Pagination does not affect the verdicts: they are merged per subject, and an invalid reply
    triggers the fallback rule only for the subjects on that page.
    """
    prompts = store_prompts(store, monitor.name, inputs, times, findings)
    responses = infer_with_cache(
        prompts,
        models,
        store,
        reply_table(monitor.name),
        results.get_day_partitions(times),
    )
    replies = apply_reply_schema(
        responses.withColumn("run_id", F.xxhash64(*_PAGE_KEY_COLUMNS)), monitor.name
    )
    # Keep only the first failed page per run, since the fallback rule covers the whole run.
    validity_window = Window.partitionBy("run_timestamp", F.isnull("reply"))
    is_first = F.col("page") == F.min("page").over(validity_window)
    flagged = with_excerpts(replies).withColumn(
        "is_read", F.isnotnull("reply") | is_first
    )
    verdicts = monitor.interpret(materialize(flagged.filter("is_read")), inputs)
    if monitor.verdict_about:
        verdicts = _merged(
            _drop_redundant_fallbacks(verdicts, replies, prompts, monitor), monitor
        )
    commit_verdicts(
        store, monitor.name, results.model_ledger(monitor.name), verdicts, replies
    )


def commit_verdicts(
    store: Store, name: str, ledger: Table, verdicts: DataFrame, replies: DataFrame
) -> None:
    """Append `verdicts` to the monitor's results and record the runs from `replies` in `ledger`."""
    outcomes = replies.select(
        "run_id",
        "run_timestamp",
        "raw_response",
        "model_used",
        F.isnotnull("reply").alias("usable"),
    )
    stage = store.new_stage(ledger)
    frames = {"verdicts": verdicts, "replies": outcomes}
    run_concurrently(
        store.spark,
        lambda frame_name: stage.write(frame_name, frames[frame_name]),
        frames,
    )
    stage.seal()
    _apply_staged_commit(store, name, ledger, stage)


def resume_commit(store: Store, name: str, ledger: Table) -> None:
    """Complete any interrupted `commit_verdicts` call using the rows it already staged."""
    for stage in store.pending_stages(ledger):
        _apply_staged_commit(store, name, ledger, stage)


def _apply_staged_commit(
    store: Store, name: str, ledger: Table, stage: StagingArea
) -> None:
    verdicts = stage.read("verdicts")
    replies = stage.read("replies")
    findings = with_raw_response(verdicts, replies)
    results.append_results(store, name, findings, results.REPLY_ROW_KEY, by_models=True)
    route = first_match(
        {"reply": F.bool_and("usable"), "mixed": F.bool_or("usable")}, "fallback"
    )
    runs = (
        union_by_name([replies, verdicts.select(*ledger.key, "position")])
        .groupBy(*ledger.key)
        .agg(
            F.mode("model_used", deterministic=True).alias("model_used"),
            route.alias("route"),
            F.count("position").alias("row_count"),
        )
    )
    store.append_new(ledger, runs)
    stage.retire()


def _drop_redundant_fallbacks(
    verdicts: DataFrame, replies: DataFrame, prompts: DataFrame, monitor: Monitor
) -> DataFrame:
    """Drop fallback rows for subjects whose pages all received valid replies."""
    pages = replies.select(
        *_PAGE_KEY_COLUMNS, "run_id", F.isnull("reply").alias("failed")
    )
    first_failed_pages = (
        pages.filter("failed")
        .groupBy("run_timestamp")
        .agg(F.min_by("run_id", "page").alias("run_id"))
    )
    evaluated_subjects = (
        prompts.join(pages, list(_PAGE_KEY_COLUMNS))
        .select("run_timestamp", "failed", F.explode("subjects").alias("_subject"))
        .groupBy("run_timestamp", "_subject")
        .agg(F.bool_or("failed").alias("failed"))
        .filter("NOT failed")
        .join(first_failed_pages, "run_timestamp")
    )
    keyed_verdicts = verdicts.withColumn(
        "_subject", hash_subject(monitor.verdict_about[0])
    )
    return keyed_verdicts.join(
        evaluated_subjects, ["run_id", "_subject"], "left_anti"
    ).drop("_subject")


def _merged(verdicts: DataFrame, monitor: Monitor) -> DataFrame:
    """For each run, subject, and type, keep the rows from the page with the most severe verdict."""
    keys = ("run_timestamp", *monitor.verdict_about)
    min_leniency = F.min(monitor.leniency()).over(Window.partitionBy(*keys, "run_id"))
    page_rank = F.rank().over(Window.partitionBy(*keys).orderBy("_leniency", "run_id"))
    ranked = verdicts.withColumn("_leniency", min_leniency).withColumn(
        "_place", page_rank
    )
    return ranked.filter(F.col("_place") == 1).select(*verdicts.columns)
