"""Publish full-refresh tables for downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.assistant.briefs import PROMPT_SPECS, build_cost_sections
from telemark.assistant.prompts import build_evidence, format_prompt, unpivot_sections
from telemark.functions.periods import utc
from telemark.operators import incidents
from telemark.session import materialize
from telemark.sources.store import Store, Table

WORKSPACE_COST_PROMPTS = Table(
    "workspace_cost_prompts",
    {"workspace_id": "string", "system_text": "string", "user_text": "string"},
)
CORRELATED_PAIRS = Table(
    "correlated_pairs",
    {
        "resource_name": "string",
        "run_timestamp": "timestamp",
        "anomaly_type": "string",
        "partner_timestamp": "timestamp",
        "partner_type": "string",
    },
)


def publish_cost_prompts(
    billing: DataFrame, store: Store, as_of: datetime
) -> DataFrame:
    """Write one cost prompt per workspace and return each section with its entry count and total usage."""
    keys = ["workspace_id"]
    sections = build_cost_sections(billing.dropna(subset=keys), as_of, per=keys)
    evidence = materialize(build_evidence(sections, keys))
    system_text = PROMPT_SPECS["cost"].system_text(F.lit(utc(as_of)))
    prompts = evidence.withColumns(
        {"system_text": system_text, "user_text": format_prompt(sections)}
    )
    store.replace(WORKSPACE_COST_PROMPTS, prompts)

    amounts = F.from_json("evidence", "array<struct<total_dbus:double>>")["total_dbus"]
    total = F.aggregate(amounts, F.lit(0.0), lambda acc, amount: acc + amount)
    # Usage has six decimal places, so rounding to six only removes floating-point summation error.
    return unpivot_sections(evidence, sections, keys).select(
        *keys,
        "section",
        "entry_count",
        F.round(total, 6).alias("section_dbus"),
        "evidence"
    )


def publish_correlations(findings: DataFrame, store: Store) -> DataFrame:
    """Write strongly correlated anomaly pairs and return the correlation counts for each anomaly."""
    store.replace(CORRELATED_PAIRS, incidents.find_strongly_correlated_pairs(findings))
    return incidents.correlate_anomalies(findings)
