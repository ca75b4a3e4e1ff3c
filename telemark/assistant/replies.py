"""Extract JSON from free-text model replies and validate it against the expected schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.grades import first_match, lookup
from telemark.functions.measures import is_true
from telemark.session import materialize, repartition_small_input, setting

FENCE = "```"
JSON_FENCE = "```json"
_NUMERIC_PATTERN = r"\A\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z"


@dataclass(frozen=True)
class ReplySchema:
    """The fields to read from a JSON object. All fields are optional and nullable.

    Number fields also accept numeric strings. Non-string values in text fields are read as
    their JSON representation.
    """

    texts: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    anything: tuple[str, ...] = ()
    lists: Mapping[str, ReplySchema] = field(default_factory=dict)

    @property
    def sql_type(self) -> str:
        """The Spark SQL struct type used for parsing. Numbers remain strings until validated."""
        fields = [
            *(f"{name}:string" for name in (*self.texts, *self.numbers)),
            *(f"{name}:variant" for name in self.anything),
            *(
                f"{name}:array<{item_schema.sql_type}>"
                for name, item_schema in self.lists.items()
            ),
        ]
        return f"struct<{','.join(fields)}>"

    @property
    def outline(self) -> str:
        """The schema formatted for use in a model prompt."""
        fields = [
            *(f'"{name}": text' for name in self.texts),
            *(f'"{name}": number' for name in self.numbers),
            *(f'"{name}": any' for name in self.anything),
            *(
                f'"{name}": [{item_schema.outline}]'
                for name, item_schema in self.lists.items()
            ),
        ]
        return f"{{{', '.join(fields)}}}"

    def fits(self, value: Column) -> Column:
        """Check whether a variant is an object that matches this schema."""
        checks = [_is_object(value)]
        for name in self.numbers:
            text = F.try_variant_get(value, f"$.{name}", "string")
            checks.append(text.isNull() | text.rlike(_NUMERIC_PATTERN))
        for name, item_schema in self.lists.items():
            items = F.try_variant_get(value, f"$.{name}", "variant")
            all_valid = F.forall(
                F.try_variant_get(items, "$", "array<variant>"), item_schema.fits
            )
            checks.append(
                items.isNull() | F.is_variant_null(items) | is_true(all_valid)
            )
        return reduce(and_, checks)


# The reply fields that each monitor persists.
REPLY_SCHEMAS = {
    "cost": ReplySchema(
        texts=("summary",),
        numbers=("total_cost", "cost_change_pct"),
        anything=("recommendations",),
        lists={"findings": ReplySchema(("name", "agent_name", "finding"))},
    ),
    "performance": ReplySchema(
        anything=("recommendations",),
        lists={"endpoint_health": ReplySchema(("endpoint_name", "status", "details"))},
    ),
    "quality": ReplySchema(
        anything=("recommendations",),
        lists={
            "drift_alerts": ReplySchema(("endpoint_name",)),
            "quality_report": ReplySchema(
                ("endpoint_name", "notes", "status"), ("overall_score",)
            ),
        },
    ),
    "queries": ReplySchema(
        lists={
            "optimizations": ReplySchema(
                texts=(
                    "query_id",
                    "statement_id",
                    "query_text",
                    "suggestion",
                    "priority",
                ),
                anything=("estimated_savings",),
            ),
        }
    ),
    "security": ReplySchema(
        lists={
            "alerts": ReplySchema(
                (
                    "severity",
                    "alert_type",
                    "user_name",
                    "description",
                    "action_recommended",
                )
            ),
        }
    ),
    "anomalies": ReplySchema(
        lists={
            "anomalies": ReplySchema(
                texts=("anomaly_type", "resource_name", "severity", "description"),
                numbers=("metric_value", "baseline_value", "deviation_pct"),
            ),
        }
    ),
}


def parse_replies(replies: DataFrame, *columns: Column | str) -> DataFrame:
    """Parse `raw_response`, adding `fence`, `payload`, `document`, `parse_ok` and `summary`.

    The payload starts after the first JSON code fence, or failing that the first bare fence,
    and ends at the next fence. Without a fence, it is the whole reply. Parsing succeeds only
    for a single JSON object, and duplicate keys keep their last value. The result is
    materialized, so pass `columns` to select only those needed (default: all).
    """
    # Spark rejects duplicate keys by default, so materialize while this config is enabled.
    with setting(replies.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return materialize(_with_parsed_json(replies).select(*columns or ["*"]))


def apply_reply_schema(replies: DataFrame, monitor: str) -> DataFrame:
    """Add the monitor's `reply` struct (null if any value is invalid) and materialize."""
    schema = REPLY_SCHEMAS[monitor]
    reply = F.when(
        schema.fits(F.col("document")), F.from_json("payload", schema.sql_type)
    )
    return parse_replies(replies, *replies.columns, reply.alias("reply"))


def extract_json_number(value: Column) -> Column:
    """Cast a numeric variant to double. Return null for other types, even the string "12"."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def _with_parsed_json(replies: DataFrame) -> DataFrame:
    text = F.col("raw_response")

    def extract_block(marker: str) -> Column:
        return F.substring_index(
            F.substr(text, F.instr(text, marker) + len(marker)), FENCE, 1
        )

    fence = first_match(
        {"json": text.contains(JSON_FENCE), "bare": text.contains(FENCE)}, "none"
    )
    payload = lookup(
        "fence",
        {"json": extract_block(JSON_FENCE), "bare": extract_block(FENCE), "none": text},
    )
    summary = F.try_variant_get("document", "$.summary", "variant")
    return (
        repartition_small_input(replies)
        .withColumn("fence", fence)
        .withColumn("payload", payload)
        .withColumn("document", _parse_strict_json(F.col("payload")))
        .withColumns(
            {
                "parse_ok": _is_object(F.col("document")),
                "summary": F.when(
                    F.schema_of_variant(summary) == "STRING", summary.cast("string")
                ),
            }
        )
    )


def _parse_strict_json(text: Column) -> Column:
    """Parse `text` as exactly one JSON value, or return null.

    Spark's parser ignores trailing content after the first value. To detect it, wrap the text
    in an array with a sentinel and check that the sentinel is the second element. The sentinel
    is the text's own hash, so the text can't contain it.
    """
    sentinel = F.xxhash64(text).cast("string")
    items = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get(items, "$[1]", "string") == sentinel
    return F.when(is_single_value, F.try_variant_get(items, "$[0]", "variant"))


def _is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()
