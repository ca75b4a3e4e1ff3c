"""Schema definitions and validation for the input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from telemark.functions.periods import DAY_PARTITION

# Column names with their SQL types, in table order.
Columns = Mapping[str, str]

# Schema of each monitor's findings.
FINDING_COLUMNS: Mapping[str, Columns] = {
    "cost": {
        "analysis_type": "string",
        "agent_name": "string",
        "summary": "string",
        "total_cost": "double",
        "cost_change_pct": "double",
        "recommendations": "string",
    },
    "performance": {
        "endpoint_name": "string",
        "avg_latency_ms": "double",
        "p95_latency_ms": "double",
        "error_rate": "double",
        "sla_status": "string",
        "summary": "string",
        "recommendations": "string",
    },
    "quality": {
        "endpoint_name": "string",
        "overall_score": "double",
        "drift_detected": "boolean",
        "summary": "string",
        "recommendations": "string",
    },
    "queries": {
        "query_id": "string",
        "query_text": "string",
        "estimated_cost": "double",
        "duration_ms": "double",
        "optimization_suggestion": "string",
        "priority": "string",
    },
    "security": {
        "severity": "string",
        "alert_type": "string",
        "user_name": "string",
        "description": "string",
        "action_recommended": "string",
    },
    "anomalies": {
        "anomaly_type": "string",
        "resource_name": "string",
        "severity": "string",
        "description": "string",
        "metric_value": "double",
        "baseline_value": "double",
        "deviation_pct": "double",
    },
}

INPUT_COLUMNS: Mapping[str, Columns] = {
    "requests": {
        "request_id": "bigint",
        "event_time": "timestamp",
        "endpoint_name": "string",
        "destination_name": "string",
        "workspace_id": "string",
        "latency_ms": "bigint",
        "status_code": "int",
        "input_tokens": "bigint",
        "output_tokens": "bigint",
        "total_tokens": "bigint",
        "ingest_time": "timestamp",
    },
    "audit_events": {
        "event_id": "bigint",
        "event_time": "timestamp",
        "workspace_id": "string",
        "user_identity": "struct<email:string>",
        "source_ip_address": "string",
        "service_name": "string",
        "action_name": "string",
        "request_params": "map<string,string>",
        "response": "struct<status_code:int>",
        "is_suspicious": "boolean",
        "ingest_time": "timestamp",
    },
    "billing": {
        "record_id": "bigint",
        "usage_date": "date",
        "workspace_id": "string",
        "sku_name": "string",
        "billing_origin_product": "string",
        "usage_metadata": "struct<endpoint_name:string>",
        "usage_quantity": "decimal(18,6)",
        "ingest_time": "timestamp",
    },
    "query_history": {
        "statement_id": "string",
        "statement_text": "string",
        "statement_type": "string",
        "executed_by": "string",
        "workspace_id": "string",
        "start_time": "timestamp",
        "execution_status": "string",
        "error_message": "string",
        "total_duration_ms": "bigint",
        "execution_duration_ms": "bigint",
        "read_bytes": "bigint",
        "read_rows": "bigint",
        "produced_rows": "bigint",
        "read_files": "bigint",
        "spilled_local_bytes": "bigint",
        "from_result_cache": "boolean",
        "compute": "struct<type:string,warehouse_id:string>",
        "ingest_time": "timestamp",
    },
    "quality_scores": {
        "eval_id": "bigint",
        "eval_date": "timestamp",
        "endpoint_name": "string",
        "relevance_score": "double",
        "faithfulness_score": "double",
        "safety_score": "double",
        "coherence_score": "double",
        "overall_score": "double",
        "eval_count": "bigint",
        "judge_model": "string",
    },
    "model_replies": {
        "run_id": "bigint",
        "monitor": "string",
        "workspace_id": "string",
        "run_timestamp": "timestamp",
        "model_name": "string",
        "raw_response": "string",
    },
    "past_findings": {
        "finding_id": "bigint",
        "monitor": "string",
        "run_timestamp": "timestamp",
        **{
            name: dtype
            for columns in FINDING_COLUMNS.values()
            for name, dtype in columns.items()
        },
    },
    "chat_messages": {
        "message_id": "bigint",
        "asked_at": "timestamp",
        "session_id": "string",
        "message": "string",
        "reply": "string",
        "model_name": "string",
    },
    "deployments": {
        "deployment_id": "bigint",
        "endpoint_name": "string",
        "deployed_at": "timestamp",
        "model_name": "string",
        "version": "string",
    },
    "chat_questions": {
        "message_id": "bigint",
        "asked_at": "timestamp",
        "message": "string",
    },
    "qa_pairs": {
        "pair_id": "bigint",
        "question": "string",
        "answer": "string",
        "category": "string",
    },
    "workspaces": {"workspace_id": "string", "workspace_url": "string"},
    "prices": {
        "item_name": "string",
        "item_kind": "string",
        "unit_price": "decimal(18,6)",
    },
    "known_accounts": {"user_email": "string"},
}

# Event-time column of each table that is large enough to partition by day.
TIME_COLUMNS = {
    "billing": "usage_date",
    "requests": "event_time",
    "query_history": "start_time",
    "audit_events": "event_time",
}


class SchemaError(ValueError):
    """Raised when an input is missing a column required by its schema."""


def to_ddl(columns: Columns) -> str:
    """Format `columns` as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(table: str, missing: Iterable[str]) -> None:
    """Raise a `SchemaError` that names the `missing` columns, if there are any."""
    if names := ", ".join(missing):
        raise SchemaError(f"{table} lacks required columns: {names}")


def conform_to_schema(df: DataFrame, table: str, *extra_columns: Column) -> DataFrame:
    """Conform `df` to the declared schema of `table` and append `extra_columns`.

    Undeclared columns and struct fields are dropped, mismatched types are cast, and a missing
    column or field raises a `SchemaError`. The day partition column is kept for partition pruning.
    """
    expected_columns, actual_columns = INPUT_COLUMNS[table], dict(df.dtypes)
    require_columns(
        table, (name for name in expected_columns if name not in actual_columns)
    )
    if DAY_PARTITION in actual_columns:
        expected_columns = {**expected_columns, DAY_PARTITION: "date"}
    if list(actual_columns.items()) == list(expected_columns.items()):
        return df.select("*", *extra_columns) if extra_columns else df
    expected_schema = StructType.fromDDL(to_ddl(expected_columns))
    return df.select(
        *(
            _cast_column(
                table, field.name, df.schema[field.name].dataType, field.dataType
            ).alias(field.name)
            for field in expected_schema
        ),
        *extra_columns,
    )


def _cast_column(
    table: str, path: str, source_type: DataType, target_type: DataType
) -> Column:
    column = F.col(path)
    if source_type.simpleString() == target_type.simpleString():
        return column
    if (source_type.simpleString(), target_type.simpleString()) == (
        "timestamp_ntz",
        "timestamp",
    ):
        return F.convert_timezone(F.lit("UTC"), F.current_timezone(), column).cast(
            target_type
        )
    if not isinstance(target_type, StructType):
        return column.cast(target_type)
    # Select struct fields by name, because a cast would match them by position.
    source_names = source_type.names if isinstance(source_type, StructType) else []
    require_columns(
        table,
        (f"{path}.{name}" for name in target_type.names if name not in source_names),
    )
    fields = (
        _cast_column(
            table,
            f"{path}.{field.name}",
            source_type[field.name].dataType,
            field.dataType,
        ).alias(field.name)
        for field in target_type
    )
    return F.when(column.isNotNull(), F.struct(*fields))
