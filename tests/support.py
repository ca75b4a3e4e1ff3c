"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from telemark.queries import AS_OF
from telemark.sources.schemas import INPUT_COLUMNS, to_ddl
from telemark.sources.telemetry import table_path

NOW = AS_OF
TODAY = NOW.date()

_ids = count(1)


def get_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_COLUMNS:
            if Path(path := table_path(data_dir, table)).exists():
                connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema of `table`. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_COLUMNS[table])))
    return pa.Table.from_pylist(list(rows), schema)


def make_df(table: str, rows: Iterable[dict] = ()) -> DataFrame:
    """Build a Spark DataFrame from `rows` using `make_arrow_table`."""
    return SparkSession.active().createDataFrame(make_arrow_table(table, rows))


# All names and addresses in the rows below are synthetic test data.


def request(
    at=NOW, endpoint="chat", latency=100, status=200, model="small", **other
) -> dict:
    """Build a `requests` row."""
    return {
        "request_id": next(_ids),
        "event_time": at,
        "endpoint_name": endpoint,
        "destination_name": model,
        "workspace_id": "w1",
        "latency_ms": latency,
        "status_code": status,
        "ingest_time": at or NOW,
        **other,
    }


def usage_row(day=TODAY, quantity=1, sku="gpu", endpoint=None, **other) -> dict:
    """Build a `billing` row."""
    return {
        "record_id": next(_ids),
        "usage_date": day,
        "workspace_id": "w1",
        "sku_name": sku,
        "billing_origin_product": "serving",
        "usage_metadata": {"endpoint_name": endpoint},
        "usage_quantity": None if quantity is None else Decimal(str(quantity)),
        "ingest_time": NOW,
        **other,
    }


def event(
    action="login", at=NOW, user="a@test.example", status=200, ip="192.0.2.1", **other
):
    """Build an `audit_events` row."""
    return {
        "event_id": next(_ids),
        "event_time": at,
        "workspace_id": "w1",
        "user_identity": {"email": user},
        "source_ip_address": ip,
        "service_name": "accounts",
        "action_name": action,
        "response": {"status_code": status},
        "ingest_time": NOW,
        **other,
    }


def query_history_row(text="SELECT 1", at=NOW, duration=10, **other) -> dict:
    """Build a `query_history` row."""
    return {
        "statement_id": f"s{next(_ids):08}",
        "statement_text": text,
        "statement_type": "SELECT",
        "executed_by": "a@test.example",
        "workspace_id": "w1",
        "start_time": at,
        "execution_status": "FINISHED",
        "total_duration_ms": duration,
        "ingest_time": NOW,
        **other,
    }


def finding(monitor: str, at=NOW, **other) -> dict:
    """Build a `past_findings` row."""
    return {"finding_id": next(_ids), "monitor": monitor, "run_timestamp": at, **other}


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples (scalars for a single column), with timestamps in UTC."""
    rows = _sorted(df.select(*columns or df.columns).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance.

    Spark returns timestamps in the local time zone; naive expected timestamps are treated as UTC.
    """
    expected_tz_aware = (
        [
            v.replace(tzinfo=v.tzinfo or UTC) if isinstance(v, datetime) else v
            for v in row
        ]
        for row in expected
    )
    actual, expected = _sorted(actual), _sorted(expected_tz_aware)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _sorted(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (type(v).__name__, v) for v in row if v is not None and type(v) is not float
        ]
        return (
            non_floats,
            [v is None for v in row],
            [v for v in row if type(v) is float],
        )

    utc_rows = (
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in r)
        for r in rows
    )
    return sorted(utc_rows, key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
