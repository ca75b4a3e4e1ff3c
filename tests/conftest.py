"""Shared fixtures: the Spark session, an empty store, and a dirty copy of the test tables."""

from pathlib import Path

import duckdb
import pytest

from telemark.session import build_session
from telemark.sources.schemas import INPUT_COLUMNS
from telemark.sources.store import Store
from telemark.sources.telemetry import table_path
from tests.support import get_data_dir

NON_NULL_COLUMNS = {
    "ingest_time",
    "monitor",
    "question",
    "answer",
    "item_kind",
    "unit_price",
}
SKEWED_COLUMNS = {
    "endpoint_name",
    "resource_name",
    "user_name",
    "executed_by",
    "source_ip_address",
}
TABLES_WITH_DUPLICATES = {
    "requests",
    "audit_events",
    "billing",
    "query_history",
    "quality_scores",
    "chat_messages",
    "workspaces",
    "known_accounts",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a session with one task retry and a UTC+5:45 time zone that must not affect results."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store in a temporary directory."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Split small inputs across multiple tasks and Arrow batches to mimic large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory) -> str:
    """Copy the sf0.01 tables, injecting nulls, NaNs, duplicates, a hot key and timestamp ties."""
    output_dir = str(tmp_path_factory.mktemp("dirty"))
    with duckdb.connect() as connection:
        for table, columns in INPUT_COLUMNS.items():
            key_column = next(iter(columns))
            select_list = ", ".join(
                _dirty_column_sql(table, key_column, *column)
                for column in columns.items()
            )
            query = f"SELECT {select_list} FROM '{table_path(get_data_dir('sf0.01'), table)}'"
            if table in TABLES_WITH_DUPLICATES:
                query = f"{query} UNION ALL {query} WHERE hash({key_column}) % 25 = 0"
            connection.execute(f"COPY ({query}) TO '{table_path(output_dir, table)}'")
    return output_dir


def _dirty_column_sql(table: str, key_column: str, column: str, data_type: str) -> str:
    bucketed_time = f"time_bucket(INTERVAL 5 MINUTE, {column})"
    if column in ("run_timestamp", "asked_at"):
        return f"if(hash({column}) % 2 = 0, {bucketed_time}, {column}) AS {column}"
    if (
        column == key_column
        or column in NON_NULL_COLUMNS
        or (table, column) == ("model_replies", "workspace_id")
    ):
        return column
    hash_bucket = f"hash({key_column} || '{column}') % 60"
    cases = f"WHEN {hash_bucket} < 2 THEN NULL"
    if column in SKEWED_COLUMNS:
        cases += f" WHEN {hash_bucket} < 22 THEN 'hot'"
    elif column in ("event_time", "start_time"):
        cases += f" WHEN {hash_bucket} < 22 THEN {bucketed_time}"
    elif table == "quality_scores" and data_type == "double":
        cases += f" WHEN {hash_bucket} = 2 THEN 'nan'"
    return f"CASE {cases} ELSE {column} END AS {column}"
