"""Load exported JSON or Parquet files into the day-partitioned tables that the monitors read."""

from collections.abc import Mapping
from hashlib import sha256
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.measures import null_to_zero
from telemark.functions.periods import DAY_PARTITION
from telemark.plans.stacking import union_with_label
from telemark.session import run_concurrently
from telemark.sources import folders
from telemark.sources.schemas import (
    INPUT_COLUMNS,
    TIME_COLUMNS,
    SchemaError,
    conform_to_schema,
    to_ddl,
)
from telemark.sources.staging import StagingArea
from telemark.sources.store import Table
from telemark.sources.telemetry import Inputs, table_path

# Lineage column that records the source file of each loaded row.
SOURCE_FILE_COLUMN = "export_file"

# Load reconciliation inputs per table: (expression to sum, column to count non-null values of).
CONTROL_COLUMNS = {
    "billing": ("usage_quantity", "usage_metadata.endpoint_name"),
    "requests": ("latency_ms", "endpoint_name"),
    "query_history": ("CAST(read_bytes AS DECIMAL(19))", "compute.warehouse_id"),
    "audit_events": ("array_size(map_keys(request_params))", "user_identity.email"),
}


def load_exports(
    spark: SparkSession,
    exports: Mapping[str, str],
    location: str,
    file_format: str = "json",
) -> None:
    """Incrementally load each table's export directory into `<location>/<table>.parquet`.

    The streaming checkpoint tracks processed files, so later loads read only new files. Duplicate
    rows in the export itself are preserved. A malformed record or a file with a missing column
    fails the table's load before any new rows become visible. Fix or remove that file and rerun
    the load. Gzipped JSON files are supported and must end in `.gz`.
    """
    if file_format not in ("json", "parquet"):
        raise ValueError(f"Exports are json or parquet, not {file_format}")
    loaders = [
        _ExportLoader(spark, table, exports[table], location, file_format)
        for table in exports
    ]
    run_concurrently(spark, _ExportLoader.run, loaders)


def compute_control_totals(inputs: Inputs) -> DataFrame:
    """Compute control totals per source and day to reconcile a load with the source system."""
    totals = {}
    for table, (sum_expr, count_column) in CONTROL_COLUMNS.items():
        time_column = TIME_COLUMNS[table]
        is_timestamp = INPUT_COLUMNS[table][time_column] == "timestamp"
        last_time = (
            F.max(time_column) if is_timestamp else F.lit(None).cast("timestamp")
        )
        totals[table] = (
            inputs[table]
            .groupBy(_day(table).alias("day"))
            .agg(
                F.count("*").alias("row_count"),
                last_time.alias("last_time"),
                null_to_zero(F.sum(F.expr(sum_expr)))
                .cast("double")
                .alias("measure_sum"),
                F.count(count_column).alias("named_rows"),
            )
        )
    return union_with_label("source", totals)


class _ExportLoader:
    """Load one export directory by staging new rows, validating them and moving them into place."""

    def __init__(
        self, spark: SparkSession, table: str, folder: str, location: str, kind: str
    ):
        self.spark = spark
        self.table = table
        self.folder = folder
        self.location = location
        self.name = f"load_{table}/{sha256(folders.qualify_path(spark, folder).encode()).hexdigest()}"
        self.is_json = kind == "json"
        self.columns = INPUT_COLUMNS[table]
        self.stages: list[StagingArea] = []
        self.fault: SchemaError | None = None

    def run(self) -> None:
        checkpoint_dir = f"{self.location}/_checkpoints/{self.name}"
        writer = (
            self._new_rows()
            .writeStream.foreachBatch(self._absorb)
            .trigger(availableNow=True)
        )
        query = writer.option("checkpointLocation", checkpoint_dir).start()
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            raise self.fault or error from None
        finally:
            query.stop()
        for staging_area in self.stages:
            staging_area.retire()

    def _new_rows(self) -> DataFrame:
        reader = self.spark.readStream
        if self.is_json:
            df = reader.schema(to_ddl(self.columns)).json(self.folder, mode="FAILFAST")
        else:
            df = reader.schema(self.spark.read.parquet(self.folder).schema).parquet(
                self.folder
            )
        return conform_to_schema(
            df, self.table, _source_file_path().alias(SOURCE_FILE_COLUMN)
        ).select(*self.columns, SOURCE_FILE_COLUMN)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch and move its files into the table.

        The staging area is kept past the batch commit, so a retry only moves the remaining files.
        """
        staging_dir = f"{self.location}/_staging/{self.name}/{batch_id}"
        staging_area = next(
            iter(StagingArea.pending(self.spark, staging_dir)), None
        ) or self._staged(batch_df, staging_dir)
        folders.move_contents(
            self.spark, staging_area.path("rows"), table_path(self.location, self.table)
        )
        self.stages.append(staging_area)

    def _staged(self, batch_df: DataFrame, staging_dir: str) -> StagingArea:
        staging_area = StagingArea(self.spark, staging_dir)
        writer = batch_df.write
        if self.table in TIME_COLUMNS:
            with_day_df = batch_df.withColumn(DAY_PARTITION, _day(self.table))
            writer = with_day_df.hint("rebalance", DAY_PARTITION).write.partitionBy(
                DAY_PARTITION
            )
        writer.parquet(staging_area.path("rows"), compression="zstd")
        staged_df = self.spark.read.schema(batch_df.schema).parquet(
            staging_area.path("rows")
        )
        if missing_by_file := self._lacking(staged_df):
            staging_area.retire()
            errors = (
                f"{file} lacks {', '.join(names)}"
                for file, names in sorted(missing_by_file.items())
            )
            self.fault = SchemaError(
                f"Nothing was added to {self.table}: {'; '.join(errors)}"
            )
            raise self.fault
        staging_area.seal()
        return staging_area

    def _lacking(self, staged_df: DataFrame) -> dict[str, list[str]]:
        """Return the missing columns per file. Only files with an all-null column are reread."""
        null_checks = (F.when(F.count(name) == 0, name) for name in self.columns)
        null_columns_df = staged_df.groupBy(SOURCE_FILE_COLUMN).agg(
            F.array_compact(F.array(*null_checks)).alias("names")
        )
        null_column_rows = null_columns_df.filter(F.size("names") > 0).collect()
        null_columns_by_file = {
            unquote(file): names for file, names in null_column_rows
        }
        columns_by_file = (
            self._columns_in(list(null_columns_by_file)) if null_columns_by_file else {}
        )
        missing_by_file = {
            file: [name for name in names if name not in columns_by_file.get(file, ())]
            for file, names in null_columns_by_file.items()
        }
        return {file: names for file, names in missing_by_file.items() if names}

    def _columns_in(self, files: list[str]) -> dict[str, list[str]]:
        if not self.is_json:
            file_dfs = run_concurrently(
                self.spark, lambda file: self.spark.read.parquet(file), files
            )
            return {file: df.columns for file, df in zip(files, file_dfs)}
        key = F.explode(F.json_object_keys("value")).alias("key")
        keys_df = self.spark.read.text(files).select(
            _source_file_path().alias(SOURCE_FILE_COLUMN), key
        )
        declared_keys_df = keys_df.filter(F.col("key").isin(*self.columns))
        keys_by_file_df = declared_keys_df.groupBy(SOURCE_FILE_COLUMN).agg(
            F.collect_set("key")
        )
        return {unquote(file): names for file, names in keys_by_file_df.collect()}


def _source_file_path() -> Column:
    return F.col("_metadata.file_path")


def _day(table: str) -> Column:
    return Table(table, INPUT_COLUMNS[table], dated_by=TIME_COLUMNS[table]).day
