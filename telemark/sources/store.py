"""A directory of plain Parquet tables with idempotent writes.

Every write is an ordinary Spark write. Retrying after a failure at any point gives the same result
as a single successful attempt. Each table supports one writer at a time. The store refuses to
write to a directory it didn't create, so it cannot overwrite unrelated files.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from telemark.functions.periods import DAY_PARTITION, utc_date
from telemark.session import new_scratch_path
from telemark.sources.folders import (
    entries,
    is_directory,
    make_directory,
    move_contents,
)
from telemark.sources.schemas import Columns, to_ddl
from telemark.sources.staging import StagingArea

# Partition column that splits each day partition by input batch.
BATCH_PARTITION = "batch"
# Spark's name for the partition of null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROWS = "rows"

Days = Collection[date | None]


@dataclass(frozen=True)
class Table:
    """A table definition: `key` is the primary key, and `dated_by` determines the day partition."""

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    dated_by: str | None = None

    @classmethod
    def like(cls, name: str, rows: DataFrame, dated_by: str | None = None) -> Table:
        """Define a table with the schema of `rows`."""
        return cls(name, dict(rows.dtypes), dated_by=dated_by)

    @property
    def has_dates_only(self) -> bool:
        """Whether the `dated_by` column is a date rather than a timestamp."""
        return self.columns[self.dated_by] == "date"

    @property
    def day(self) -> Column:
        """The expression for a row's day partition."""
        return F.col(self.dated_by) if self.has_dates_only else utc_date(self.dated_by)

    def shape(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of `rows` to match the table schema."""
        casts = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return rows.selectExpr(*casts)


class Store:
    """Reads and writes the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, table: Table) -> str:
        """Return the path of `table`."""
        return f"{self.root}/{table.name}"

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def exists(self, table: Table) -> bool:
        """Return whether `table` has been created or written to."""
        return bool(entries(self.spark, self.path(table)))

    def create(self, table: Table) -> None:
        """Create `table` if it doesn't exist by writing one empty file with its schema."""
        if not self.exists(table):
            self._claim(table)
            path = self._day_path(table, None) if table.dated_by else self.path(table)
            self._empty(table).write.mode("append").parquet(path)

    def days(self, table: Table) -> set[date | None]:
        """Return the existing day partitions of `table`."""
        return set(map(_parse_partition_date, entries(self.spark, self.path(table))))

    def batches(self, table: Table, day: date) -> dict[int, str]:
        """Return the batch partition paths for `day`, keyed by batch ID."""
        day_path = self._day_path(table, day)
        return {
            int(name.removeprefix(f"{BATCH_PARTITION}=")): f"{day_path}/{name}"
            for name in entries(self.spark, day_path)
        }

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read `table` (empty if missing). With `days`, list files only in those partitions."""
        if days is None:
            return self.read_folders(
                table, [self.path(table)] if self.exists(table) else []
            )
        existing_days = self.days(table) & set(days)
        return self.read_folders(
            table, [self._day_path(table, day) for day in existing_days]
        )

    def read_folders(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read the given directories of `table`."""
        if not paths:
            return self._empty(table)
        reader = self.spark.read.schema(to_ddl(table.columns)).option(
            "basePath", self.path(table)
        )
        return reader.parquet(*paths).selectExpr(*table.columns)

    def once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the result persisted under `name`, calling `compute` to create it on first use."""
        parent = f"{self.root}/{name}"
        stage = next(iter(StagingArea.pending(self.spark, parent)), None)
        if stage is None:
            stage = StagingArea(self.spark, parent)
            stage.write(_ROWS, compute())
            stage.seal()
        return stage.read(_ROWS)

    def new_stage(self, table: Table) -> StagingArea:
        """Create an empty staging area for `table`."""
        return StagingArea(self.spark, self._staging_path(table))

    def pending_stages(self, table: Table) -> list[StagingArea]:
        """Return the committed staging areas for `table` left behind by an interrupted job."""
        return StagingArea.pending(self.spark, self._staging_path(table))

    def unstored(
        self, table: Table, rows: DataFrame, days: Days | None = None
    ) -> DataFrame:
        """Return the `rows` whose key is not already in `table`.

        The anti join reads only the rows' day partitions. Pass `days` to avoid a scan to find them.
        """
        if days is None and table.dated_by and self.days(table) - {None}:
            days = [*rows.agg(F.collect_set(table.day)).first()[0], None]
        return rows.join(
            self.read(table, days).select(*table.key), list(table.key), "left_anti"
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append `rows`. The caller must ensure they are not already in `table`."""
        self._writer(table, self._laid_out(table, rows)).mode("append").save()

    def append_whole(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` via staging: all-or-nothing, if `finish_appends` runs after a failure."""
        stage = self.new_stage(table)
        self._writer(table, self._laid_out(table, rows)).option(
            "path", stage.path(_ROWS)
        ).save()
        stage.seal()
        self._publish(table, stage)

    def finish_appends(self, table: Table) -> None:
        """Complete any `append_whole` that was interrupted after staging its rows."""
        for stage in self.pending_stages(table):
            self._publish(table, stage)

    def append_row(self, table: Table, **values: object) -> None:
        """Append a single metadata row."""
        literals = (F.lit(value).alias(name) for name, value in values.items())
        self.append(table, self.spark.range(1, numPartitions=1).select(*literals))

    def append_new(
        self, table: Table, rows: DataFrame, days: Days | None = None
    ) -> None:
        """Append only the `rows` with new keys, so that a retry completes a partial write."""
        self.append(table, self.unstored(table, rows, days))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite all of `table` with `rows`."""
        writer = self._writer(table, self._laid_out(table, rows))
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save()

    def replace_batch(self, table: Table, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the `batch_id` partition of each day present in `rows`."""
        rows = self._laid_out(table, rows).withColumn(BATCH_PARTITION, F.lit(batch_id))
        self._overwrite(table, rows)

    def replace_days(
        self, table: Table, rows: DataFrame, days: Collection[date]
    ) -> None:
        """Overwrite the partitions for `days` with `rows`, truncating any that receive no rows."""
        paths = [self._day_path(table, day) for day in self.days(table) & set(days)]
        files_before = {path: entries(self.spark, path) for path in paths}
        self._overwrite(table, self._laid_out(table, rows))
        # Dynamic partition overwrite leaves a partition unchanged if it receives no rows.
        for path, files in files_before.items():
            if entries(self.spark, path) == files:
                self._empty(table).write.mode("overwrite").parquet(path)

    def _publish(self, table: Table, stage: StagingArea) -> None:
        move_contents(self.spark, stage.path(_ROWS), self.path(table))
        stage.retire()

    def _staging_path(self, table: Table) -> str:
        return f"{self.root}/_staging/{table.name}"

    def _overwrite(self, table: Table, rows: DataFrame) -> None:
        writer = self._writer(table, rows).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save()

    def _laid_out(self, table: Table, rows: DataFrame) -> DataFrame:
        """Apply the table schema and rebalance dated rows by day to avoid small files and skew."""
        rows = table.shape(rows)
        if not table.dated_by:
            return rows
        return rows.withColumn(DAY_PARTITION, table.day).hint(
            "rebalance", DAY_PARTITION
        )

    def _claim(self, table: Table) -> None:
        marker_path = f"{self.root}/_tables/{table.name}"
        if not is_directory(self.spark, marker_path):
            if self.exists(table):
                raise FileExistsError(
                    f"{self.path(table)} wasn't created by this store"
                )
            make_directory(self.spark, marker_path)

    def _writer(self, table: Table, rows: DataFrame) -> DataFrameWriter:
        self._claim(table)
        partitions = [
            name for name in (DAY_PARTITION, BATCH_PARTITION) if name in rows.columns
        ]
        return (
            rows.write.format("parquet")
            .partitionBy(partitions)
            .option("path", self.path(table))
        )

    def _day_path(self, table: Table, day: date | None) -> str:
        return f"{self.path(table)}/{DAY_PARTITION}={day or _NULL_PARTITION}"

    def _empty(self, table: Table) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
        )
        return self.spark.range(1).selectExpr(*nulls).limit(0)


def _parse_partition_date(partition: str) -> date | None:
    value = partition.removeprefix(f"{DAY_PARTITION}=")
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
