"""Read input tables from a directory of Parquet tables or from a catalog."""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from telemark.session import run_concurrently
from telemark.sources.folders import entries, exists, is_directory
from telemark.sources.schemas import INPUT_COLUMNS, conform_to_schema, to_ddl

# Input tables by name: a `Telemetry`, or any dict of DataFrames.
Inputs = Mapping[str, DataFrame]


class MissingInputError(LookupError):
    """A required input table is missing or empty."""


def table_path(location: str, table: str) -> str:
    """Return the path of `table` under `location`; it may be a single file or a directory."""
    return f"{location.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read `table` from `location` and conform it to its declared schema."""
    return conform_to_schema(_read_parquet(spark, table_path(location, table)), table)


def read_sources(spark: SparkSession, location: str, *tables: str) -> list[DataFrame]:
    """Read several tables from `location` concurrently."""
    return run_concurrently(
        spark, lambda table: read_source(spark, table, location), tables
    )


def stream_source(
    spark: SparkSession, table: str, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `table` as a file stream and conform it to its declared schema.

    Existing files are validated against that schema. An empty directory is also accepted.
    """
    path = table_path(location, table)
    if is_directory(spark, path) and not entries(spark, path):
        declared_schema = to_ddl(INPUT_COLUMNS[table])
        reader = spark.readStream.schema(declared_schema).option(
            "recursiveFileLookup", True
        )
    else:
        reader = spark.readStream.schema(_read_parquet(spark, path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_directory(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        parent_dir, filename = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{filename}}}"
    return conform_to_schema(reader.parquet(path), table)


def validate_inputs(inputs: Inputs, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Return the named inputs, each validated against its declared schema."""
    return {table: conform_to_schema(inputs[table], table) for table in tables}


class Telemetry(Mapping[str, DataFrame]):
    """A mapping of input table names to DataFrames, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, location: str) -> "Telemetry":
        """Load tables from `<location>/<name>.parquet`."""
        return cls(lambda table: read_source(spark, table, location))

    @classmethod
    def in_catalog(
        cls,
        spark: SparkSession,
        namespace: str,
        overrides: Mapping[str, str] | None = None,
    ) -> "Telemetry":
        """Load tables from `<namespace>.<name>`, or the fully qualified name in `overrides`."""
        names = {table: f"{namespace}.{table}" for table in INPUT_COLUMNS} | dict(
            overrides or {}
        )

        def load_table(table: str) -> DataFrame:
            if not spark.catalog.tableExists(names[table]):
                raise MissingInputError(f"Input table not found: {names[table]}")
            return conform_to_schema(spark.table(names[table]), table)

        return cls(load_table)

    @classmethod
    def streamed(
        cls, spark: SparkSession, location: str, files_per_batch: int | None = None
    ) -> "Telemetry":
        """Load the tables under `location` as streaming DataFrames."""
        return cls(lambda table: stream_source(spark, table, location, files_per_batch))

    def with_tables(self, **tables: DataFrame) -> "Telemetry":
        """Return a copy of these inputs with the given tables overridden."""
        return Telemetry(
            lambda name: (
                conform_to_schema(tables[name], name) if name in tables else self[name]
            )
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in INPUT_COLUMNS:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_COLUMNS)

    def __len__(self) -> int:
        return len(INPUT_COLUMNS)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        raise MissingInputError(f"Input table not found: {path}")
    return spark.read.parquet(path)
