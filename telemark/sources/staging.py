"""Staging areas that persist rows in full before any are applied to a table.

A job that fails while applying them recovers the same rows on retry, even if its inputs have
changed. A job that fails earlier leaves an uncommitted staging area, which is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telemark.sources import folders

_SEALED, _APPLIED = "_sealed", "_applied"


class StagingArea:
    """A directory of named datasets under `parent`. Pass `name` to reopen an existing one."""

    def __init__(self, spark: SparkSession, parent: str, name: str | None = None):
        self.spark = spark
        self.folder = f"{parent}/{name or uuid.uuid4().hex}"
        self._is_own = name is None
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def pending(cls, spark: SparkSession, parent: str) -> list[StagingArea]:
        """Return the staging areas under `parent` that are committed but not marked as applied."""
        stages = (cls(spark, parent, name) for name in folders.entries(spark, parent))
        return [
            stage
            for stage in stages
            if stage._has(_SEALED) and not stage._has(_APPLIED)
        ]

    def path(self, name: str) -> str:
        """Return the path of the staged dataset `name`."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> None:
        """Write `df` as the staged dataset `name`."""
        df.write.parquet(self.path(name))
        self._schemas[name] = df.schema

    def read(self, name: str) -> DataFrame:
        """Read the staged dataset `name`."""
        reader = self.spark.read
        schema = self._schemas.get(name)
        return (reader if schema is None else reader.schema(schema)).parquet(
            self.path(name)
        )

    def seal(self) -> None:
        """Commit the staging area by marking all of its datasets as complete."""
        folders.make_directory(self.spark, self.path(_SEALED))

    def retire(self) -> None:
        """Delete the staging area if this instance created it; otherwise mark it as applied."""
        if self._is_own:
            folders.delete_directory(self.spark, self.path(_SEALED))
            folders.delete_directory(self.spark, self.folder)
        else:
            folders.make_directory(self.spark, self.path(_APPLIED))

    def _has(self, marker: str) -> bool:
        return folders.is_directory(self.spark, self.path(marker))
