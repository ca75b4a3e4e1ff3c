"""Predefined queries over a directory of Parquet tables.

Each takes a SparkSession and the directory path, and returns a DataFrame. Point-in-time queries
also take `as_of`. Queries that write take a `store`, by default a new one in the shared directory.
Queries expressible in plain SQL have an equivalent in `sql/<name>.sql`, written for DuckDB in UTC.
"""

from datetime import UTC, datetime
from importlib.resources import files

# Default `as_of` timestamp, fixed so that results are reproducible.
AS_OF = datetime(2025, 6, 26, 22, tzinfo=UTC)


def get_sql_statements() -> dict[str, str]:
    """Return the available SQL statements, written for `AS_OF`, keyed by query name."""
    sql_files = (files(__name__) / "sql").iterdir()
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }
