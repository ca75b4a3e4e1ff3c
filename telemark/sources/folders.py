"""File and directory utilities for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create the directory `path` and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the names in `folder` that Spark would read, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_marker_file(spark: SparkSession, path: str) -> str | None:
    """Read the line written by `write_note`.

    Return None if the file doesn't exist, or "" if the write was interrupted.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        line, line_end, _ = bytes(file.readAllBytes()).decode().partition("\n")
    return line if line_end else ""


def write_note(spark: SparkSession, path: str, line: str) -> None:
    """Write a single short `line` to the marker file at `path`, overwriting its contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(f"{line}\n".encode())


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Idempotently move data files from `source` to `target`, preserving relative paths."""
    make_directory(spark, target)
    for name in entries(spark, source):
        fs, hadoop_path = _get_filesystem_and_path(spark, f"{source}/{name}")
        if fs.isDirectory(hadoop_path):
            move_contents(spark, f"{source}/{name}", f"{target}/{name}")
        elif not fs.rename(
            hadoop_path, _get_filesystem_and_path(spark, f"{target}/{name}")[1]
        ):
            raise OSError(f"Can't move {source}/{name} into {target}")


def delete_directory(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`. Use only on directories that the caller created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
