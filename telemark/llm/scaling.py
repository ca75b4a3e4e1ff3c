"""Checkpointing and skew-handling helpers that bound the memory and disk usage of corpus jobs."""

from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.session import materialize, setting
from telemark.sources import folders

NUM_SALT_BUCKETS = 1024

_HOT_KEY_ROW_THRESHOLD = 256
_MAX_HOT_KEYS = 1024
_MAX_BROADCAST_ROWS = 2_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Checkpoints created so far by this thread's innermost `checkpoint_step` call.
_intermediate_checkpoints: ContextVar[list[DataFrame]] = ContextVar("interim")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and clean up the upstream shuffle files."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        # The setting is read when a plan is created, so force a new plan with a projection.
        checkpointed = materialize(rows.select("*"))
    _intermediate_checkpoints.get([]).append(checkpointed)
    return checkpointed


def checkpoint_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Checkpoint the result of `step` and delete the intermediate checkpoints it created.

    Spark's own checkpoint cleanup runs only after JVM garbage collection.
    """
    intermediates: list[DataFrame] = []
    context_token = _intermediate_checkpoints.set(intermediates)
    try:
        rows = step(*args)
    finally:
        _intermediate_checkpoints.reset(context_token)
    result = checkpoint(rows)
    for df in intermediates:
        checkpoint_dir = (
            df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        folders.delete_directory(df.sparkSession, checkpoint_dir)
    return result


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint unless `ids` has more than `_MAX_BROADCAST_ROWS` rows.

    `ids` should already be materialised and have only a few numeric columns.
    """
    return F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_ROWS else ids


def find_hot_keys(groups: DataFrame, key: Column) -> list[int]:
    """Return the integer `key` of the largest groups whose `group_size` justifies salting.

    The list is capped at `_MAX_HOT_KEYS`; any group beyond the cap holds under 0.1% of the rows.
    """
    hot_groups = groups.filter(F.col("group_size") > _HOT_KEY_ROW_THRESHOLD).orderBy(
        F.desc("group_size"), key
    )
    return [row[0] for row in hot_groups.select(key).take(_MAX_HOT_KEYS)]


def salt_hot_keys(is_hot: Column, *spread_by: str) -> Column:
    """Return a salt in [0, `NUM_SALT_BUCKETS`) for rows with a hot key, and 0 for other rows."""
    return F.when(
        is_hot, F.pmod(F.hash(*spread_by), F.lit(NUM_SALT_BUCKETS))
    ).otherwise(0)


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join `rows` to `groups`, which has one row per key with its row count in `group_size`.

    The largest groups are broadcast-joined. Their rows need no match in the shuffle join that
    handles the rest, so they are salted by `spread_by` without replicating the group for each salt.
    Every other group holds under 0.1% of the rows. `groups` is checkpointed first, which lets
    adaptive query execution split any remaining skewed partitions.
    """
    # Checkpoint the groups' salt too, since Spark would drop a constant from the join keys.
    salted_groups = checkpoint(groups.withColumn("_salt", F.lit(0)))
    values = F.struct(*groups.drop(*join_keys).columns)
    hot_groups = salted_groups.orderBy(F.desc("group_size"), *join_keys).limit(
        _MAX_HOT_KEYS
    )
    for key in join_keys:
        rows = rows.filter(F.col(key).isNotNull())
    return (
        rows.join(
            F.broadcast(hot_groups.select(*join_keys, values.alias("_large"))),
            list(join_keys),
            "left",
        )
        .withColumn("_salt", salt_hot_keys(F.col("_large").isNotNull(), spread_by))
        .join(
            salted_groups.select(*join_keys, "_salt", values.alias("_small")),
            [*join_keys, "_salt"],
            "left",
        )
        .withColumn("_group", F.coalesce("_large", "_small"))
        .filter(F.col("_group").isNotNull())
        .select("*", "_group.*")
        .drop("_salt", "_large", "_small", "_group")
    )


def with_group_aggregates(
    rows: DataFrame, key: str, *aggregates: Column, spread_by: str, having: str = "true"
) -> DataFrame:
    """Add `group_size` and `aggregates` per `key`, keeping only groups that satisfy `having`.

    Works like a window aggregate, but never moves a whole group into a single task. `rows` is
    scanned twice.
    """
    groups = rows.groupBy(key).agg(F.count("*").alias("group_size"), *aggregates)
    return join_skewed_groups(rows, groups.filter(having), [key], spread_by)
