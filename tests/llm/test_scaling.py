"""Test skew-aware group joins for correctness, intermediate row counts and partition balance."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import functions as F

from telemark.llm.scaling import join_skewed_groups, with_group_aggregates


def _iter_output_row_counts(plan) -> Iterator[int]:
    metric = plan.metrics().get("numOutputRows")
    if metric.isDefined():
        yield metric.get().value()
    for index in range(plan.children().size()):
        yield from _iter_output_row_counts(plan.children().apply(index))


def test_many_hot_keys_do_not_cause_row_explosion(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(40 * 300).withColumn("key", F.col("id") % 40)
    joined_df = with_group_aggregates(
        df, "key", F.min("id").alias("first"), spread_by="id"
    )
    assert sorted(joined_df.collect()) == sorted(
        (n % 40, n, 300, n % 40) for n in range(40 * 300)
    )
    assert (
        max(_iter_output_row_counts(joined_df._jdf.queryExecution().executedPlan()))
        == 40 * 300
    )


def test_skew_join_matches_inner_join_and_distributes_hot_key(spark, many_tasks):
    id_col, join_keys = F.col("id"), ["word", "side"]
    word_col = F.when(id_col < 4000, "hot").when(
        id_col >= 4600, (id_col % 1500).cast("string")
    )
    side_col = F.when(id_col < 4000, 0).otherwise(id_col % 7 % 2)
    df = spark.range(12_000).select(
        "id", side_col.alias("side"), word_col.alias("word")
    )
    df = df.union(df.filter(id_col % 100 == 0))
    groups_df = (
        df.groupBy(join_keys)
        .agg(
            F.count("*").alias("group_size"),
            F.min(F.when(id_col % 5 == 0, id_col)).alias("seldom"),
        )
        .filter("group_size > 1")
    )
    joined_df = join_skewed_groups(df, groups_df, join_keys, spread_by="id")
    expected_df = df.join(groups_df, join_keys)
    rows_with_partition = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert joined_df.dtypes == expected_df.dtypes and groups_df.count() > 2000
    assert Counter(row[:-1] for row in rows_with_partition) == Counter(
        map(tuple, expected_df.collect())
    )
    assert (
        max(
            Counter(
                row.task for row in rows_with_partition if row.word == "hot"
            ).values()
        )
        < 4000 / 4
    )
