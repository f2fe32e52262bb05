"""Tests for skew handling: joins and ordering that spread hot keys and large groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    least,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tests.support.compare import assert_same_rows
from trinket.functions.text import format_fixed_point
from trinket.scaling import joins, ordering
from trinket.scaling.joins import SmallTable, join_lookup

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(400_000, numPartitions=28).withColumn("key", key)


@pytest.fixture
def grouped(spark):
    return spark.range(3000, numPartitions=5).select(
        least(col("id") % 9, lit(3)).alias("group"),
        xxhash64("id").alias("order"),
        nullif(col("id") % 11, lit(0)).alias("value"),
    )


def test_join_lookup_reduces_skew_and_matches_left_join(spark, skewed):
    lookup_df = spark.range(4000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    actual = join_lookup(skewed, lookup_df, ["key"])
    expected = skewed.join(lookup_df, "key", "left")
    assert actual.columns == ["id", "key", "value"]
    assert actual.count() == expected.count()
    assert actual.exceptAll(expected.select(actual.columns)).isEmpty()
    assert largest_task_share(actual) < 0.3 < 0.5 < largest_task_share(expected)
    for df in (
        skewed.coalesce(1),
        skewed.select("key"),
        skewed.select("key").coalesce(1),
    ):
        assert largest_task_share(join_lookup(df, lookup_df, ["key"])) < 0.3


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (100, False)])
def test_table_is_broadcast_only_below_size_threshold(
    spark, capsys, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_table = SmallTable(spark.range(10).withColumn("double", col("id") * 2))
    joined_df = lookup_table.add_to(spark.range(5, 15), ["id"])
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(joined_df, [(n, 2 * n if n < 10 else None) for n in range(5, 15)])


def test_running_aggregates_match_window_functions(grouped):
    group_window = Window.partitionBy("group").orderBy("order")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    actual = ordering.with_running_aggregates(
        grouped,
        ["group"],
        ["order"],
        ordering.block_from_hash(grouped, "order"),
        total=ordering.sum_before("value"),
        peak=ordering.max_before("value"),
    )
    running_sum = zeroifnull(F.sum("value").over(preceding_window))
    running_max = F.max("value").over(preceding_window)
    assert_same_rows(actual, grouped.select("*", running_sum, running_max))


def test_positions_match_window_row_number(grouped):
    sort_cols = [desc("value"), "order"]
    group_window = Window.partitionBy("group")
    actual = ordering.with_positions(grouped, ["group"], sort_cols)
    position = row_number().over(group_window.orderBy(*sort_cols)) - 1
    assert_same_rows(
        actual, grouped.select("*", position, count("*").over(group_window))
    )
    assert largest_task_share(actual) < 0.3


def test_replicate_distributes_copies_across_partitions(spark):
    df = spark.createDataFrame(
        [("hot", 1_000_001), ("cold", 1)], "name string, copies bigint"
    )
    replicated_df = ordering.replicate(df, "copies")
    counts_df = replicated_df.groupBy("name").agg(
        count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert_same_rows(
        counts_df, [("hot", 1_000_001, 1_000_001, 1_000_000), ("cold", 1, 1, 0)]
    )
    assert largest_task_share(replicated_df) < 0.3


def test_format_fixed_point_rounds_exact_binary_value(spark):
    numbers = [80.125, 80.375, 2.675, 0.005, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(number,) for number in numbers], "x double")
    formatted = [row[0] for row in df.select(format_fixed_point("x", 2)).collect()]
    assert formatted == ["80.12", "80.38", "2.67", "0.01", "nan", "-inf", None]
