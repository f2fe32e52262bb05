from collections import defaultdict

import pytest
from pyspark.sql.functions import col, struct

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts
from trinket.llm.sharding import assign_shards, content_key, record_size, write_shards
from trinket.sources.tables import read_with_schema


def group_by_shard(rows):
    """Group rows by shard in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_shards_are_balanced_sorted_ranges_despite_key_skew(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS name",
        "1 + id * id % 97 AS size",
    )
    key = struct("name", "id")
    sharded_df = assign_shards(df, 5, key, col("size"), tolerance=0.001)
    assert_no_python_udfs(sharded_df)

    shards = group_by_shard(collect_dicts(sharded_df))
    sizes = [sum(row["size"] for row in shards[shard]) for shard in range(5)]
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.002)
    keys = [(row["name"], row["id"]) for shard in range(5) for row in shards[shard]]
    assert len(keys) == 30_000 and keys == sorted(keys)
    assert_same_rows(
        assign_shards(df.repartition(7), 5, key, col("size"), 0.001), sharded_df
    )


def test_handles_oversized_record_null_keys_and_null_sizes(spark):
    df = spark.range(2000).selectExpr(
        "if(id < 50, null, id) AS key",
        "CASE id WHEN 900 THEN 1e9 WHEN 7 THEN null ELSE 3 END size",
    )
    shards = group_by_shard(
        collect_dicts(assign_shards(df, 4, col("key"), col("size")))
    )
    assert [len(shard_rows) for shard_rows in shards.values()] == [900, 1, 1099]


def test_write_shards_preserves_edge_case_rows(spark, output):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 3, ids=[None, *range(11)] * 3)
    docs_df = with_conflicting_columns(docs_df, "slot", "_key", "_range", "key", "size")
    write_shards(docs_df.drop("odd.name"), 24, output)
    written_df = read_with_schema(output)
    assert set(group_by_shard(collect_dicts(written_df))) <= set(range(24))
    input_columns = ["doc_id", "text", "_key", "size"]
    assert_same_rows(written_df.select(input_columns), docs_df.select(input_columns))


def test_handles_empty_input(spark):
    assert assign_shards(
        documents(spark, []), 3, content_key(), record_size()
    ).isEmpty()
