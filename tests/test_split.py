"""Tests for stratified splitting, epoch shuffling, random sampling and label encoding."""

import logging
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit

from tests.support import plain
from tests.support.compare import assert_same_rows, collect_dicts
from trinket.operators import batching, labels
from trinket.operators.split import split_stratified
from trinket.queries import files, splits
from trinket.scaling.joins import SmallTable
from trinket.sources.tables import read_table

CATALOG_SCHEMA = "product_id string, article_type string"


def create_catalog_df(spark, **class_sizes):
    rows = [
        (f"{article_type}{i}", article_type)
        for article_type, size in class_sizes.items()
        for i in range(size)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def count_train_rows(rows) -> Counter:
    return Counter(row["article_type"] for row in rows if row["split_name"] == "train")


def test_stratified_split_preserves_rows_and_meets_quotas(spark, data_dir):
    accessories = plain.listed(data_dir, plain.table(data_dir, "styles"))
    quotas = plain.compute_train_quotas([row["article_type"] for row in accessories])
    rows = collect_dicts(splits.stratified_split(spark, data_dir))
    products = plain.select_columns(accessories, "product_id", "article_type")
    expected = [
        (product_id, article_type, quotas[article_type])
        for product_id, article_type in products
    ]
    assert_same_rows(
        plain.select_columns(rows, "product_id", "article_type", "train_quota"),
        expected,
    )
    assert count_train_rows(rows) == Counter(quotas)


@pytest.mark.parametrize(
    ("sizes", "ratio", "expected"),
    [
        ({"A": 7, "B": 7, "C": 7}, 0.8, {"A": 6, "B": 5, "C": 5}),
        ({"A": 10, "B": 5, "C": 1}, 0.8, {"A": 7, "B": 4, "C": 1}),
        ({"A": 1, "B": 1, "C": 1}, 0.8, {"A": 1, "B": 1}),
        ({"A": 100}, 0.29, {"A": 29}),
        ({"A": 3, "B": 2}, 1.0, {"A": 3, "B": 2}),
        ({"A": 3, "B": 2}, 0.0, {}),
    ],
)
def test_train_quotas_per_class(spark, sizes, ratio, expected):
    assert (
        count_train_rows(
            collect_dicts(split_stratified(create_catalog_df(spark, **sizes), ratio))
        )
        == expected
    )


def test_single_row_classes_are_reported(spark, caplog):
    with caplog.at_level(logging.WARNING, "trinket"):
        split_stratified(create_catalog_df(spark, Ring=5, Stole=1))
    report_path = caplog.messages[-1].partition("single row: 1, all listed in ")[2]
    assert_same_rows(spark.read.parquet(report_path), [("Stole",)])


def test_out_of_range_train_ratio_raises(spark):
    with pytest.raises(ValueError, match="train_ratio"):
        split_stratified(create_catalog_df(spark, Ring=5), 80)


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark, configure):
    catalog_df = create_catalog_df(spark, A=900, B=300, C=17)
    baseline = collect_dicts(split_stratified(catalog_df))
    reseeded = collect_dicts(split_stratified(catalog_df, seed=7))
    configure({"spark.sql.shuffle.partitions": "19"})
    assert_same_rows(
        split_stratified(catalog_df.orderBy(desc("product_id")).repartition(3)),
        baseline,
    )

    def get_val_ids(rows):
        return {row["product_id"] for row in rows if row["split_name"] == "val"}

    assert (
        0.1
        < len(get_val_ids(baseline) & get_val_ids(reseeded))
        / len(get_val_ids(baseline))
        < 0.3
    )
    assert (
        380
        < np.mean(
            [
                int(product_id[1:])
                for product_id in get_val_ids(baseline)
                if product_id[0] == "A"
            ]
        )
        < 520
    )


def test_split_meets_quota_when_cutoff_falls_within_duplicate_rows(
    spark, like_a_cluster
):
    duplicates_df = spark.range(100_000).select(lit("same"), lit("A"))
    split_df = split_stratified(
        create_catalog_df(spark, A=50, B=50).union(duplicates_df)
    )
    counts_df = split_df.groupBy("article_type", "split_name").count()
    expected = [
        ("A", "train", 80_040),
        ("A", "val", 20_010),
        ("B", "train", 40),
        ("B", "val", 10),
    ]
    assert_same_rows(counts_df, expected)


def test_each_epoch_is_permutation_of_train_rows(spark, data_dir):
    train_row_numbers = sorted(
        row["row_no"] for row in plain.examples(data_dir, "vit", "train")
    )
    rows_by_epoch = plain.group_by(
        collect_dicts(splits.epoch_shuffle(spark, data_dir)), "epoch"
    )
    assert sorted(rows_by_epoch) == [
        (epoch,) for epoch in range(1, 21) if train_row_numbers
    ]
    for rows in rows_by_epoch.values():
        assert sorted(row["row_no"] for row in rows) == train_row_numbers
        assert sorted(row["sample_no"] for row in rows) == list(
            range(len(train_row_numbers))
        )
        assert all(row["batch_no"] == row["sample_no"] // 32 for row in rows)


def test_epoch_shuffles_are_uncorrelated_and_deterministic(spark, configure):
    df = spark.range(1000).toDF("row_no")
    shuffled_rows = collect_dicts(
        batching.shuffle_epochs(df).orderBy("epoch", "row_no")
    )
    permutations = np.array([row["sample_no"] for row in shuffled_rows]).reshape(
        20, 1000
    )
    assert np.abs(np.corrcoef([range(1000), *permutations]) - np.eye(21)).max() < 0.15
    configure({"spark.sql.shuffle.partitions": "19"})
    assert_same_rows(batching.shuffle_epochs(df.repartition(3)), shuffled_rows)


def test_row_numbers_are_unique_for_duplicates_and_independent_of_input_order(spark):
    train_df = (
        create_catalog_df(spark, A=40)
        .union(create_catalog_df(spark, A=10))
        .selectExpr("*", "'train'")
    )
    val_df = create_catalog_df(spark, A=5).selectExpr("*", "'val'")
    df = train_df.union(val_df).toDF("product_id", "article_type", "split_name")
    numbered_rows = collect_dicts(batching.assign_row_numbers(df))
    expected = [("train", 2 * n) for n in range(50)] + [
        ("val", 2 * n + 1) for n in range(5)
    ]
    assert (
        sorted(plain.select_columns(numbered_rows, "split_name", "row_no")) == expected
    )
    assert_same_rows(plain.select_columns(numbered_rows, *df.columns), df)
    assert_same_rows(batching.assign_row_numbers(df.repartition(3)), numbered_rows)


def test_sample_per_category(spark, data_dir):
    paths_by_category = {}
    for file in plain.table(data_dir, "processed_files"):
        match file["file_path"].split("/"):
            case ["val", category, name] if (
                category and name.endswith(".jpg") and name != ".jpg"
            ):
                paths_by_category.setdefault(category, []).append(file["file_path"])
    samples = files.sample_per_category(spark, data_dir).collect()
    assert sorted(sample[:2] for sample in samples) == sorted(
        (k, len(v)) for k, v in paths_by_category.items()
    )
    assert all(
        sample.file_path in paths_by_category[sample.category_dir] for sample in samples
    )


def test_sampling_is_uniform_within_group(spark):
    df = spark.range(8000).withColumn("group", floor(col("id") / 4))
    position_counts = Counter(
        row.id % 4 for row in batching.sample_one_per_group(df, "group", "id").collect()
    )
    assert all(420 < position_counts[position] < 580 for position in range(4))


def test_sampling_is_uniform_across_groups_regardless_of_size(spark):
    df = spark.range(1000, numPartitions=1).withColumn("is_rare", col("id") == 0)
    samples = [
        batching.sample_one_across_groups(df, "is_rare", "id", seed).first()
        for seed in range(24)
    ]
    assert 6 <= sum(row.is_rare for row in samples) <= 18


def test_label_encoding_round_trips_and_reports_unseen_types(spark, odd_dir, caplog):
    split_df = read_table(spark, odd_dir, "split_rows")
    label_lookup = SmallTable(labels.build_label_dictionary(split_df))
    encoded_df = labels.label_split(split_df)
    decoded_rows = labels.decode_labels(
        encoded_df, label_lookup, "label_idx", "name"
    ).collect()
    mismatches = {
        (row.article_type, row.name)
        for row in decoded_rows
        if row.name != row.article_type
    }
    assert mismatches == {("Only in val", None)}
    assert "training never sees: 1" in caplog.text
