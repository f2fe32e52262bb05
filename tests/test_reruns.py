"""Tests for job reruns: idempotency, recovery from partial writes, and changed inputs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows, collect_dicts
from trinket.operators.history import to_documents
from trinket.plans.preprocess import publish_dataset
from trinket.sources.datasets import ProcessedDataset
from trinket.sources.history_json import write_histories
from trinket.sources.split_csv import publish_split_csv, read_split_csv, write_split_csv
from trinket.sources.tables import (
    FILE_SCHEMA,
    create_small_df,
    read_with_schema,
    read_table,
    write_with_schema,
)
from trinket.storage.reruns import fingerprint
from trinket.storage.versions import VersionedFolder


@pytest.fixture
def delivery(spark):
    """Return catalog and image DataFrames for 20 caps and 16 single-product article types."""
    rows = [(str(n), "Cap" if n < 20 else f"Rare {n}") for n in range(36)]
    file_rows = [(f"images/{product_id}.jpg", None, 1, b"a") for product_id, _ in rows]
    catalog_df = create_small_df(spark, rows, "product_id string, article_type string")
    return catalog_df, create_small_df(spark, file_rows, FILE_SCHEMA)


def listing(folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("*")}


def test_rerun_with_same_inputs_is_noop(spark, odd_dir, delivery, output):
    def run_job(num_partitions):
        def read_repartitioned(name):
            return read_table(spark, odd_dir, name).repartition(num_partitions)

        publish_split_csv(read_repartitioned("split_rows"), output / "csv")
        write_histories(
            to_documents(read_repartitioned("epoch_log")), output / "histories"
        )
        return publish_dataset(
            delivery[0].repartition(num_partitions), delivery[1], output / "dataset"
        )

    counts = run_job(1)
    mtimes_before = listing(output)
    assert run_job(3) == counts and listing(output) == mtimes_before
    rare_types_df = read_with_schema(
        ProcessedDataset.open(output / "dataset").reports / "single_row_types"
    )
    assert_same_rows(rare_types_df, [(f"Rare {n}",) for n in range(20, 36)])


def test_interrupted_run_resumes_in_place_and_changed_images_create_new_version(
    delivery, output, monkeypatch
):
    catalog_df, files_df = delivery
    original_add_images = ProcessedDataset.add_images

    def interrupt_after_partial_write(dataset, images_df):
        original_add_images(dataset, images_df.filter("split_name = 'val'"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ProcessedDataset, "add_images", interrupt_after_partial_write)
        patch.setattr(VersionedFolder, "_remove_own", lambda *_: None)
        publish_dataset(catalog_df, files_df, output)
    incomplete_versions = output.names()
    publish_dataset(catalog_df, files_df, output)
    assert output.names() == incomplete_versions and len(incomplete_versions) == 1
    paths = [row.file_path for row in ProcessedDataset.open(output).images().collect()]
    assert len(paths) == len(set(paths)) == 36

    publish_dataset(catalog_df, files_df.withColumn("file_bytes", lit(b"b")), output)
    assert {
        row["file_bytes"]
        for row in collect_dicts(ProcessedDataset.open(output).images())
    } == {b"b"}
    assert [
        version.name for version in VersionedFolder(output).superseded()
    ] == incomplete_versions


def test_partial_table_write_appends_only_missing_rows_on_retry(spark, output):
    df = spark.range(40).selectExpr(
        "id % 10 AS n",
        "if(id < 30, 'train', 'val') AS split_name",
        "map('k', id % 2) AS extra",
    )
    write_with_schema(df.limit(15), output, ["split_name"])
    Path(output.path, "_SUCCESS").unlink()
    df.drop("split_name").write.parquet(
        f"{output}/_temporary/0/task_1_m_1/split_name=val"
    )
    write_with_schema(df, output, ["split_name"])
    assert_same_rows(read_with_schema(output), df)


def test_partial_csv_write_appends_only_missing_rows_on_retry(spark, output):
    df = spark.range(20).selectExpr(
        "nullif(string(id % 4), '0') AS n", "'train' AS split_name"
    )
    with VersionedFolder(output).publish() as version:
        write_split_csv(df.limit(7), version)
        Path(version.path, "train_metadata.csv", "_SUCCESS").unlink()
        write_split_csv(df, version)
    assert_same_rows(read_split_csv(output, df.schema), df)


def test_fingerprint_distinguishes_null_positions_duplicates_and_settings(spark):
    tables = [[("x", None)], [(None, "x")], [("x", None)] * 2, []]
    dfs = [create_small_df(spark, rows, "a string, b string") for rows in tables]
    assert len({*map(fingerprint, dfs), fingerprint(dfs[0], settings=1)}) == 5
