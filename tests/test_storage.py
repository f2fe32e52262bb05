"""Tests for versioned output publishing, table upserts and the shared scratch folder."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_same_rows
from trinket.plans.stores import FeatureStore
from trinket.queries.features import feature_store_upsert
from trinket.sources import keyed_table
from trinket.sources.keyed_table import KeyedTable
from trinket.sources.tables import read_table
from trinket.storage import scratch
from trinket.storage.versions import VersionedFolder


def publish_note(folder: VersionedFolder, text: str) -> None:
    with folder.publish() as version:
        (version / "note").write_bytes(text.encode())


def test_versioned_folder_cleans_up_only_its_own_versions(output):
    publish_note(VersionedFolder(output), "an earlier run")
    (output / "unrelated").write_bytes(b"")
    folder = VersionedFolder(output)
    publish_note(folder, "first")
    publish_note(folder, "second")
    assert (folder.current() / "note").read_bytes() == b"second"
    assert [name[:10] for name in output.names()] == [
        "unrelated",
        "v000000001",
        "v000000003",
    ]


def test_superseded_version_stays_readable_during_grace_period(output):
    folder = VersionedFolder(output, grace_seconds=600)
    publish_note(folder, "first")
    first_version = folder.current()
    publish_note(folder, "second")
    assert (first_version / "note").read_bytes() == b"first"


def test_uncommitted_version_is_not_visible_to_readers(output):
    folder = VersionedFolder(output)
    (output / "v000000001-0123abcd" / "note").write_bytes(b"left by a killed job")
    with pytest.raises(FileNotFoundError):
        folder.current()
    publish_note(folder, "whole")
    with pytest.raises(ZeroDivisionError), folder.publish() as version:
        (version / "note").write_bytes(b"half")
        raise ZeroDivisionError
    assert (folder.current() / "note").read_bytes() == b"whole"
    assert not version.exists()


def test_write_bytes_raises_if_file_exists(output):
    output.write_bytes(b"first")
    with pytest.raises(FileExistsError):
        output.write_bytes(b"second")


@pytest.mark.parametrize("base_keys", [5, 20_000])
def test_upserts_and_deletes_match_dict_semantics(
    spark, output, monkeypatch, base_keys
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
    monkeypatch.setattr(keyed_table, "READER_GRACE_SECONDS", 0)
    rng = random.Random(0)
    table = KeyedTable(output, ["key"], repeated_keys=True)
    table.upsert(spark.range(base_keys).selectExpr("id AS key", "-id AS value"))
    expected = {key: [-key] for key in range(base_keys)}
    for step in range(7):
        deleted_key, *upserted_keys = rng.sample(range(8), 4)
        rows = [(key, step) for key in upserted_keys for _ in range(2)]
        updates_df = spark.createDataFrame(rows, "key bigint, value bigint").coalesce(1)
        table.upsert(
            updates_df, deleted=spark.range(deleted_key, deleted_key + 1).toDF("key")
        )
        expected |= {deleted_key: [], **{key: [step, step] for key in upserted_keys}}
        assert_same_rows(
            table.read(), [(k, v) for k, values in expected.items() for v in values]
        )
    assert len(output.names()) <= 3
    assert output.names()[0].startswith("v000000001") == (base_keys > 5)


def test_failed_upsert_leaves_table_unchanged(spark, output):
    table = KeyedTable(output, ["id"])
    table.upsert(spark.range(4).withColumn("value", lit(1.0)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(spark.range(4).withColumn("value", 1 / (col("id") - 3)))
    assert_same_rows(
        KeyedTable(output, ["id"]).read(), [(key, 1.0) for key in range(4)]
    )


def test_feature_store_merge_is_independent_of_batching_and_order(
    spark, odd_dir, output
):
    first_df, second_df, third_df = read_table(
        spark, odd_dir, "image_features"
    ).randomSplit([1.0] * 3, 0)
    for batch_df in (third_df, first_df, second_df, first_df):
        FeatureStore(output).merge(batch_df)
    assert_same_rows(FeatureStore(output).read(), feature_store_upsert(spark, odd_dir))


def test_scratch_data_is_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert Path(scratch.create_scratch_folder(spark, "test").path).parent == Path(
        shared_dir
    )
    assert all(
        shared_dir in file
        for file in scratch.materialize(spark.range(3), "test").inputFiles()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_create_scratch_folder_raises_on_cluster_without_shared_folder(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_folder(spark, "test")
