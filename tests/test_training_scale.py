"""Scalability tests for training: bounded task counts, broadcasts and driver-side collection."""

import numpy as np
import pytest

from tests.support import odd_tables, pictures
from tests.support.learnable_tables import build_learnable_rows
from trinket.functions.decode import decode_photo
from trinket.models.backbones import GRID
from trinket.models.preprocessing import Preprocessing
from trinket.operators import examples, fitting, images
from trinket.operators.training_set import attach_photo_features
from trinket.plans.preprocess import publish_dataset
from trinket.plans.project import run_pipeline
from trinket.plans.training import TrainingData, TrainingSettings, train
from trinket.scaling import joins
from trinket.sources.datasets import ProcessedDataset
from trinket.sources.folders import list_folder, with_contents
from trinket.sources.run_logs import RunLogs
from trinket.sources.tables import create_small_df, read_table, read_tables
from trinket.storage.location import Location

TINY_SHARD_SETTINGS = TrainingSettings(epochs=1, batch_size=2, rows_per_shard=2)


@pytest.fixture
def data(spark):
    """Training data that yields 60 train shards and 15 validation shards at two rows per shard."""
    df = spark.range(150).selectExpr(
        "id AS row_no",
        "if(id % 5 = 0, 'val', 'train') AS split_name",
        "string(id) AS product_id",
        "string(id % 2) AS article_type",
        "array(float(id % 2), float(id / 150)) AS features",
    )
    return TrainingData(df.drop("features"), df, "pair", 2)


def test_output_logging_does_not_write_one_file_per_shard(data, output):
    logs = RunLogs(output / "logs")
    train(data, output, TINY_SHARD_SETTINGS, logs)
    logged = sorted(logs.outputs().select("split_name", "sample_no").collect())
    assert logged == [("train", n) for n in range(120)] + [
        ("val", n) for n in range(30)
    ]
    assert len(logs.outputs().inputFiles()) <= 16


@pytest.mark.parametrize("tasks", [4, 9])
def test_sums_are_independent_of_shard_partitioning(data, monkeypatch, tasks):
    def make_cancelling_values(shard):
        values = np.array([(1e17, 1.0, -1e17)[shard.number % 3], np.inf])
        return examples.ShardResult(values if len(shard.labels) else np.zeros(2))

    monkeypatch.setattr(examples, "MIN_TASKS", tasks)
    monkeypatch.setattr(examples, "FAN_IN", 4)
    with data.shard(2) as sharded:
        assert sharded.total(make_cancelling_values, "train").tolist() == [20, np.inf]


def test_files_above_broadcast_threshold_are_not_broadcast(
    spark, tmp_path, configure, capsys
):
    for i in range(2000):
        (tmp_path / f"{i}.jpg").touch()
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    folder = Location(spark, tmp_path)
    paths_df = spark.range(3000).selectExpr("concat(id, '.jpg') AS file_path")
    joined_df = paths_df.join(
        with_contents(list_folder(folder), folder), "file_path", "left"
    )
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert joined_df.filter("file_bytes is not null").count() == 2000


def test_photo_features_are_never_broadcast(spark, odd_dir, capsys):
    attach_photo_features(
        *read_tables(spark, odd_dir, "split_rows", "processed_files"), GRID
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_driver_collects_only_one_model_sized_aggregate(data, monkeypatch):
    collected = []
    df_class = type(data.examples)
    model_size = 100_000
    to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    with data.shard(8) as sharded:
        total = sharded.total(
            lambda shard: examples.ShardResult(
                np.full(model_size, 1.0 * len(shard.labels))
            )
        )
    assert (total == 150).all()
    assert sum(table.nbytes for table in collected) < 3 * total.nbytes


def test_pipeline_does_not_launch_one_task_per_shard(
    spark, tmp_path_factory, output, monkeypatch
):
    raw_dir = odd_tables.write(tmp_path_factory.mktemp("raw"), build_learnable_rows())
    rows_per_task = []
    train_epoch = fitting.train_epoch

    def count_rows(outputs_df):
        counts_df = (
            outputs_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        rows_per_task.extend(row["count"] for row in counts_df.collect())

    monkeypatch.setattr(
        fitting, "train_epoch", lambda *args, **_: train_epoch(*args, count_rows)
    )
    types_df = read_table(spark, raw_dir, "accessory_types")
    run_pipeline(
        Location(spark, raw_dir),
        output / "data",
        output / "model",
        types_df,
        GRID,
        TINY_SHARD_SETTINGS,
    )
    assert sum(rows_per_task) == 131
    assert 4 <= len(rows_per_task) <= 8


def test_many_small_shards_run_in_min_tasks(spark):
    df = spark.range(600).selectExpr(
        "id AS row_no",
        "'train' AS split_name",
        "string(id) AS product_id",
        "'Belts' AS article_type",
        "array(float(id)) AS features",
    )
    partition_ids = []

    def record_partition_ids(outputs_df):
        partition_ids.extend(
            pid for (pid,) in outputs_df.selectExpr("spark_partition_id()").collect()
        )

    def sum_inputs(shard):
        order = np.arange(len(shard.labels))
        return examples.ShardResult(
            shard.inputs.sum(axis=0, dtype=float), order, shard.inputs
        )

    with TrainingData(df.drop("features"), df, "single", 1).shard(1) as sharded:
        assert sharded.total(sum_inputs, "train", record_partition_ids).tolist() == [
            sum(range(600))
        ]
    assert (len(partition_ids), len(set(partition_ids))) == (600, examples.MIN_TASKS)


def test_photos_are_repartitioned_only_when_skewed(spark):
    def make_files_df(start, stop, num_partitions):
        return spark.range(start, stop, 1, num_partitions).selectExpr(
            "concat(id, '.jpg') AS file_path"
        )

    balanced_df = make_files_df(0, 200, num_partitions=10)
    assert images.repartition_if_skewed(balanced_df) is balanced_df
    repartitioned_df = images.repartition_if_skewed(
        balanced_df.union(make_files_df(200, 1000, num_partitions=1))
    )
    partition_sizes = repartitioned_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 300


def test_batch_encoding_resizes_once_per_size_and_matches_unbatched(spark, monkeypatch):
    sizes = [(8, 6), (6, 8), (5, 5)] * 40
    contents = [
        pictures.encode_png(pictures.random_pixels(*size, seed))
        for seed, size in enumerate(sizes)
    ]
    contents[7] = contents[50] = None
    files_df = create_small_df(
        spark, [(content,) for content in contents], "file_bytes binary"
    )
    photos = (
        files_df.select(decode_photo(spark, "file_bytes")).toArrow()[0].combine_chunks()
    )

    def encode(batch):
        return images._encode_batch(batch, GRID, GRID.load(), fallback=True).to_pylist()

    unbatched = [encode(photos.slice(i, 1))[0] for i in range(len(photos))]
    recorded_sizes = []
    geometry = Preprocessing.geometry

    def spy_geometry(preprocessing, *size):
        recorded_sizes.append(size)
        return geometry(preprocessing, *size)

    monkeypatch.setattr(Preprocessing, "geometry", spy_geometry)
    assert encode(photos) == unbatched
    assert sorted(recorded_sizes) == [(2, 2), (5, 5), (6, 8), (8, 6)]


def test_publish_dataset_does_not_write_one_file_per_shuffle_partition(
    spark, output, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "24"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    catalog_df = spark.range(1000).selectExpr(
        "string(id) AS product_id",
        "'Belts' AS article_type",
        "'Red' AS base_colour",
        "'Fall' AS season",
    )
    # Dummy bytes are enough here because they are copied and never decoded.
    files_df = spark.range(1000).selectExpr(
        "concat('images/', id, '.jpg') AS file_path",
        "timestamp_seconds(0) AS modified_at",
        "bigint(length(string(id))) AS size_bytes",
        "binary(string(id)) AS file_bytes",
    )
    publish_dataset(catalog_df, files_df, output)
    dataset = ProcessedDataset.open(output)
    assert dataset.images().count() == dataset.metadata().count() == 1000
    assert (
        len(dataset.images().inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
    )
    assert len(dataset.metadata().inputFiles()) == 2
