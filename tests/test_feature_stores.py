"""Tests for feature extraction, feature stores, and training and validation on stored features."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import odd_tables, pictures, plain
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.learnable_tables import build_learnable_rows
from trinket.models.backbones import Backbone
from trinket.models.preprocessing import RESNET_PREPROCESSING
from trinket.operators.evaluation import filter_validation_rows
from trinket.operators.validation import compare_best_with_final, evaluate_checkpoints
from trinket.plans.stores import FeatureStore, PhotoFeatureStore, publish_features
from trinket.plans.training import TrainingData, TrainingSettings, train
from trinket.queries.features import refresh_photo_features
from trinket.sources.checkpoints import CheckpointFolder
from trinket.sources.tables import create_small_df, read_published, read_tables


def test_extract_train_and_validate_with_full_width_features(
    spark, tmp_path, output, caplog
):
    def forward(tensors):
        return np.tile(tensors.reshape(len(tensors), -1), 43)[:, :2048]

    backbone = Backbone("resnet", 2048, lambda: forward, side=4)
    data_dir = odd_tables.write(tmp_path, build_learnable_rows())
    split_df, files_df = read_tables(spark, data_dir, "split_rows", "image_files")
    store = FeatureStore(output / "store")
    snapshots = []
    for batch_df in (files_df, files_df.withColumn("file_bytes", lit(b""))):
        publish_features(batch_df, backbone, output / "extracted")
        store.merge(read_published(output / "extracted"))
        snapshots.append(collect_dicts(store.read().orderBy("product_id")))
    assert len(snapshots[0]) == 138 and snapshots[0] == snapshots[1]
    assert (
        "Rejected 143 vectors of the backbone 'resnet': unreadable_photo" in caplog.text
    )

    data = TrainingData.from_vectors(split_df, store.read(), "resnet")
    history = train(data, output / "model", TrainingSettings(epochs=3, warmup_epochs=1))
    checkpoint_store = CheckpointFolder(output / "model")
    checkpoints_df = checkpoint_store.table("best_model").union(
        checkpoint_store.table("final_model")
    )
    inputs = checkpoints_df, filter_validation_rows(split_df), store.read()
    assert_same_rows(
        evaluate_checkpoints(*inputs).select("checkpoint_id", "val_acc", "scored_rows"),
        checkpoints_df.select("checkpoint_id", "val_acc", lit(33)),
    )
    (comparison,) = compare_best_with_final(*inputs).collect()
    assert data.width == 2048 and history[-1].val_acc > 80
    final_correct_count = comparison.both_right + comparison.only_final_right
    assert 100 * final_correct_count / 33 == pytest.approx(history[-1].val_acc)


def test_refresh_encodes_only_new_or_changed_readable_photos(spark, output, caplog):
    encoded_count = spark.sparkContext.accumulator(0)

    def forward(tensors):
        encoded_count.add(len(tensors))
        return tensors.reshape(len(tensors), 3)

    def refresh(**contents):
        rows = [
            (product_id, f"{product_id}.jpg", content)
            for product_id, content in contents.items()
        ]
        photos_df = create_small_df(
            spark, rows, "product_id string, file_path string, file_bytes binary"
        )
        return dict(store.refresh(photos_df).collect())

    store = PhotoFeatureStore(output, Backbone("means", 3, lambda: forward, side=1))
    old, new = (
        pictures.encode_png(pictures.random_pixels(4, 4, seed)) for seed in (1, 2)
    )
    assert set(refresh(a=old, b=old, c=old, gone=old).values()) == {"added"}
    batch = {"a": old, "b": new, "c": b"", "d": new}
    assert refresh(**batch) == {
        "a": "unchanged",
        "b": "replaced",
        "c": "failed",
        "d": "added",
    }
    assert "Unreadable photos: 1" in caplog.text

    versions = (output / "means").names()
    assert set(refresh(**batch).values()) == {"unchanged", "failed"}
    assert (output / "means").names() == versions and encoded_count.value == 6
    sources = {"a": old, "b": new, "c": old, "d": new, "gone": old}
    digests = [
        (key, hashlib.sha256(content).hexdigest()) for key, content in sources.items()
    ]
    assert_same_rows(store.read().drop("features"), digests)


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_refresh_photo_features(spark, request, beyond_the_limits, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    pixels = odd_tables.build_photo_pixels()

    def read_photo_batch(table, folder_pattern):
        files = sorted(
            plain.select_columns(
                plain.table(data_dir, table), "file_path", "file_bytes"
            )
        )
        matches = [
            (re.fullmatch(rf"{folder_pattern}/([^/]+)\.jpg", path), data)
            for path, data in files
        ]
        return {match[1]: data for match, data in reversed(matches) if match}

    first_batch = read_photo_batch("processed_files", "(?:train|val)/[^/]+")
    second_batch = read_photo_batch("image_files", "images")
    expected = []
    for product_id in first_batch | second_batch:
        stored = first_batch.get(product_id)
        incoming = second_batch.get(product_id)
        stored = stored if stored in pixels else None
        if incoming in pixels:
            stored, outcome = incoming, {None: "added", incoming: "unchanged"}.get(
                stored, "replaced"
            )
        else:
            outcome = "absent" if incoming is None else "failed"
        vector = stored and pictures.reference_grid_vector(
            pictures.tensor(pixels[stored], RESNET_PREPROCESSING)
        )
        expected.append(
            (product_id, outcome, vector, stored and hashlib.sha256(stored).hexdigest())
        )
    assert_same_rows(refresh_photo_features(spark, data_dir), expected, tolerance=1e-3)
