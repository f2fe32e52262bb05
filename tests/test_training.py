"""Tests for head training: gradients, scheduling, checkpointing, resuming and held-out accuracy."""

import json
import math
from collections import Counter
from dataclasses import replace
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.support import odd_tables, plain
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.learnable_tables import build_learnable_rows
from trinket.models.backbones import FINE_GRID
from trinket.models.heads import GridNetwork, NormHead, TwoLayerHead
from trinket.models.optimizers import Plateau
from trinket.operators import examples, fitting, metrics, scoring
from trinket.operators.evaluation import filter_validation_rows
from trinket.operators.schedule import run_status
from trinket.plans.training import (
    TrainingData,
    TrainingSettings,
    fit,
    load_best_checkpoint,
    refit,
    train,
)
from trinket.queries import training
from trinket.sources.checkpoints import CheckpointFolder, best_checkpoint
from trinket.sources.run_logs import RunLogs
from trinket.sources.tables import read_table, read_tables
from trinket.storage.versions import VersionedFolder

SHORT_RUN_SETTINGS = TrainingSettings(epochs=5, warmup_epochs=2, rows_per_shard=64)


@pytest.fixture
def data(spark, odd_dir):
    """Return edge-case training data, which yields three shards with SHORT_RUN_SETTINGS."""
    return TrainingData.from_vectors(
        *read_tables(spark, odd_dir, "split_rows", "image_features"), "resnet"
    )


@pytest.fixture(scope="module")
def learnable_dir(spark, tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("learnable"), build_learnable_rows()
    )


def accuracy(rows) -> float:
    return 100 * fmean(row["predicted"] == row["article_type"] for row in rows)


@pytest.mark.parametrize("kind", [TwoLayerHead, NormHead, GridNetwork])
@pytest.mark.parametrize("dropout", [False, True])
def test_gradients_match_finite_differences(kind, dropout):
    rng = np.random.default_rng(0)
    head = kind.untrained(48, "abc", seed=0)
    weights = head.flatten() + rng.normal(0, 0.1, head.flatten().size)
    inputs = rng.normal(size=(9, 48))
    labels = rng.integers(0, 3, 9)

    def evaluate(flat_weights):
        dropout_rng = np.random.default_rng(1) if dropout else None
        gradients, logits = head.viewing(flat_weights).gradients(
            inputs, labels, dropout_rng
        )
        return head.flatten(gradients), fmean(map(plain.loss, logits, labels))

    for direction in rng.normal(0, 1e-7, (5, weights.size)):
        central_diff = (
            evaluate(weights + direction)[1] - evaluate(weights - direction)[1]
        ) / 2
        assert evaluate(weights)[0] @ direction == pytest.approx(central_diff, rel=1e-5)


def test_refit_output_layer_matches_local_full_batch_adam(spark, data_dir):
    head = plain.ReferenceHead(plain.get_best_checkpoint(data_dir, "vit"))
    train_rows, val_rows = (
        [
            (
                np.append(head.embed(row["vector"]), 1),
                head.categories.index(row["article_type"]),
            )
            for row in plain.examples(data_dir, "vit", split_name)
            if row["article_type"] in head.categories
        ]
        for split_name in ("train", "val")
    )
    layer = np.column_stack([head.weights["out_weight"], head.weights["out_bias"]])
    first_moment, second_moment, expected = 0, 0, []
    for step in range(1, 17):
        losses = [
            [plain.loss(layer @ x, y) for x, y in rows]
            for rows in (train_rows, val_rows)
        ]
        val_accuracies = [100.0 * ((layer @ x).argmax() == y) for x, y in val_rows]
        expected.append(
            (
                step - 1,
                *(
                    fmean(values) if values else None
                    for values in (*losses, val_accuracies)
                ),
            )
        )
        gradient = np.zeros_like(layer)
        for x, y in train_rows:
            error = (
                np.exp(layer @ x - np.logaddexp.reduce(layer @ x))
                - np.eye(len(layer))[y]
            )
            gradient += np.outer(error, x) / len(train_rows)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        layer -= (
            0.001
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
    assert_same_rows(training.refit_output_layer(spark, data_dir), expected)


def test_refit_updates_only_output_layer(spark, odd_dir, data, output):
    original = best_checkpoint(read_table(spark, odd_dir, "checkpoints"), "resnet")
    refit(original, data, output, epochs=1)
    refitted = best_checkpoint(
        CheckpointFolder(output).table("refitted_model"), "resnet"
    )
    changed = {
        name
        for name, old in original.head.weights.items()
        if (old != refitted.head.weights[name]).any()
    }
    assert (changed, refitted.head.categories) == (
        {"out_weight", "out_bias"},
        original.head.categories,
    )


def test_tree_aggregation_matches_single_shard_result(data, monkeypatch):
    monkeypatch.setattr(examples, "FAN_IN", 2)
    monkeypatch.setattr(examples, "MIN_TASKS", 7)
    head = TwoLayerHead.untrained(data.width, ["Ring", "Cap"], seed=0)
    results = []
    for rows_per_shard in (1000, 2):
        with data.shard(rows_per_shard, head.categories) as sharded:
            gradient, *scores = *fitting.compute_full_gradient(
                sharded, head
            ), fitting.validate(sharded, head)
            results.append(np.hstack([gradient, *(score[:3] for score in scores)]))
    assert sharded.shards["train"] == math.ceil(scores[0].rows / 2) > examples.MIN_TASKS
    np.testing.assert_allclose(*results, atol=1e-12)


def test_shards_are_recomputed_identically_after_cache_eviction(spark, data):
    with data.shard() as sharded:
        checksum_before = fitting.checksum(sharded)
        spark.catalog.clearCache()
        assert fitting.checksum(sharded) == checksum_before


@pytest.mark.parametrize(
    ("query", "least_accuracy"),
    [
        (training.train_classifier, 55),
        (training.train_from_photos, 45),
        (training.finetune_grid_backbone, 50),
    ],
)
def test_two_phase_training_follows_schedule_and_reaches_min_accuracy(
    spark, sample_dir, query, least_accuracy
):
    train_rows, val_rows = (
        plain.examples(sample_dir, "resnet", split_name)
        for split_name in ("train", "val")
    )
    classes = {row["article_type"] for row in train_rows}
    known_val_count = sum(row["article_type"] in classes for row in val_rows)
    epochs = query(spark, sample_dir).orderBy("epoch").collect()
    assert [row[:4] for row in epochs] == [
        (epoch, 1 if epoch <= 5 else 2, len(train_rows), known_val_count)
        for epoch in range(1, 21)
    ]
    scheduler, best_acc = Plateau(), 0
    for row in epochs:
        assert row.learning_rate == scheduler.rate
        assert row.is_best == (row.phase == 2 and row.val_acc > best_acc)
        if row.phase == 2:
            scheduler = scheduler.after(row.val_acc)
            best_acc = max(best_acc, row.val_acc)
    assert epochs[-1].train_loss < epochs[0].train_loss
    assert best_acc >= least_accuracy


def test_checkpoints_reproduce_val_accuracy_and_history_is_written(data, output):
    history = train(data, output, SHORT_RUN_SETTINGS)
    best = load_best_checkpoint(output)
    final = CheckpointFolder(output).load("final_model")
    assert (best.epoch, final.epoch) == (
        max(r.epoch for r in history if r.is_best),
        SHORT_RUN_SETTINGS.epochs,
    )
    for checkpoint in (best, final):
        rows = collect_dicts(
            scoring.predict(filter_validation_rows(data.examples), checkpoint.head)
        )
        known_rows = [
            row for row in rows if row["article_type"] in checkpoint.head.categories
        ]
        assert (
            accuracy(known_rows)
            == pytest.approx(checkpoint.val_acc)
            == history[checkpoint.epoch - 1].val_acc
        )

    history_json = (
        VersionedFolder(output / "history").current() / "training_history.json"
    ).read_bytes()
    assert plain.parse_training_history(history_json.decode()) == [
        (r.epoch, *r[4:8], best.val_acc) for r in history
    ]
    assert len(json.loads(history_json)) == 5


def test_backbone_is_frozen_only_during_warmup(spark, odd_dir, output):
    tables = read_tables(spark, odd_dir, "split_rows", "processed_files")
    image_data = TrainingData.from_photos(*tables, FINE_GRID)
    initial_weights = GridNetwork.untrained(FINE_GRID.width, ["any"], seed=0).weights[
        "backbone_weight"
    ]
    for epochs, is_unchanged in ((1, True), (2, False)):
        train(
            image_data, output, TrainingSettings(GridNetwork, epochs, warmup_epochs=1)
        )
        final_head = CheckpointFolder(output).load("final_model").head
        assert (
            np.array_equal(final_head.weights["backbone_weight"], initial_weights)
            == is_unchanged
        )


def test_interrupted_run_resumes_with_same_results_on_different_cluster_config(
    data, output, monkeypatch, request
):
    expected_history = train(data, output / "whole", SHORT_RUN_SETTINGS)
    started_epochs = []
    original_train_epoch = fitting.train_epoch

    def interrupt_once_at_epoch_four(*args, **kwargs):
        started_epochs.append(args[-1].epoch)
        if started_epochs == [1, 2, 3, 4]:
            raise KeyboardInterrupt
        return original_train_epoch(*args, **kwargs)

    monkeypatch.setattr(fitting, "train_epoch", interrupt_once_at_epoch_four)
    with pytest.raises(KeyboardInterrupt):
        train(data, output / "stopped", SHORT_RUN_SETTINGS)
    request.getfixturevalue("like_a_cluster")
    assert train(data, output / "stopped", SHORT_RUN_SETTINGS) == expected_history
    assert started_epochs == [1, 2, 3, 4, 4, 5]


def test_changed_examples_start_new_run_instead_of_resuming(data, output):
    settings = replace(SHORT_RUN_SETTINGS, epochs=1)
    (before,) = train(data, output, settings)
    (after,) = train(
        replace(data, examples=data.examples.filter("row_no > 0")), output, settings
    )
    assert after.train_rows < before.train_rows


def test_best_checkpoint_falls_back_to_final_without_validation_rows(data, output):
    train_only = replace(data, examples=data.examples.filter("split_name = 'train'"))
    history = train(train_only, output, TrainingSettings(epochs=2, warmup_epochs=0))
    assert [(result.val_acc, result.is_best) for result in history] == [
        (None, False)
    ] * 2
    assert load_best_checkpoint(output).checkpoint_name == "final_model"


def test_validation_rows_do_not_leak_into_fitted_head(data, output):
    is_train = col("split_name") == "train"
    train_only = replace(
        data, split_rows=data.split_rows[is_train], examples=data.examples[is_train]
    )
    heads = [
        fit(dataset, output, replace(SHORT_RUN_SETTINGS, epochs=2)).head
        for dataset in (data, train_only)
    ]
    np.testing.assert_array_equal(heads[0].flatten(), heads[1].flatten())


def test_training_without_train_rows_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no train rows"):
        training.train_classifier(spark, empty_dir)
    with pytest.raises(ValueError, match="lacks usable exports or photos"):
        training.raw_files_to_model(spark, empty_dir)


@pytest.mark.parametrize(
    ("query", "backbone", "least_accuracy"),
    [(training.fit_head, "resnet", 55), (training.fit_norm_head, "vit", 50)],
)
def test_fitted_heads_predict_held_out_rows(
    spark, sample_dir, query, backbone, least_accuracy
):
    rows = collect_dicts(query(spark, sample_dir))
    columns = ("row_no", "article_type", "is_fallback")
    val_rows = plain.examples(sample_dir, backbone, "val")
    assert_same_rows(
        plain.select_columns(rows, *columns), plain.select_columns(val_rows, *columns)
    )
    assert accuracy(rows) >= least_accuracy
    assert (
        len(
            {
                (row["predicted"], row["confidence"])
                for row in rows
                if row["is_fallback"]
            }
        )
        == 1
    )


def test_raw_files_to_model(spark, sample_dir):
    rows = collect_dicts(training.raw_files_to_model(spark, sample_dir))
    columns = ("product_id", "article_type")
    records = plain.listed(sample_dir, plain.records(sample_dir))
    assert_same_rows(
        plain.select_columns(rows, *columns), plain.select_columns(records, *columns)
    )
    train_counts = Counter(
        row["article_type"] for row in rows if row["split_name"] == "train"
    )
    assert train_counts == Counter(
        plain.compute_train_quotas([record["article_type"] for record in records])
    )
    assert accuracy(row for row in rows if row["split_name"] == "val") >= 45
    assert all(100 / len(train_counts) <= row["confidence"] <= 100 for row in rows)


@pytest.mark.parametrize(
    "query", [training.fit_head, training.fit_norm_head, training.raw_files_to_model]
)
def test_all_non_fallback_held_out_rows_are_predicted_correctly(
    spark, learnable_dir, query
):
    rows = [
        r
        for r in collect_dicts(query(spark, learnable_dir))
        if r.get("split_name", "val") == "val"
    ]
    non_fallback_rows = [row for row in rows if not row["is_fallback"]]
    assert len(non_fallback_rows) > 25
    assert accuracy(non_fallback_rows) == 100


@pytest.mark.parametrize(
    "query",
    [
        training.train_classifier,
        training.train_from_photos,
        training.finetune_grid_backbone,
    ],
)
def test_training_converges_despite_edge_case_rows(spark, learnable_dir, query):
    last_epoch = query(spark, learnable_dir).orderBy(desc("epoch")).first()
    # Of the 33 validation rows with known classes, at most four lack a usable input.
    assert (last_epoch.train_rows, last_epoch.val_rows) == (131, 33)
    assert last_epoch.val_acc >= 100 * 29 / 33


@pytest.mark.parametrize(
    "query", [training.train_classifier, training.fit_head, training.fit_norm_head]
)
def test_multi_shard_training_reaches_70_percent_accuracy(spark, sample_dir, query):
    rows = collect_dicts(query(spark, str(Path(sample_dir).with_name("sf0.1"))))
    if query is training.train_classifier:
        assert rows[0]["train_rows"] > 5 * TrainingSettings().rows_per_shard > 5000
        assert max(row["val_acc"] for row in rows) >= 70
    else:
        assert accuracy(rows) >= 70


def test_get_training_classes_supports_high_cardinality(spark):
    df = spark.range(25_000).selectExpr(
        "'train' AS split_name", "string(id) AS article_type"
    )
    assert len(examples.get_training_classes(df)) == 25_000


def test_run_logs_match_training_history_after_resume(data, output, monkeypatch):
    logs = RunLogs(output / "logs")
    original_save = CheckpointFolder.save

    def interrupt_at_epoch_two(store, name, checkpoint):
        if checkpoint.epoch == 2:
            raise KeyboardInterrupt
        original_save(store, name, checkpoint)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CheckpointFolder, "save", interrupt_at_epoch_two)
        train(data, output, SHORT_RUN_SETTINGS, logs)
    history = train(data, output, SHORT_RUN_SETTINGS, logs)
    best = load_best_checkpoint(output)

    expected = [
        (
            best.run_id,
            result.epoch,
            split_name,
            row_count,
            0,
            log_row[f"{split_name}_loss"],
            split_acc,
        )
        for result, log_row in zip(
            history, collect_dicts(logs.epochs().orderBy("phase", "phase_epoch"))
        )
        for split_name, row_count, split_acc in (
            ("train", result.train_rows, result.train_acc),
            ("val", result.val_rows, result.val_acc),
        )
    ]
    recomputed_df = metrics.compute_pass_metrics(logs.outputs()).drop(
        "batches", "row_loss"
    )
    assert_same_rows(recomputed_df, expected, tolerance=1e-5)
    status = run_status(logs.epochs()).first()
    assert status[:4] == (best.run_id, 5, 2, 2) and status.best_val_acc == best.val_acc

    logged_outputs = collect_dicts(logs.outputs().distinct().orderBy("sample_no"))
    passes = plain.group_by(logged_outputs, "epoch", "split_name")
    assert all(
        [row["sample_no"] for row in p] == list(range(len(p))) for p in passes.values()
    )
    val_rows = filter_validation_rows(data.split_rows).orderBy("row_no").collect()
    expected_val_ids = [
        (row.product_id,)
        for row in val_rows
        if row.article_type in best.head.categories
    ]
    assert plain.select_columns(passes[3, "val"], "product_id") == expected_val_ids
    epoch1_ids, epoch2_ids = (
        plain.select_columns(passes[epoch, "train"], "product_id") for epoch in (1, 2)
    )
    assert epoch1_ids != epoch2_ids and sorted(epoch1_ids) == sorted(epoch2_ids)


def test_log_training_run(spark, learnable_dir):
    rows = collect_dicts(
        training.log_training_run(spark, learnable_dir).orderBy("batch_no")
    )
    passes = plain.group_by(rows, "epoch", "split_name")
    assert len(passes) == 40
    for (_, split_name), (*_, last_batch) in passes.items():
        losses = [
            batch["batch_loss"] for batch in passes[last_batch["epoch"], split_name]
        ]
        assert last_batch["rows_so_far"] == {"train": 131, "val": 33}[split_name]
        assert last_batch["epoch_loss"] == pytest.approx(fmean(losses), abs=1e-5)
        assert last_batch["epoch_acc"] == pytest.approx(last_batch["running_acc"])


def test_train_from_exported_folder_reaches_min_accuracy(spark, learnable_dir):
    last_epoch = max(
        training.train_from_exported_folder(spark, learnable_dir).collect()
    )
    assert (last_epoch.train_rows, last_epoch.val_rows) == (131, 33)
    assert last_epoch.val_acc >= 80
