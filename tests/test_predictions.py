"""Tests for batch inference with saved heads, checked against a row-by-row NumPy reference."""

from collections import Counter
from itertools import batched
from statistics import fmean

import numpy as np
import pytest

from tests.support import odd_tables, plain
from tests.support.compare import assert_same_rows
from trinket.models.heads import NormHead, TwoLayerHead
from trinket.operators import scoring, validation
from trinket.queries import predictions, streams
from trinket.sources.checkpoints import best_checkpoint
from trinket.sources.tables import read_table


def percent(count, total):
    return 100 * count / total if total else None


def load_best_head(data_dir, backbone):
    return plain.ReferenceHead(plain.get_best_checkpoint(data_dir, backbone))


def predict_with_best_checkpoint(data_dir):
    return plain.predictions(data_dir, plain.get_best_checkpoint(data_dir, "resnet"))


def get_stored_backbone_checkpoints(data_dir):
    return [
        row for row in plain.table(data_dir, "checkpoints") if row["backbone"] != "grid"
    ]


def test_head_forward(spark, data_dir):
    head = load_best_head(data_dir, "resnet")
    expected = [
        (product_id, row["features"], head.logits(row["features"]).tolist())
        for product_id, row in plain.get_latest_vectors(data_dir, "resnet").items()
    ]
    assert_same_rows(predictions.head_forward(spark, data_dir), expected)


def test_norm_head_forward(spark, data_dir):
    head = load_best_head(data_dir, "vit")
    expected = [
        (
            product_id,
            head.embed(row["features"]).tolist(),
            head.logits(row["features"]).tolist(),
        )
        for product_id, row in plain.get_latest_vectors(data_dir, "vit").items()
    ]
    assert_same_rows(predictions.norm_head_forward(spark, data_dir), expected)


def test_stream_predictions(spark, data_dir):
    head = load_best_head(data_dir, "resnet")
    expected = [
        (product_id, row["extracted_at"], *head.predict(row["features"]))
        for product_id, row in plain.get_latest_vectors(data_dir, "resnet").items()
    ]
    assert_same_rows(streams.stream_predictions(spark, data_dir), expected)


def test_predict_with_confidence(spark, data_dir):
    actual = predictions.predict_with_confidence(spark, data_dir)
    assert_same_rows(
        actual,
        plain.select_columns(predict_with_best_checkpoint(data_dir), *actual.columns),
    )


def test_spot_check_prediction(spark, data_dir):
    checkpoint = plain.get_best_checkpoint(data_dir, "resnet")
    rows = predict_with_best_checkpoint(data_dir)
    actual = predictions.spot_check_prediction(spark, data_dir)
    sampled = actual.collect()
    assert len(sampled) == min(len(rows), 1)
    matches = plain.select_columns(
        [r for r in rows if r["row_no"] == sampled[0].row_no], *actual.columns[:5]
    )
    assert_same_rows(
        sampled,
        [(*row, checkpoint["checkpoint_id"], checkpoint["val_acc"]) for row in matches],
    )


def expected_validation_passes(data_dir):
    expected = []
    for checkpoint in get_stored_backbone_checkpoints(data_dir):
        head, rows = plain.ReferenceHead(checkpoint), plain.predictions(
            data_dir, checkpoint
        )
        known_rows = [row for row in rows if row["article_type"] in head.categories]
        labels = [head.categories.index(row["article_type"]) for row in known_rows]
        losses = [
            plain.loss(head.logits(row["vector"]), label)
            for row, label in zip(known_rows, labels)
        ]
        counts = (
            len(rows) - len(known_rows),
            len(known_rows),
            sum(row["is_fallback"] for row in known_rows),
        )
        loss = fmean(map(fmean, batched(losses, 32))) if known_rows else None
        accuracy = percent(
            sum(row["is_correct"] for row in known_rows), len(known_rows)
        )
        expected.append((checkpoint["checkpoint_id"], *counts, loss, accuracy))
    return expected


def test_validate_checkpoints(spark, data_dir):
    assert_same_rows(
        predictions.validate_checkpoints(spark, data_dir),
        expected_validation_passes(data_dir),
    )


def test_checkpoints_are_loaded_in_batches_of_runs(spark, tmp_path, monkeypatch):
    tables = dict(odd_tables.build_edge_case_rows())
    tables["checkpoints"] = [
        (
            checkpoint_id + 1000 * n,
            run_id + 1000 * n,
            *rest,
            [b + n * (i % 3) for i, b in enumerate(bias)],
        )
        for n in range(10)
        for checkpoint_id, run_id, *rest, bias in tables["checkpoints"]
    ]
    data_dir = odd_tables.write(tmp_path, tables)
    batch_sizes = []
    original_fetch = validation.fetch_checkpoints

    def counting_fetch(checkpoints_df):
        batch_sizes.append(len(models := original_fetch(checkpoints_df)))
        return models

    monkeypatch.setattr(validation, "fetch_checkpoints", counting_fetch)
    assert_same_rows(
        predictions.validate_checkpoints(spark, data_dir),
        expected_validation_passes(data_dir),
    )
    assert sum(batch_sizes) >= 40 and max(batch_sizes) <= 2 * validation.RUNS_PER_PASS


def test_best_vs_final_with_one_run_per_pass(spark, data_dir, monkeypatch):
    monkeypatch.setattr(validation, "RUNS_PER_PASS", 1)
    expected = []
    for (run_id,), checkpoints in plain.group_by(
        get_stored_backbone_checkpoints(data_dir), "run_id"
    ).items():
        checkpoints.sort(key=lambda checkpoint: checkpoint["checkpoint_name"])
        rows = list(
            zip(
                *(plain.predictions(data_dir, checkpoint) for checkpoint in checkpoints)
            )
        )
        outcomes = Counter(
            (best["is_correct"], final["is_correct"]) for best, final in rows
        )
        counts = [
            outcomes[best, final] for best in (True, False) for final in (True, False)
        ]
        disagreements = sum(
            best["predicted"] != final["predicted"] for best, final in rows
        )
        expected.append((run_id, *counts, disagreements))
    assert_same_rows(predictions.best_vs_final(spark, data_dir), expected)


def test_category_metrics(spark, data_dir):
    rows = predict_with_best_checkpoint(data_dir)
    support, predicted = (
        Counter(row[column] for row in rows) for column in ("article_type", "predicted")
    )
    correct = Counter(row["predicted"] for row in rows if row["is_correct"])
    expected = [
        (
            c,
            support[c],
            predicted[c],
            correct[c],
            percent(correct[c], predicted[c]),
            percent(correct[c], support[c]),
        )
        for c in {*load_best_head(data_dir, "resnet").categories, *support}
    ]
    assert_same_rows(predictions.category_metrics(spark, data_dir), expected)


def test_accuracy_by_attribute(spark, data_dir):
    unpivoted_rows = [
        {**row, "column": column, "item": plain.value(row[column]) or ""}
        for row in predict_with_best_checkpoint(data_dir)
        for column in ("base_colour", "season")
    ]
    expected = []
    for key, rows in plain.group_by(unpivoted_rows, "column", "item").items():
        outcomes = plain.select_columns(rows, "is_fallback", "is_correct", "confidence")
        fallbacks, correct, confidence = zip(*outcomes)
        expected.append(
            (*key, len(rows), sum(fallbacks), 100 * fmean(correct), fmean(confidence))
        )
    assert_same_rows(predictions.accuracy_by_attribute(spark, data_dir), expected)


@pytest.mark.parametrize("kind", [TwoLayerHead, NormHead])
def test_duplicate_vectors_get_identical_logits_regardless_of_position(spark, kind):
    head = kind.untrained(50, [str(i) for i in range(23)], seed=0)
    vectors = np.random.default_rng(0).normal(size=(7, 50)).tolist()
    df = spark.createDataFrame(
        [(vector,) for vector in vectors * 151], "features array<float>"
    )
    assert df.select(scoring.logits(head)).distinct().count() == 7


def test_predict_returns_first_class_on_tie(spark):
    head = NormHead.untrained(2, ["b", "a"], seed=0)
    df = spark.createDataFrame([([1.0, 2.0],)], "features array<float>")
    assert tuple(scoring.predict(df, head.viewing(0 * head.flatten())).first()) == (
        "b",
        50,
    )


def test_best_checkpoint_raises_for_unknown_backbone(spark, odd_dir):
    with pytest.raises(LookupError, match="unknown"):
        best_checkpoint(read_table(spark, odd_dir, "checkpoints"), "unknown")
