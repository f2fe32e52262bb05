"""Query tests on small inputs with hand-computed expected results."""

from math import inf, log, nan

import pytest

from tests.support import odd_tables
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import at
from trinket.queries import catalog, history, metrics, splits

LN2 = log(2)


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    """Return a helper that compares selected query columns, optionally filtered, to expected rows."""
    # A full batch of ties that resolve to the correct class, a partial batch, and two unscored rows.
    outputs = [(0, [5.0, 5.0])] * 32 + [(1, [1000.0, -1000.0]), (1, [-1000.0, 1000.0])]
    outputs += [(2, [0.0, 0.0]), (0, [inf, 0.0])]
    logits = [
        (1, 2, "val", n, f"p{n}", *output, at(0)) for n, output in enumerate(outputs)
    ]
    earlier_epoch_row = (1, 1, "val", 0, "p0", 0, [0.0, 1000.0], at(0))
    accuracies = [(1, 0, 95.0), (1, 2, 50.0)]
    accuracies += [(2, n, acc) for n, acc in enumerate([70.0, 80.0, 80.0, 75.0])]
    epochs = [
        (1, phase, n, 1.0, n / 10, 0.0, acc, at(5)) for phase, n, acc in accuracies
    ]
    plateau_epochs = [
        (2, 2, n, 1.0, 1.0, 0.0, acc, at(5))
        for n, acc in enumerate([10, 9, 9, 9, 9, 11])
    ]
    products = zip(
        ["007", "7.0", "a", "a", "b", "NA"], ["2012", "NA", "soon", None, None, "1"]
    )
    assignments = [
        (1, "train", "007"),
        (2, "val", "007"),
        (3, "train", "a"),
        (4, "train", "b"),
    ]
    assignments += [(100 - 2 * n, "val", "gone") for n in range(33)]
    tables = {
        "logit_log": [*logits, logits[32], earlier_epoch_row],
        "epoch_log": [
            *epochs,
            (1, 2, 3, 1.0, 0.0, 0.0, 99.0, at(1)),
            *plateau_epochs,
            (3, 2, 0, nan, nan, nan, 0.0, at(0)),
        ],
        "accessory_types": [("Cap",)],
        "styles": [
            (product_id, None, "Cap", "n/a", None, year, None)
            for product_id, year in products
        ],
        "split_rows": [(*row, "Cap", None, None, None) for row in assignments],
    }
    data_dir = odd_tables.write(tmp_path_factory.mktemp("worked"), tables)

    def assert_query_rows(query, columns, expected, where="true"):
        assert_same_rows(
            query(spark, data_dir).filter(where).select(columns.split()), expected
        )

    return assert_query_rows


def test_softmax_scores(check):
    expected = [
        (31, [0.5, 0.5], 0, 50.0, LN2),
        (32, [1.0, 0.0], 0, 100.0, 2000.0),
        (33, [0.0, 1.0], 1, 100.0, 0.0),
        (34, [0.5, 0.5], 0, 50.0, None),
        (35, None, None, None, None),
    ]
    columns = "sample_no probs predicted_idx confidence loss"
    check(metrics.softmax_scores, columns, expected, "sample_no > 30")


def test_epoch_loss_weights_partial_and_full_batches_equally(check):
    expected = [(34, 2, 2, (LN2 + 1000) / 2, (32 * LN2 + 2000) / 34, 3300 / 34)]
    columns = "scored_rows skipped_rows batches epoch_loss row_loss accuracy_pct"
    check(metrics.epoch_metrics, columns, expected, "epoch = 2")


def test_running_accuracy(check):
    expected = [
        (1, 0, 1000.0, 1, 0.0),
        (2, 0, LN2, 32, 100.0),
        (2, 1, 1000.0, 34, 3300 / 34),
    ]
    check(
        metrics.running_accuracy,
        "epoch batch_no batch_loss rows_so_far running_acc",
        expected,
    )


def test_confusion_matrix_and_confident_errors_use_only_latest_epoch(check):
    expected_cells = [(0, 0, 32), (1, 0, 1), (1, 1, 1)]
    check(metrics.confusion_matrix, "label_idx predicted_idx n", expected_cells)
    check(
        metrics.confident_errors, "product_id label_idx predicted_idx", [("p32", 1, 0)]
    )


def test_full_confidence_falls_in_top_band(check):
    expected = [(1, 9, 1, 0.0), (2, 5, 32, 100.0), (2, 9, 2, 50.0)]
    check(metrics.confidence_bands, "epoch band n accuracy_pct", expected)


def test_new_best_requires_strict_improvement_in_tuning_phase(check):
    expected = [(0, 0.0, True), (1, 70.0, True), (2, 80.0, False), (3, 80.0, False)]
    check(
        history.new_best_flags,
        "phase_epoch best_before is_new_best",
        expected,
        "run_id = 1",
    )


def test_best_epoch(check):
    expected = [
        (1, 80, 1, 0.1, 6, 75),
        (2, 11, 5, 1.0, 6, 11),
        (3, 0, None, None, 1, 0),
    ]
    columns = (
        "run_id best_val_acc best_phase_epoch best_val_loss epochs_logged final_val_acc"
    )
    check(history.best_epoch, columns, expected)


def test_epoch_sequence_preserves_gaps_and_deduplicates_retries(check):
    expected = [
        (1, 1, 95.0),
        (3, 1, 50.0),
        (4, 1, 70.0),
        (5, 1, 80.0),
        (6, 1, 80.0),
        (7, 2, 75.0),
    ]
    check(history.epoch_sequence, "epoch attempts val_acc", expected, "run_id = 1")


def test_learning_rate_halves_after_three_epochs_without_improvement(check):
    expected = [
        (0, 1e-3, 0),
        (1, 1e-3, 1),
        (2, 1e-3, 2),
        (3, 5e-4, 0),
        (4, 5e-4, 1),
        (5, 5e-4, 0),
    ]
    check(history.lr_plateau, "phase_epoch lr_next bad_epochs", expected, "run_id = 2")


def test_batch_assign_handles_non_contiguous_row_numbers(check):
    expected = [(96, 0, 31, 32, 2), (98, 1, 0, 2, 2), (100, 1, 1, 2, 2)]
    columns = "row_no batch_no slot batch_rows batch_count"
    check(splits.batch_assign, columns, expected, "row_no > 94")


def test_typed_catalog_keeps_ids_as_strings(check):
    years = [("007", 2012), ("7.0", None), ("a", None), ("a", None), ("b", None)]
    expected = [(*row, None) for row in years]
    check(catalog.typed_catalog, "product_id model_year base_colour", expected)


def test_split_invariants(check):
    expected = [
        ("007", "leaked"),
        ("7.0", "unassigned"),
        ("a", "miscounted"),
        ("gone", "stale"),
    ]
    check(splits.split_invariants, "product_id fault", expected)
