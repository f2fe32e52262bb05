"""Tests for training history documents, the learning-rate schedule and approximate loss quantiles."""

import json
import math

import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, run_sql
from trinket.models.optimizers import Plateau
from trinket.operators.history import to_documents
from trinket.operators.schedule import replay_schedule, run_status
from trinket.plans.stores import HistoryStore
from trinket.queries import history, metrics, streams
from trinket.sources.history_json import (
    METRICS,
    parse_histories,
    read_histories,
    write_histories,
)
from trinket.sources.tables import (
    create_small_df,
    read_published,
    read_table,
    read_tables,
)


def test_training_curves(spark, data_dir):
    files = plain.table(data_dir, "history_files")
    expected = [
        (file["run_id"], *row)
        for file in files
        for row in plain.parse_training_history(file["json_text"])
    ]
    assert_same_rows(history.training_curves(spark, data_dir), expected, tolerance=0)


def test_invalid_history_files_are_reported(spark, odd_dir, caplog):
    history.training_curves(spark, odd_dir)
    path = caplog.messages[-1].partition("unusable history file: 27, all listed in ")[2]
    reported_run_ids = {row.run_id for row in spark.read.parquet(path).collect()}
    assert len(reported_run_ids) == 27 and {7, 8, 9} <= reported_run_ids


def test_parse_histories_rejects_json_with_trailing_data(spark):
    # The trailing data is synthetic.
    texts = [
        (f'{{"train_losses":[1]}}, {{"_end":{sentinel}}}]}} junk',)
        for sentinel in (1, "true", '""')
    ]
    parsed_df = parse_histories(create_small_df(spark, texts, "json_text string"))
    assert parsed_df.filter("history is not null").isEmpty()


def test_history_merge(spark, data_dir):
    logs_by_run = plain.group_by(plain.table(data_dir, "epoch_log"), "run_id")
    expected = []
    for file in plain.table(data_dir, "history_files"):
        log_rows = logs_by_run.get((file["run_id"],), [])
        if all(row["logged_at"] <= file["modified_at"] for row in log_rows):
            curve = plain.parse_training_history(file["json_text"])
            expected += [
                (file["run_id"], row[0], "archive", *row[1:5]) for row in curve
            ]
    archived_run_ids = {row[0] for row in expected}
    for row in run_sql(history.EPOCH_SEQUENCE_SQL, data_dir).to_pylist():
        if row["run_id"] not in archived_run_ids:
            expected.append(
                (row["run_id"], row["epoch"], "log", *(row[name] for name in METRICS))
            )
    assert_same_rows(history.history_merge(spark, data_dir), expected, tolerance=0)


def test_merge_overwrites_incoming_runs_and_preserves_others(spark, odd_dir, output):
    files_df, log_df = read_tables(spark, odd_dir, "history_files", "epoch_log")
    store = HistoryStore(output)
    store.merge(files_df, log_df)
    expected = store.read().filter("run_id <> 100 OR epoch = 1").collect()
    store.merge(files_df.limit(0), log_df.filter("run_id = 100 AND phase_epoch = 0"))
    assert_same_rows(store.read(), expected)


def test_histories_round_trip_overwrite_and_parse_as_json(spark, odd_dir, output):
    documents_df = to_documents(read_table(spark, odd_dir, "epoch_log"))
    write_histories(
        documents_df.withColumn("run_id", documents_df.run_id + 1000), output
    )
    write_histories(documents_df, output)
    assert_same_rows(read_histories(output), documents_df, tolerance=0)
    loaded = {
        run_id: json.loads(text) for run_id, text in read_published(output).collect()
    }
    assert all(list(content) == documents_df.columns[1:] for content in loaded.values())
    assert_same_rows(
        [(run_id, *content.values()) for run_id, content in loaded.items()],
        documents_df,
        0,
    )


def test_learning_rate_decays_after_three_bad_epochs_and_has_lower_bound():
    scheduler, rates = Plateau(), []
    for accuracy in (10, 9, 9, 9, 9, 11):
        scheduler = scheduler.after(accuracy)
        rates.append(scheduler.rate)
    assert rates == [0.001] * 3 + [0.0005] * 3
    assert Plateau().after_stalling(10**9).rate == 0.001 / 2**16


@pytest.mark.parametrize("block_epochs", [1, 4])
def test_schedule_is_independent_of_block_size(
    spark, odd_dir, like_a_cluster, block_epochs
):
    log_df = read_table(spark, odd_dir, "epoch_log")
    for operator, reference_sql in (
        (replay_schedule, history.LR_PLATEAU_SQL),
        (run_status, streams.STREAM_TRAINING_MONITOR_SQL),
    ):
        expected = run_sql(reference_sql, odd_dir).to_pylist()
        assert_same_rows(operator(log_df, block_epochs), expected, tolerance=0)


def test_approx_loss_quantiles_rank_error_is_within_half_a_percent(spark, data_dir):
    scored = run_sql(
        f"FROM ({metrics.SOFTMAX_SCORES_SQL}) WHERE loss IS NOT NULL", data_dir
    )
    groups = plain.group_by(scored.to_pylist(), "epoch", "split_name")
    rows = metrics.approx_loss_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for epoch, split_name, n, *estimates in rows:
        losses = sorted(row["loss"] for row in groups[epoch, split_name])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert (
                losses[min_rank - 1] - 1e-9 <= estimate <= losses[max_rank - 1] + 1e-9
            )
