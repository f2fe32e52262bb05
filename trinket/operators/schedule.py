"""Replay the learning rate schedules of multiple runs from their validation accuracies.

The schedule is a state machine over a run's epochs and cannot be expressed as a window function.
Runs are split into blocks of epochs, and each block is folded in the JVM from its initial state.
Only the rare runs with multiple blocks need a Python pass, which computes those initial states from
per-block summaries.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from trinket.functions.common import evaluate_once, integer_divide, nan_to_null
from trinket.models.optimizers import (
    LR_DECAY_FACTOR,
    LEARNING_RATE,
    MIN_LR_DELTA,
    MIN_IMPROVEMENT_RATIO,
    PATIENCE,
    Plateau,
)
from trinket.operators.history import summarize_runs, select_tuning_accuracies
from trinket.scaling.joins import flag_members
from trinket.scaling.ordering import counter_reaches_limit

BLOCK_EPOCHS = 2048

_STATE_ARROW_TYPE = pa.struct(
    {"rate": pa.float64(), "best": pa.float64(), "bad_epochs": pa.int32()}
)
_STATE_DDL = "struct<rate: double, best: double, bad_epochs: int>"


def replay_schedule(log: DataFrame, block_epochs: int = BLOCK_EPOCHS) -> DataFrame:
    """Return each tuning epoch's learning rate, the next rate and the updated bad epoch count."""

    def append_next_state(states: Column, accuracy: Column) -> Column:
        return concat(states, array(_next_state(element_at(states, -1), accuracy)))

    states = aggregate("epochs.val_acc", array("start"), append_next_state)
    steps = transform(
        "epochs",
        lambda epoch, i: struct(
            epoch["phase_epoch"].alias("phase_epoch"),
            col("states")[i]["rate"].alias("lr_used"),
            col("states")[i + 1]["rate"].alias("lr_next"),
            col("states")[i + 1]["bad_epochs"].alias("bad_epochs"),
        ),
    )
    return (
        _collect_blocks(log, block_epochs)
        .withColumn("states", evaluate_once(states))
        .select("run_id", inline(steps))
        .withColumn("was_cut", col("lr_next") != col("lr_used"))
    )


def run_status(log: DataFrame, block_epochs: int = BLOCK_EPOCHS) -> DataFrame:
    """Return each run's progress, best accuracy and learning rate for the next epoch."""
    final_state = aggregate("epochs.val_acc", col("start"), _next_state)
    blocks = _collect_blocks(log, block_epochs).withColumn("rate", final_state["rate"])
    rates = blocks.groupBy("run_id").agg(max_by("rate", "block").alias("lr_next"))
    return (
        summarize_runs(log)
        .join(rates, "run_id", "left")
        .select(
            "run_id",
            "epochs_logged",
            "last_phase",
            "last_phase_epoch",
            "last_val_acc",
            "best_val_acc",
            coalesce("lr_next", lit(LEARNING_RATE)).alias("lr_next"),
        )
    )


def _assign_blocks(log: DataFrame, block_epochs: int) -> DataFrame:
    return select_tuning_accuracies(log).withColumn(
        "block", integer_divide("phase_epoch", block_epochs)
    )


def _collect_blocks(log: DataFrame, block_epochs: int) -> DataFrame:
    """Return each block's sorted ``epochs`` and its initial scheduler state (``start``)."""
    epochs = sort_array(collect_list(struct("phase_epoch", "val_acc"))).alias("epochs")
    blocks = _assign_blocks(log, block_epochs).groupBy("run_id", "block").agg(epochs)
    initial_state = _state_struct(*map(lit, Plateau()))
    if not counter_reaches_limit(log, "phase_epoch", block_epochs):
        return blocks.withColumn("start", initial_state)
    long_runs = log.filter(
        ~col("phase_epoch").between(1 - block_epochs, block_epochs - 1)
    )
    long_run_log = flag_members(log, long_runs, "run_id", "_is_long").filter("_is_long")
    joined = blocks.join(
        _compute_block_start_states(long_run_log, block_epochs),
        ["run_id", "block"],
        "left",
    )
    return joined.withColumn("start", coalesce("start", initial_state))


def _state_struct(rate: Column, best: Column, bad_epochs: Column) -> Column:
    return struct(rate, best, bad_epochs).cast(_STATE_DDL)


def _next_state(state: Column, accuracy: Column) -> Column:
    """Return the column expression equivalent of ``Plateau.after``."""
    rate, best, bad_epochs = (state[name] for name in Plateau._fields)
    decayed_rate = when(
        rate - rate * LR_DECAY_FACTOR > MIN_LR_DELTA, rate * LR_DECAY_FACTOR
    ).otherwise(rate)
    return (
        when(
            nan_to_null(accuracy) > best * MIN_IMPROVEMENT_RATIO,
            _state_struct(rate, accuracy, lit(0)),
        )
        .when(bad_epochs < PATIENCE, _state_struct(rate, best, bad_epochs + 1))
        .otherwise(_state_struct(decayed_rate, best, lit(0)))
    )


def _compute_block_start_states(log: DataFrame, block_epochs: int) -> DataFrame:
    """Compute the scheduler state at the ``start`` of each block.

    An epoch that does not exceed an earlier non-negative accuracy in its block cannot be an
    improvement, regardless of previous blocks. A block summary therefore only needs the block's
    length and the few remaining candidate epochs.
    """
    block_window = Window.partitionBy("run_id", "block").orderBy("phase_epoch")
    accuracy = nan_to_null("val_acc")
    prior_max = F.max(accuracy).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    may_improve = accuracy.isNotNull() & (
        prior_max.isNull() | (prior_max < 0) | (accuracy > prior_max)
    )
    candidate = struct(row_number().over(block_window).alias("number"), "val_acc")
    summaries = (
        _assign_blocks(log, block_epochs)
        .withColumn("contender", when(may_improve, candidate))
        .groupBy("run_id", "block")
        .agg(
            count("*").alias("length"),
            sort_array(collect_list("contender")).alias("contenders"),
        )
        .select("run_id", "block", "length", "contenders.number", "contenders.val_acc")
    )
    sorted_summaries = summaries.repartition("run_id").sortWithinPartitions(
        "run_id", "block"
    )
    schema = f"run_id bigint, block bigint, start {_STATE_DDL}"
    return sorted_summaries.mapInArrow(_propagate_block_states, schema)


def _propagate_block_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_run, state = None, Plateau()
    for batch in batches:
        start_states = []
        summaries = (
            batch.select(["run_id", "length", "number", "val_acc"]).to_pydict().values()
        )
        for run_id, length, positions, accuracies in zip(*summaries):
            if run_id != current_run:
                current_run, state = run_id, Plateau()
            start_states.append(state)
            prev_pos = 0
            for pos, accuracy in zip(positions, accuracies):
                state = state.after_stalling(pos - prev_pos - 1).after(accuracy)
                prev_pos = pos
            state = state.after_stalling(length - prev_pos)
        yield batch.select(["run_id", "block"]).append_column(
            "start", pa.array(start_states, _STATE_ARROW_TYPE)
        )
