"""Evaluate any number of saved checkpoints on the validation split.

Feature vectors are joined once per backbone. Model heads are then loaded a few runs at a time and
score all rows in a single pass, reducing each batch to partial aggregates per head.
"""

from collections.abc import Callable, Collection, Iterator
from functools import partial, reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trinket.functions.common import percent
from trinket.models.heads import log_softmax
from trinket.operators.features import attach_vectors
from trinket.operators.scoring import compute_batch_logits, predict_batch
from trinket.scaling.joins import prefilter_by_keys
from trinket.scaling.ordering import top_per_group
from trinket.sources.checkpoints import Checkpoint, fetch_checkpoints
from trinket.sources.tables import create_small_df
from trinket.storage.scratch import checkpoint, materialize
from trinket.vocabulary import BATCH_SIZE, BEST_MODEL, FINAL_MODEL

# Limits how many model heads are in memory at once, on the driver and in each task.
RUNS_PER_PASS = 8

_COUNTS = ("unseen_rows", "scored_rows", "fallback_rows")
_LOSSES = f"""
    checkpoint_id bigint, {" bigint, ".join(_COUNTS)} bigint, correct_rows bigint, loss double,
    last_rows array<struct<row_no: bigint, loss: double>>"""
_OUTCOMES = (
    "both_right",
    "only_best_right",
    "only_final_right",
    "both_wrong",
    "disagreements",
)

Summarizer = Callable[[list[Checkpoint], pa.RecordBatch], Iterator[tuple]]


def evaluate_checkpoints(
    checkpoints: DataFrame,
    rows: DataFrame,
    features: DataFrame,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute validation loss and accuracy for each checkpoint.

    Rows whose type is unknown to a checkpoint are counted as unseen. The rest are batched in
    ``row_no`` order, and the loss is the unweighted mean of the per-batch mean losses. Only the last
    batch can be partial, so this is derived from the total and trailing losses without a full sort.
    """
    summarize = partial(_sum_losses, batch_size=batch_size)
    partial_sums = _summarize_in_passes(checkpoints, rows, features, summarize, _LOSSES)
    candidates = partial_sums.select("checkpoint_id", inline("last_rows"))
    last_rows = top_per_group(
        candidates, ["checkpoint_id"], [desc("row_no")], batch_size, "from_end"
    )
    reversed_rows = sort_array(collect_list(struct("from_end", "loss")))
    last_losses = last_rows.groupBy("checkpoint_id").agg(
        reversed_rows["loss"].alias("last_losses")
    )
    totals = _aggregate_totals(
        partial_sums, checkpoints, "checkpoint_id", [*_COUNTS, "correct_rows", "loss"]
    )

    num_batches = ceil(col("scored_rows") / batch_size)
    last_batch_size = (col("scored_rows") - (num_batches - 1) * batch_size).cast("int")
    last_batch_loss = aggregate(
        F.slice("last_losses", 1, last_batch_size), lit(0.0), lambda acc, x: acc + x
    )
    batch_mean_sum = (
        col("loss") - last_batch_loss
    ) / batch_size + last_batch_loss / last_batch_size
    return totals.join(last_losses, "checkpoint_id", "left").select(
        "checkpoint_id",
        *_COUNTS,
        try_divide(batch_mean_sum, num_batches).alias("val_loss"),
        percent("correct_rows", "scored_rows").alias("val_acc"),
    )


def compare_best_with_final(
    checkpoints: DataFrame, rows: DataFrame, features: DataFrame
) -> DataFrame:
    """Count correct, incorrect and differing predictions of each run's best and final checkpoints.

    Every run must have both checkpoints.
    """
    schema = ", ".join(f"{name} bigint" for name in ("run_id", *_OUTCOMES))
    partial_sums = _summarize_in_passes(
        checkpoints, rows, features, _count_outcomes, schema
    )
    return _aggregate_totals(partial_sums, checkpoints, "run_id", _OUTCOMES)


def _summarize_in_passes(
    checkpoints: DataFrame,
    rows: DataFrame,
    features: DataFrame,
    summarize: Summarizer,
    schema: str,
) -> DataFrame:
    """Return all batch summaries, materializing each pass before loading the next pass's heads."""
    width = coalesce(array_size(get("hidden_weight", 0)), array_size("norm_weight"))
    if "backbone_weight" in checkpoints.columns:
        width = coalesce(array_size(get("backbone_weight", 0)), width)
    run_id = when(isnotnull("checkpoint_id"), col("run_id"))
    runs = checkpoints.select("backbone", width, run_id).distinct().collect()
    if any(run[-1] is None for run in runs):
        raise ValueError("every checkpoint needs a checkpoint_id and a run_id")

    rows = rows.select("row_no", "product_id", "article_type")
    summaries = []
    filtered_features = prefilter_by_keys(features, rows, "product_id")
    for (backbone, feature_dim), backbone_runs in groupby(
        sorted(runs), lambda run: run[:2]
    ):
        run_groups = list(batched((run[-1] for run in backbone_runs), RUNS_PER_PASS))
        inputs = attach_vectors(rows, filtered_features, backbone, feature_dim).drop(
            "product_id", "reason"
        )
        inputs = materialize(inputs, "inputs") if len(run_groups) > 1 else inputs
        backbone_checkpoints = checkpoints.where(
            (col("backbone") == backbone) & (width == feature_dim)
        )
        for run_ids in run_groups:
            models = fetch_checkpoints(
                backbone_checkpoints.where(col("run_id").isin(*run_ids))
            )
            summaries.append(
                checkpoint(_summarize_pass(inputs, models, summarize, schema))
            )
    return reduce(
        DataFrame.union, summaries or [create_small_df(rows.sparkSession, [], schema)]
    )


def _summarize_pass(
    inputs: DataFrame, models: list[Checkpoint], summarize: Summarizer, schema: str
) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(
                pa.array(summarize(models, batch), row_type)
            )

    return inputs.mapInArrow(summarize_partition, schema)


def _sum_losses(
    models: list[Checkpoint], batch: pa.RecordBatch, batch_size: int
) -> Iterator[tuple]:
    batch = batch.sort_by("row_no")
    for model in models:
        labels = pc.index_in(batch["article_type"], pa.array(model.head.categories))
        labelled = batch.filter(labels.is_valid())
        labels = labels.drop_null().to_numpy()
        logits = compute_batch_logits(model.head, labelled["features"])
        losses = -log_softmax(logits)[np.arange(len(labels)), labels]
        yield (
            model.checkpoint_id,
            len(batch) - len(labelled),
            len(labelled),
            labelled["is_fallback"].true_count,
            np.count_nonzero(logits.argmax(axis=1) == labels),
            losses.sum(),
            list(
                zip(labelled["row_no"].to_numpy()[-batch_size:], losses[-batch_size:])
            ),
        )


def _count_outcomes(models: list[Checkpoint], batch: pa.RecordBatch) -> Iterator[tuple]:
    heads = {(model.run_id, model.checkpoint_name): model.head for model in models}
    for run_id in {model.run_id for model in models}:
        predictions = [
            predict_batch(heads[run_id, name], batch["features"]).field("predicted")
            for name in (BEST_MODEL, FINAL_MODEL)
        ]
        best_ok, final_ok = (
            np.array(pc.equal(predicted, batch["article_type"]))
            for predicted in predictions
        )
        outcome_masks = (
            best_ok & final_ok,
            best_ok & ~final_ok,
            ~best_ok & final_ok,
            ~best_ok & ~final_ok,
        )
        yield run_id, *map(np.count_nonzero, outcome_masks), pc.not_equal(
            *predictions
        ).true_count


def _aggregate_totals(
    partial_sums: DataFrame, checkpoints: DataFrame, key: str, columns: Collection[str]
) -> DataFrame:
    """Sum ``columns`` for each ``key`` in ``checkpoints``, returning zero for keys with no rows."""
    with_all_keys = partial_sums.unionByName(
        checkpoints.select(key), allowMissingColumns=True
    )
    return with_all_keys.groupBy(key).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in columns)
    )
