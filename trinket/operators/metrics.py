"""Loss, accuracy and error analysis from a log of model outputs.

Each log row is one sample in a pass, where a pass is one split of one epoch of a run. Rows with the
same pass and ``sample_no`` are duplicates and are counted once. Logits are reduced to a few scalars
before any shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    exp,
    floor,
    get,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    unix_seconds,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trinket.functions.common import evaluate_once, percent, integer_divide
from trinket.functions.vectors import all_finite
from trinket.scaling.joins import SmallTable
from trinket.scaling.ordering import (
    BLOCK_ROWS,
    with_running_aggregates_by_counter,
    counter_reaches_limit,
    sum_before,
    top_per_group,
)
from trinket.vocabulary import BATCH_SIZE, TRAIN, VAL

PASS_KEY = ("run_id", "epoch", "split_name")
OUTPUT_KEY = (*PASS_KEY, "sample_no")

CONFIDENCE_BANDS = 10
TOP_ERRORS_LIMIT = 10
LOSS_PERCENTILES = (50, 90, 99)
# Streaming deduplication tracks the samples seen in each pass in bitmaps of up to this many bits.
BITMAP_BITS = 1 << 10
# A state key covers this many images of one pass, or the first bitmaps of this many epochs.
IMAGES_PER_KEY = 1 << 14
EPOCHS_PER_KEY = 32

# The relative rank error of quantile estimates is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def score_outputs(log: DataFrame) -> DataFrame:
    """Add ``probs``, ``predicted_idx``, ``confidence``, ``margin``, ``loss`` and ``is_correct``.

    All are null unless the logits are finite. The last three are also null if the label is not a
    valid class index. ``margin`` is the maximum logit minus the label's logit. The maximum is
    subtracted before exponentiation so that large logits do not overflow.
    """
    max_logit = col("_top")
    exp_sum = col("_mass")
    label = col("label_idx")

    def shifted_exp(logit: Column) -> Column:
        return exp(logit.cast("double") - max_logit)

    exp_sum_expr = aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + shifted_exp(logit)
    )
    predicted = (array_position("logits", max_logit.cast("float")) - 1).cast("int")
    margin = max_logit - get("logits", label)
    scores = {
        "probs": when(
            exp_sum.isNotNull(), transform("logits", lambda z: shifted_exp(z) / exp_sum)
        ),
        "predicted_idx": predicted,
        "confidence": 100 / exp_sum,
        "margin": margin,
        "loss": margin + F.log(exp_sum),
        "is_correct": when(margin.isNotNull(), predicted == label),
    }
    return (
        log.withColumn(
            "_top", when(all_finite("logits"), array_max("logits").cast("double"))
        )
        .withColumn("_mass", when(max_logit.isNotNull(), exp_sum_expr))
        .withColumns(scores)
        .drop("_top", "_mass")
    )


def deduplicate_outputs(log: DataFrame) -> DataFrame:
    """Deduplicate rows by ``OUTPUT_KEY``. Streaming state uses one bit per sample."""
    if not log.isStreaming:
        return log.dropDuplicates(list(OUTPUT_KEY))
    # In streaming, Spark shuffles every duplicate, so deduplicate within each Arrow batch first.
    batch_deduped = log.mapInArrow(_deduplicate_within_batches, log.schema)
    keyed = _to_state_keys(batch_deduped)
    deduped = keyed.groupBy(*OUTPUT_KEY).applyInPandasWithState(
        _deduplicate_with_state,
        keyed.schema,
        "seen map<int, binary>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return _from_state_keys(deduped)


def is_scorable() -> Column:
    """Return whether a row has finite logits and a label index within their range."""
    return all_finite("logits") & get("logits", col("label_idx")).isNotNull()


def accuracy() -> Column:
    """Return an aggregate for the percentage of correct predictions among scorable rows."""
    return percent(count_if("is_correct"), count("is_correct"))


def compute_pass_metrics(log: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Compute loss and accuracy per pass.

    ``epoch_loss`` matches what a trainer reports: the mean of the per-batch mean losses, with
    partial and full batches weighted equally. ``row_loss`` weights all rows equally.
    """
    scored_rows = F.sum("scored_rows")
    return (
        _aggregate_batches(log, batch_size)
        .groupBy(*PASS_KEY)
        .agg(
            scored_rows.alias("scored_rows"),
            (F.sum("all_rows") - scored_rows).alias("skipped_rows"),
            count("batch_loss").alias("batches"),
            avg("batch_loss").alias("epoch_loss"),
            try_divide(F.sum("total_loss"), scored_rows).alias("row_loss"),
            percent(F.sum("correct_rows"), scored_rows).alias("accuracy_pct"),
        )
    )


def compute_running_metrics(log: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Compute the loss and inclusive running pass accuracy for each batch with a scorable row."""
    running_totals = with_running_aggregates_by_counter(
        _aggregate_batches(log.where(is_scorable()), batch_size),
        PASS_KEY,
        "batch_no",
        has_long_groups=counter_reaches_limit(
            log, "sample_no", BLOCK_ROWS * batch_size
        ),
        rows_before=sum_before("scored_rows"),
        correct_before=sum_before("correct_rows"),
    )
    cumulative_rows = col("rows_before") + col("scored_rows")
    return running_totals.select(
        *PASS_KEY,
        "batch_no",
        "batch_loss",
        cumulative_rows.alias("rows_so_far"),
        percent(col("correct_before") + col("correct_rows"), cumulative_rows).alias(
            "running_acc"
        ),
    )


def get_last_validation_pass(log: DataFrame) -> DataFrame:
    """Return the rows of each run's latest validation pass."""
    val_rows = log.where(col("split_name") == VAL)
    last_epochs = val_rows.groupBy("run_id").agg(F.max("epoch").alias("_last_epoch"))
    joined = SmallTable(last_epochs).add_to(val_rows, ["run_id"])
    return joined.where(col("epoch") == col("_last_epoch")).drop("_last_epoch")


def compute_confusion_matrix(log: DataFrame) -> DataFrame:
    """Return each pass's non-zero confusion matrix cells with their percentage of the label's rows."""
    cells = (
        _score_valid_outputs(log)
        .groupBy(*PASS_KEY, "label_idx", "predicted_idx")
        .agg(count("*").alias("n"))
    )
    label_rows = F.sum("n").over(Window.partitionBy(*PASS_KEY, "label_idx"))
    return cells.withColumn("label_pct", percent("n", label_rows))


def get_top_errors(log: DataFrame, limit: int = TOP_ERRORS_LIMIT) -> DataFrame:
    """Return each pass's misclassified rows with the largest ``margin``, ranked in ``error_rank``."""
    scored = score_outputs(log).withColumn(
        "_is_wrong", evaluate_once(~col("is_correct"))
    )
    errors = deduplicate_outputs(scored.where("_is_wrong").drop("_is_wrong"))
    return top_per_group(
        errors, PASS_KEY, [desc("margin"), "sample_no"], limit, "error_rank"
    )


def compute_calibration(log: DataFrame, num_bands: int = CONFIDENCE_BANDS) -> DataFrame:
    """Compute accuracy and mean confidence per pass in equal-width confidence bands."""
    band = least(floor(col("confidence") / (100 / num_bands)), lit(num_bands - 1))
    return (
        _score_valid_outputs(log)
        .groupBy(*PASS_KEY, band.cast("int").alias("band"))
        .agg(
            count("*").alias("n"),
            avg("confidence").alias("mean_confidence"),
            accuracy().alias("accuracy_pct"),
        )
    )


def estimate_loss_quantiles(
    log: DataFrame, percentiles: Sequence[int] = LOSS_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of per-sample loss across all runs, by epoch and split."""
    quantiles = percentile_approx(
        "loss", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    groups = _score_valid_outputs(log).groupBy("epoch", "split_name")
    estimates = (
        col("_losses")[i].alias(f"loss_p{p}") for i, p in enumerate(percentiles)
    )
    return groups.agg(count("*").alias("n"), quantiles.alias("_losses")).select(
        "epoch", "split_name", "n", *estimates
    )


def compute_hourly_metrics(log: DataFrame) -> DataFrame:
    """Compute loss and accuracy per run, split and UTC hour for batch or streaming input."""
    # Pass hours as Unix seconds, since pandas would receive local times, which can be ambiguous.
    hour = unix_seconds(window("logged_at", "1 hour")["start"]).alias("hour")
    scored = score_outputs(log).select(*OUTPUT_KEY, hour, "loss", "is_correct")
    return (
        deduplicate_outputs(scored)
        .groupBy("run_id", "split_name", timestamp_seconds("hour").alias("hour_start"))
        .agg(
            count("loss").alias("scored_rows"),
            count_if(col("loss").isNull()).alias("skipped_rows"),
            avg("loss").alias("mean_loss"),
            accuracy().alias("accuracy_pct"),
        )
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.table(batch.select(OUTPUT_KEY)).append_column(
            "place", [np.arange(len(batch))]
        )
        first_indices = keys.group_by(OUTPUT_KEY, use_threads=False).aggregate(
            [("place", "min")]
        )
        yield batch.take(first_indices["place_min"].to_numpy())


def _to_state_keys(log: DataFrame) -> DataFrame:
    """Round each sample's key down to its state key and store the offset in ``_bit``.

    Each state key adds milliseconds of pandas overhead regardless of row count. Passes of a run
    therefore share a key for their first bitmaps, and only longer passes get their own keys.
    """
    uses_shared_key = col("sample_no").between(0, BITMAP_BITS - 1)
    epoch_offset = zeroifnull(when(uses_shared_key, pmod("epoch", EPOCHS_PER_KEY)))
    is_val = (uses_shared_key & (col("split_name") == VAL)).eqNullSafe(True)
    sample_offset = zeroifnull(pmod("sample_no", IMAGES_PER_KEY))
    return log.withColumns(
        {
            "epoch": col("epoch") - epoch_offset,
            "split_name": when(is_val, TRAIN).otherwise(col("split_name")),
            "sample_no": col("sample_no") - sample_offset,
            "_bit": (2 * epoch_offset + is_val.cast("int")) * IMAGES_PER_KEY
            + sample_offset,
        }
    )


def _from_state_keys(keyed: DataFrame) -> DataFrame:
    """Restore the original sample keys by inverting ``_to_state_keys``."""
    is_val = integer_divide("_bit", IMAGES_PER_KEY) % 2 == 1
    return keyed.withColumns(
        {
            "epoch": col("epoch")
            + integer_divide("_bit", 2 * IMAGES_PER_KEY).cast("int"),
            "split_name": when(is_val, VAL).otherwise(col("split_name")),
            "sample_no": col("sample_no") + col("_bit") % IMAGES_PER_KEY,
        }
    ).drop("_bit")


def _deduplicate_with_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = np.zeros(2 * EPOCHS_PER_KEY * IMAGES_PER_KEY, bool)
    bitmaps = seen.reshape(-1, BITMAP_BITS)
    if state.exists:
        for i, packed in state.get[0].items():
            bitmaps[i] = np.unpackbits(
                np.frombuffer(packed, np.uint8), count=BITMAP_BITS
            )
    for frame in frames:
        bits, first_indices = np.unique(frame["_bit"].to_numpy(), return_index=True)
        yield frame.take(first_indices[~seen[bits]])
        seen[bits] = True
    nonzero_indices = np.flatnonzero(bitmaps.any(axis=1)).tolist()
    state.update(
        ({i: np.packbits(bitmaps[i]).tobytes().rstrip(b"\0") for i in nonzero_indices},)
    )


def _score_valid_outputs(log: DataFrame) -> DataFrame:
    return deduplicate_outputs(score_outputs(log.where(is_scorable())))


def _aggregate_batches(log: DataFrame, batch_size: int) -> DataFrame:
    """Compute batch totals. Batches are small, so ``collect_set`` deduplicates in the same shuffle."""
    outputs = collect_set(struct("sample_no", "loss", "is_correct")).alias("outputs")
    return (
        score_outputs(log)
        .groupBy(*PASS_KEY, integer_divide("sample_no", batch_size).alias("batch_no"))
        .agg(outputs)
        .select(*PASS_KEY, "batch_no", inline("outputs"))
        .groupBy(*PASS_KEY, "batch_no")
        .agg(
            count("*").alias("all_rows"),
            count("is_correct").alias("scored_rows"),
            count_if("is_correct").alias("correct_rows"),
            F.sum("loss").alias("total_loss"),
        )
        .withColumn("batch_loss", try_divide("total_loss", "scored_rows"))
    )
