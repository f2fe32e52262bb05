"""Training history across runs, built from a log with one row per completed epoch.

A restarted run logs some epochs again. The operators here take the raw log and deduplicate it,
keeping the latest attempt at each epoch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from trinket.functions.common import is_finite, integer_divide, nan_to_null
from trinket.functions.text import format_fixed_point
from trinket.scaling.joins import SmallTable, flag_members
from trinket.scaling.ordering import (
    BLOCK_ROWS,
    with_running_aggregates_by_counter,
    max_before,
    counter_reaches_limit,
    with_positions,
)
from trinket.sources.history_json import METRIC_TO_JSON_KEY, METRICS, history_length
from trinket.storage.scratch import checkpoint
from trinket.vocabulary import TUNING_PHASE, WARMUP_PHASE

EPOCH_KEY = ("run_id", "phase", "phase_epoch")
LEADERBOARD_RUNS = 20


def get_latest_attempts(log: DataFrame) -> DataFrame:
    """Return the latest log record for each epoch of each run."""
    return log.groupBy(*EPOCH_KEY).agg(
        *_latest_metrics(), F.max("logged_at").alias("logged_at")
    )


def select_tuning_accuracies(log: DataFrame) -> DataFrame:
    """Select ``run_id``, ``phase_epoch`` and ``val_acc`` for each tuning epoch.

    Only tuning epochs are candidates for a run's best epoch.
    """
    tuning = log.filter(col("phase") == TUNING_PHASE)
    return get_latest_attempts(tuning).select("run_id", "phase_epoch", "val_acc")


def number_epochs(log: DataFrame) -> DataFrame:
    """Assign a 1-based ``epoch`` number across both phases and count each epoch's ``attempts``.

    A missing epoch leaves a gap rather than shifting the later ones.
    """
    in_warmup = col("phase") == WARMUP_PHASE
    warmup_length = (F.max("phase_epoch") + 1).alias("_warmup_length")
    warmups = log.filter(in_warmup).groupBy("run_id").agg(warmup_length)
    epoch_offset = when(in_warmup, 0).otherwise(zeroifnull("_warmup_length"))
    return (
        SmallTable(warmups)
        .add_to(log, ["run_id"])
        .groupBy(*EPOCH_KEY, (epoch_offset + col("phase_epoch") + 1).alias("epoch"))
        .agg(count_distinct("logged_at").alias("attempts"), *_latest_metrics())
    )


def flag_new_bests(log: DataFrame) -> DataFrame:
    """Flag tuning epochs whose accuracy strictly exceeds the previous best, ``best_before``."""
    epochs = select_tuning_accuracies(log)
    accuracy = nan_to_null("val_acc")
    has_long_runs = counter_reaches_limit(log, "phase_epoch", BLOCK_ROWS)
    running_max = with_running_aggregates_by_counter(
        epochs, ["run_id"], "phase_epoch", has_long_runs, peak=max_before(accuracy)
    )
    previous_best = greatest("peak", lit(0.0))
    return running_max.select(
        *epochs.columns,
        previous_best.alias("best_before"),
        coalesce(accuracy > previous_best, lit(False)).alias("is_new_best"),
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    """Summarize each run's best-checkpoint epoch (earliest on ties) and its last epoch."""
    runs = (
        get_latest_attempts(log)
        .groupBy("run_id")
        .agg(
            _best_accuracy().alias("best_val_acc"),
            _at_best_epoch("phase_epoch", "val_loss").alias("best"),
            count("*").alias("epochs_logged"),
            F.max(struct("phase", "phase_epoch", "val_acc")).alias("last"),
        )
    )
    return runs.select(
        "run_id",
        "best_val_acc",
        *(
            col("best")[name].alias(f"best_{name}")
            for name in ("phase_epoch", "val_loss")
        ),
        "epochs_logged",
        *(
            col("last")[n].alias(f"last_{n}")
            for n in ("phase", "phase_epoch", "val_acc")
        ),
    )


def format_report_lines(log: DataFrame) -> DataFrame:
    """Format each epoch's train and validation log lines; a line is null if either metric is."""

    def format_line(label: str, loss_col: str, accuracy_col: str) -> Column:
        return concat(
            lit(f"{label} Loss: "),
            format_fixed_point(loss_col, 4),
            lit(f" | {label} Acc: "),
            format_fixed_point(accuracy_col, 2),
            lit("%"),
        )

    return get_latest_attempts(log).select(
        *EPOCH_KEY,
        format_line("Train", "train_loss", "train_acc").alias("train_line"),
        format_line("Val", "val_loss", "val_acc").alias("val_line"),
    )


def build_leaderboard(log: DataFrame, limit: int = LEADERBOARD_RUNS) -> DataFrame:
    """Rank the top runs by validation accuracy, with their gain over warm-up and overfit gap."""
    warmup_accuracy = when(col("phase") == WARMUP_PHASE, col("val_acc"))
    runs = (
        get_latest_attempts(log)
        .filter(is_finite("val_acc"))
        .groupBy("run_id")
        .agg(
            _at_best_epoch("phase_epoch", "train_acc", "val_acc").alias("best"),
            F.max(warmup_accuracy).alias("warmup_best"),
        )
        .filter(col("best").isNotNull())
        .select("run_id", "best.*", "warmup_best")
    )
    sort_keys = [desc("val_acc"), "run_id"]
    top_runs = runs.orderBy(*sort_keys).limit(limit)
    return top_runs.select(
        "run_id",
        row_number().over(Window.orderBy(*sort_keys)).alias("run_rank"),
        col("val_acc").alias("best_val_acc"),
        col("phase_epoch").alias("best_phase_epoch"),
        (col("val_acc") - col("warmup_best")).alias("finetune_gain"),
        (col("train_acc") - col("val_acc")).alias("overfit_gap"),
    )


def average_curves(log: DataFrame) -> DataFrame:
    """Compute per-epoch metric means across runs, plus the min, median and max of ``val_acc``.

    Only rows with finite metrics are included. The median is exact and uses a distributed sort,
    because the built-in median would hold the values of all runs in one task's memory.
    """
    valid_epochs = get_latest_attempts(log).select(
        "phase", "phase_epoch", "run_id", *METRICS
    )
    for name in METRICS:
        valid_epochs = valid_epochs.filter(is_finite(name))
    ranked = with_positions(
        valid_epochs, ["phase", "phase_epoch"], ["val_acc", "run_id"]
    )
    median_bounds = (
        integer_divide(col("group_rows") - 1, 2),
        integer_divide("group_rows", 2),
    )
    return ranked.groupBy("phase", "phase_epoch").agg(
        count("*").alias("runs"),
        *(avg(name).alias(f"mean_{name}") for name in METRICS),
        F.min("val_acc").alias("min_val_acc"),
        avg(when(col("position").between(*median_bounds), col("val_acc"))).alias(
            "median_val_acc"
        ),
        F.max("val_acc").alias("max_val_acc"),
    )


def to_documents(log: DataFrame) -> DataFrame:
    """Build each run's history document: four metric arrays in epoch order and ``best_val_acc``."""
    epochs = sort_array(collect_list(struct("phase", "phase_epoch", *METRICS)))
    runs = get_latest_attempts(log).groupBy("run_id")
    return runs.agg(
        epochs.alias("epochs"), _best_accuracy().alias("best_val_acc")
    ).select(
        "run_id",
        *(
            col("epochs")[metric].alias(name)
            for metric, name in METRIC_TO_JSON_KEY.items()
        ),
        "best_val_acc",
    )


def from_documents(documents: DataFrame) -> DataFrame:
    """Explode each parsed ``history`` into epochs, padding short or missing arrays with nulls."""
    empty_array = array().cast("array<double>")
    metric_arrays = (
        coalesce(f"history.{n}", empty_array).alias(m)
        for m, n in METRIC_TO_JSON_KEY.items()
    )
    exploded = posexplode(arrays_zip(*metric_arrays)).alias("place", "values")
    epochs = documents.select("run_id", "history.best_val_acc", exploded)
    return epochs.select(
        "run_id", (col("place") + 1).alias("epoch"), "values.*", "best_val_acc"
    )


def merge_sources(documents: DataFrame, log: DataFrame) -> DataFrame:
    """Return each run's epochs from one ``origin``: the archive, unless the log is newer."""
    archived = documents.filter(history_length() > 0)
    last_logged = log.groupBy("run_id").agg(F.max("logged_at").alias("logged_at"))
    is_stale = coalesce(col("modified_at") < col("logged_at"), lit(False))
    current_docs = checkpoint(
        archived.join(last_logged, "run_id", "left").filter(~is_stale)
    )
    log_epochs = number_epochs(
        flag_members(log, current_docs, "run_id", "_lost").filter(~col("_lost"))
    )
    archive_rows, log_rows = (
        df.select("run_id", "epoch", lit(origin).alias("origin"), *METRICS)
        for origin, df in (
            ("archive", from_documents(current_docs)),
            ("log", log_epochs),
        )
    )
    return archive_rows.unionByName(log_rows)


def _latest_metrics() -> list[Column]:
    return [max_by(name, "logged_at").alias(name) for name in METRICS]


def _tuning_accuracy() -> Column:
    return when(col("phase") == TUNING_PHASE, nan_to_null("val_acc"))


def _best_accuracy() -> Column:
    return greatest(F.max(_tuning_accuracy()), lit(0.0))


def _at_best_epoch(*columns: str) -> Column:
    """Return ``columns`` from the earliest tuning epoch with the highest accuracy, if above 0."""
    sort_key = when(_tuning_accuracy() > 0, struct("val_acc", -col("phase_epoch")))
    return max_by(struct(*columns), sort_key)
