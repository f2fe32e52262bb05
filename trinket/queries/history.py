"""Queries on the per-epoch training history of the runs in a sweep."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from trinket.operators import history
from trinket.operators.schedule import replay_schedule
from trinket.plans.stores import HistoryStore
from trinket.queries.sql_parts import EPOCHS_CTE, RUNS_CTE, LR_SCHEDULE_CTE
from trinket.reporting import report
from trinket.sources.history_json import (
    parse_histories,
    read_histories,
    write_histories,
)
from trinket.sources.tables import read_table
from trinket.storage.scratch import checkpoint, create_scratch_folder


def epoch_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each run's epochs across both phases, deduplicating epochs repeated by restarts."""
    return history.number_epochs(_read_epoch_log(spark, data_dir))


EPOCH_SEQUENCE_SQL = f"""
WITH {EPOCHS_CTE},
tries AS (
    SELECT run_id, phase, phase_epoch, count(DISTINCT logged_at) AS attempts
    FROM epoch_log GROUP BY ALL)
SELECT run_id, phase, phase_epoch,
    phase_epoch + 1 + if(phase = 1, 0,
        max(if(phase = 1, phase_epoch + 1, 0)) OVER (PARTITION BY run_id)) AS epoch,
    attempts, train_loss, val_loss, train_acc, val_acc
FROM epochs JOIN tries USING (run_id, phase, phase_epoch)
"""


def new_best_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs at which each run would save a new best checkpoint."""
    return history.flag_new_bests(_read_epoch_log(spark, data_dir))


NEW_BEST_FLAGS_SQL = f"""
WITH {EPOCHS_CTE}
SELECT run_id, phase_epoch, val_acc,
    greatest(0, max(val_acc) FILTER (NOT isnan(val_acc)) OVER earlier) AS best_before,
    coalesce(NOT isnan(val_acc) AND val_acc > best_before, false) AS is_new_best
FROM epochs WHERE phase = 2
WINDOW earlier AS (
    PARTITION BY run_id ORDER BY phase_epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best checkpoint epoch and final validation accuracy."""
    runs = history.summarize_runs(_read_epoch_log(spark, data_dir)).drop(
        "last_phase", "last_phase_epoch"
    )
    return runs.withColumnRenamed("last_val_acc", "final_val_acc")


BEST_EPOCH_SQL = f"""
WITH {EPOCHS_CTE}, {RUNS_CTE}
SELECT r.run_id, best_val_acc, e.phase_epoch AS best_phase_epoch, e.val_loss AS best_val_loss,
    epochs_logged, last_val_acc AS final_val_acc
FROM runs r LEFT JOIN epochs e
    ON e.run_id = r.run_id AND e.phase = 2 AND e.val_acc = best_val_acc AND e.val_acc > 0
QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY e.phase_epoch) = 1
"""


def lr_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run's learning rate schedule, halving after a three-epoch accuracy plateau."""
    return replay_schedule(_read_epoch_log(spark, data_dir))


LR_PLATEAU_SQL = f"""
WITH RECURSIVE {EPOCHS_CTE}, {LR_SCHEDULE_CTE}
SELECT run_id, phase_epoch, lr_used, lr_next, bad_epochs, lr_next <> lr_used AS was_cut
FROM schedule WHERE step > 0
"""


def epoch_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each epoch's metrics as human-readable report lines."""
    return history.format_report_lines(_read_epoch_log(spark, data_dir))


EPOCH_REPORT_LINES_SQL = f"""
WITH {EPOCHS_CTE}
SELECT run_id, phase, phase_epoch,
    replace(printf('Train Loss: %.4f | Train Acc: %.2f%%', train_loss, train_acc), '-nan', 'nan')
        AS train_line,
    replace(printf('Val Loss: %.4f | Val Acc: %.2f%%', val_loss, val_acc), '-nan', 'nan')
        AS val_line
FROM epochs
"""


def sweep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 runs with their fine-tuning gain and overfitting gap."""
    return history.build_leaderboard(_read_epoch_log(spark, data_dir))


SWEEP_LEADERBOARD_SQL = f"""
WITH {EPOCHS_CTE},
usable AS (
    SELECT *, max(val_acc) FILTER (phase = 1) OVER (PARTITION BY run_id) AS warmup_best
    FROM epochs WHERE isfinite(val_acc)),
bests AS (
    SELECT * FROM usable WHERE phase = 2 AND val_acc > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_acc DESC, phase_epoch) = 1)
SELECT run_id, (row_number() OVER (ORDER BY val_acc DESC, run_id))::INT AS run_rank,
    val_acc AS best_val_acc, phase_epoch AS best_phase_epoch,
    val_acc - warmup_best AS finetune_gain, train_acc - val_acc AS overfit_gap
FROM bests QUALIFY run_rank <= 20
"""


def sweep_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loss and accuracy per epoch across all runs."""
    return history.average_curves(_read_epoch_log(spark, data_dir))


SWEEP_CURVES_SQL = f"""
WITH {EPOCHS_CTE}
SELECT phase, phase_epoch, count(*) AS runs, avg(train_loss) AS mean_train_loss,
    avg(val_loss) AS mean_val_loss, avg(train_acc) AS mean_train_acc, avg(val_acc) AS mean_val_acc,
    min(val_acc) AS min_val_acc, median(val_acc) AS median_val_acc, max(val_acc) AS max_val_acc
FROM epochs
WHERE isfinite(train_loss) AND isfinite(val_loss) AND isfinite(train_acc) AND isfinite(val_acc)
GROUP BY ALL
"""


def export_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's history as a JSON document and read the documents back."""
    output = create_scratch_folder(spark, "histories")
    write_histories(history.to_documents(_read_epoch_log(spark, data_dir)), output)
    return read_histories(output)


EXPORT_TRAINING_HISTORY_SQL = f"""
WITH {EPOCHS_CTE}, {RUNS_CTE}
SELECT run_id, list(train_loss ORDER BY phase, phase_epoch) AS train_losses,
    list(val_loss ORDER BY phase, phase_epoch) AS val_losses,
    list(train_acc ORDER BY phase, phase_epoch) AS train_accs,
    list(val_acc ORDER BY phase, phase_epoch) AS val_accs, best_val_acc
FROM epochs JOIN runs USING (run_id) GROUP BY run_id, best_val_acc
"""


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the archived history documents into one row per epoch and report invalid files."""
    parsed = checkpoint(parse_histories(read_table(spark, data_dir, "history_files")))
    report(
        parsed.filter(isnull("history")).drop("history"),
        "Runs with an unusable history file",
    )
    return history.from_documents(parsed)


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive and the live log into one history table, keeping the latest attempt."""
    store = HistoryStore(create_scratch_folder(spark, "history"))
    store.merge(
        read_table(spark, data_dir, "history_files"), _read_epoch_log(spark, data_dir)
    )
    return store.read()


def _read_epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epoch_log")
