"""Queries that compute metrics from the model outputs logged by training runs."""

from pyspark.sql import DataFrame, SparkSession

from trinket.operators import metrics
from trinket.operators.evaluation import filter_validation_rows
from trinket.queries.sql_parts import OUTPUTS_CTE
from trinket.sources.tables import read_table

_LAST_PASS_CTE = f"""{OUTPUTS_CTE},
last_pass AS (
    SELECT * FROM outputs WHERE split_name = 'val'
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))"""


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probabilities, predicted class, confidence and loss for each logged output."""
    scored = metrics.score_outputs(
        metrics.deduplicate_outputs(_read_logit_log(spark, data_dir))
    )
    score_columns = ("probs", "predicted_idx", "confidence", "loss", "is_correct")
    return scored.select(*metrics.OUTPUT_KEY, *score_columns)


SOFTMAX_SCORES_SQL = f"""
WITH {OUTPUTS_CTE}
SELECT run_id, epoch, split_name, sample_no, probs, predicted_idx, confidence, loss, is_correct
FROM outputs
"""


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute loss and accuracy per run, epoch and split from the logged outputs."""
    return metrics.compute_pass_metrics(_read_logit_log(spark, data_dir))


EPOCH_METRICS_SQL = f"""
WITH {OUTPUTS_CTE},
batched AS (
    SELECT *, count(loss) OVER (PARTITION BY run_id, epoch, split_name, sample_no // 32) AS peers
    FROM outputs)
SELECT run_id, epoch, split_name, count(loss) AS scored_rows,
    count(*) - count(loss) AS skipped_rows,
    count(DISTINCT sample_no // 32) FILTER (loss IS NOT NULL) AS batches,
    sum(loss / peers) / batches AS epoch_loss, avg(loss) AS row_loss,
    100 * avg(is_correct::INT) AS accuracy_pct
FROM batched GROUP BY run_id, epoch, split_name
"""


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch loss and cumulative accuracy for each run, epoch and split."""
    return metrics.compute_running_metrics(_read_logit_log(spark, data_dir))


RUNNING_ACCURACY_SQL = f"""
WITH {OUTPUTS_CTE}
SELECT run_id, epoch, split_name, sample_no // 32 AS batch_no, avg(loss) AS batch_loss,
    (sum(count(*)) OVER so_far)::BIGINT AS rows_so_far,
    100 * sum(sum(is_correct::INT)) OVER so_far / sum(count(*)) OVER so_far AS running_acc
FROM outputs WHERE loss IS NOT NULL GROUP BY run_id, epoch, split_name, batch_no
WINDOW so_far AS (PARTITION BY run_id, epoch, split_name ORDER BY batch_no)
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run's last validation pass."""
    cells = metrics.compute_confusion_matrix(
        metrics.get_last_validation_pass(_read_logit_log(spark, data_dir))
    )
    return cells.select(
        "run_id", "label_idx", "predicted_idx", "epoch", "n", "label_pct"
    )


CONFUSION_MATRIX_SQL = f"""
WITH {_LAST_PASS_CTE}
SELECT run_id, label_idx, predicted_idx, epoch, count(*) AS n,
    100 * n / sum(n) OVER (PARTITION BY run_id, label_idx) AS label_pct
FROM last_pass WHERE loss IS NOT NULL GROUP BY run_id, label_idx, predicted_idx, epoch
"""


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy per confidence band to assess model calibration."""
    return metrics.compute_calibration(
        filter_validation_rows(_read_logit_log(spark, data_dir))
    ).drop("split_name")


CONFIDENCE_BANDS_SQL = f"""
WITH {OUTPUTS_CTE}
SELECT run_id, epoch, least(floor(confidence / 10), 9)::INT AS band, count(*) AS n,
    avg(confidence) AS mean_confidence, 100 * avg(is_correct::INT) AS accuracy_pct
FROM outputs WHERE split_name = 'val' AND loss IS NOT NULL GROUP BY ALL
"""


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-margin misclassifications in each run's last validation pass."""
    top_errors = metrics.get_top_errors(
        metrics.get_last_validation_pass(_read_logit_log(spark, data_dir))
    )
    detail_columns = (
        "epoch",
        "sample_no",
        "product_id",
        "label_idx",
        "predicted_idx",
        "margin",
    )
    return top_errors.select("run_id", "error_rank", *detail_columns)


CONFIDENT_ERRORS_SQL = f"""
WITH {_LAST_PASS_CTE}
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY margin DESC, sample_no))::INT AS error_rank,
    epoch, sample_no, product_id, label_idx, predicted_idx, margin
FROM last_pass WHERE NOT is_correct QUALIFY error_rank <= 10
"""


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of per-image loss across all runs using a sketch."""
    return metrics.estimate_loss_quantiles(_read_logit_log(spark, data_dir))


def _read_logit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logit_log")
