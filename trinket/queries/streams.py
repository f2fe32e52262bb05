"""Queries that run a streaming job over all available data in a table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from trinket.queries.sql_parts import (
    EPOCHS_CTE,
    OUTPUTS_CTE,
    RUNS_CTE,
    LR_SCHEDULE_CTE,
    EXPECTED_FILES_CTE,
)
from trinket.sources.checkpoints import best_checkpoint
from trinket.sources.tables import read_table, stream_table
from trinket.storage.scratch import create_scratch_folder
from trinket.streaming.ingest import CatalogIngest, PhotoLayout
from trinket.streaming.monitoring import HourlyMetrics, LivePredictions, TrainingMonitor


def stream_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the catalogue exports as a stream and summarise the result by accessory type."""
    accessory_types = read_table(spark, data_dir, "accessory_types")
    job = CatalogIngest(create_scratch_folder(spark, "ingest"), accessory_types)
    job.start(stream_table(spark, data_dir, "style_files")).awaitTermination()
    return job.summary()


def stream_image_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw photos into the folder layout and count stored and pending files per folder."""
    job = PhotoLayout(
        create_scratch_folder(spark, "layout"),
        read_table(spark, data_dir, "split_rows"),
    )
    job.start(stream_table(spark, data_dir, "image_files")).awaitTermination()
    return job.summary()


STREAM_IMAGE_LAYOUT_SQL = f"""
WITH {EXPECTED_FILES_CTE}
SELECT split_name, category_dir, count(file_path) AS stored_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS stored_bytes,
    count(*) - count(file_path) AS awaited_files
FROM (SELECT DISTINCT split_name, category_dir, source_path FROM wanted)
LEFT JOIN image_files ON file_path = source_path GROUP BY split_name, category_dir
"""


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the ResNet vectors as a stream and return each product's latest prediction."""
    model = best_checkpoint(read_table(spark, data_dir, "checkpoints"), "resnet")
    job = LivePredictions(create_scratch_folder(spark, "predictions"), model)
    job.start(stream_table(spark, data_dir, "image_features")).awaitTermination()
    return job.read()


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logged model outputs and return loss and accuracy by run, split and hour."""
    job = HourlyMetrics(create_scratch_folder(spark, "metrics"))
    job.start(stream_table(spark, data_dir, "logit_log")).awaitTermination()
    return job.read()


STREAM_HOURLY_METRICS_SQL = f"""
WITH {OUTPUTS_CTE}
SELECT run_id, split_name, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
    count(loss) AS scored_rows, count(*) - count(loss) AS skipped_rows, avg(loss) AS mean_loss,
    100 * avg(is_correct::INT) AS accuracy_pct
FROM outputs GROUP BY ALL
"""


def stream_training_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the epoch log and return each run's current status."""
    job = TrainingMonitor(create_scratch_folder(spark, "monitor"))
    job.start(stream_table(spark, data_dir, "epoch_log")).awaitTermination()
    return job.read()


STREAM_TRAINING_MONITOR_SQL = f"""
WITH RECURSIVE {EPOCHS_CTE}, {RUNS_CTE}, {LR_SCHEDULE_CTE}
SELECT run_id, epochs_logged, last_phase, last_phase_epoch, last_val_acc, best_val_acc, lr_next
FROM runs
JOIN (SELECT run_id, arg_max(lr_next, step) AS lr_next FROM schedule GROUP BY run_id) USING (run_id)
"""
