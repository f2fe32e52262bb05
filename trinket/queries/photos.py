"""Queries that decode photos and preprocess them into model input tensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trinket.functions.paths import is_photo
from trinket.functions.vectors import elements
from trinket.models.backbones import summary_backbone
from trinket.models.preprocessing import (
    RESNET_PREPROCESSING,
    VIT_PREPROCESSING,
    Preprocessing,
)
from trinket.operators.images import (
    CHANNEL_MEANS,
    describe_photos,
    repartition_if_skewed,
    summarize_tensors,
)
from trinket.operators.training_set import (
    describe_training_set,
    build_labelled_features,
)
from trinket.reporting import log
from trinket.sources.tables import read_table, read_tables
from trinket.storage.scratch import checkpoint
from trinket.vocabulary import SPLITS


def image_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw photo's size and colour statistics, or flag it as unreadable."""
    return describe_photos(_read_raw_photos(spark, data_dir))


def image_preprocess_resnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each readable photo's ResNet input. Use ``with_tensors`` for the full tensors."""
    return _summarize_inputs(spark, data_dir, RESNET_PREPROCESSING)


def image_preprocess_vit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each readable photo's ViT input, as in ``image_preprocess_resnet``."""
    return _summarize_inputs(spark, data_dir, VIT_PREPROCESSING)


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label, photo path and per-channel tensor means.

    Use ``build_training_tensors`` for the full tensors.
    """
    tables = read_tables(spark, data_dir, "split_rows", "processed_files")
    inputs = build_labelled_features(*tables, summary_backbone(RESNET_PREPROCESSING))
    channel_means = elements(col("features").cast("array<double>"), CHANNEL_MEANS)
    metadata_columns = (
        "row_no",
        "split_name",
        "label_idx",
        "source_path",
        "is_fallback",
    )
    training_set = checkpoint(inputs.select(*metadata_columns, *channel_means))
    for split_stats in describe_training_set(training_set).take(len(SPLITS)):
        log.info("%s: %d rows in %d batches, %d fallbacks, %d classes", *split_stats)
    return training_set


def _read_raw_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "image_files")
    return repartition_if_skewed(
        files.filter(is_photo()).select("file_path", "file_bytes")
    )


def _summarize_inputs(
    spark: SparkSession, data_dir: str, preprocessing: Preprocessing
) -> DataFrame:
    summaries = summarize_tensors(_read_raw_photos(spark, data_dir), preprocessing)
    return summaries.filter(~col("is_fallback")).drop("is_fallback")
