"""Queries that run inference with saved checkpoints and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trinket.models.backbones import GRID
from trinket.operators import evaluation, scoring, validation
from trinket.operators.features import (
    get_latest_valid_vectors,
    extract_raw_photo_features,
)
from trinket.operators.layout import list_category_photos
from trinket.sources.checkpoints import Checkpoint, best_checkpoint
from trinket.sources.tables import read_table
from trinket.vocabulary import FEATURE_DIMS, VAL


def head_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest valid ResNet vector and its logits from the best ResNet checkpoint."""
    model = _read_best_checkpoint(spark, data_dir, "resnet")
    logits = scoring.logits(model.head).alias("logits")
    return _read_latest_vectors(spark, data_dir, model).select(
        "product_id", "features", logits
    )


def norm_head_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's normalised ViT vector and its logits from the best ViT checkpoint."""
    model = _read_best_checkpoint(spark, data_dir, "vit")
    return _read_latest_vectors(spark, data_dir, model).select(
        "product_id",
        scoring.embedding(model.head).alias("normalized"),
        scoring.logits(model.head).alias("logits"),
    )


def photo_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full forward pass and return the grid features and logits for each raw photo."""
    model = _read_best_checkpoint(spark, data_dir, GRID.name)
    features = extract_raw_photo_features(
        read_table(spark, data_dir, "image_files"), GRID
    )
    return features.withColumn("logits", scoring.logits(model.head))


def predict_with_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best ResNet checkpoint's predicted category and confidence for each validation row."""
    predictions = _predict_validation_rows(
        spark, data_dir, _read_best_checkpoint(spark, data_dir, "resnet")
    )
    return predictions.drop("split_name", "base_colour", "season", "display_name")


def predict_from_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each photo in the validation folder with the best grid checkpoint."""
    photos = list_category_photos(read_table(spark, data_dir, "processed_files"), VAL)
    photos = photos.select("file_path", "category_dir", "file_bytes")
    return evaluation.predict_photos(
        photos, GRID, _read_best_checkpoint(spark, data_dir, GRID.name)
    )


def spot_check_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction for one random validation row, sampled uniformly across categories."""
    model = _read_best_checkpoint(spark, data_dir, "resnet")
    val_rows, features = _read_validation_inputs(spark, data_dir)
    val_rows = val_rows.select("row_no", "product_id", "article_type")
    return evaluation.predict_random_row(val_rows, features, model).select(
        *val_rows.columns,
        "predicted",
        "confidence",
        lit(model.checkpoint_id).cast("bigint").alias("checkpoint_id"),
        lit(model.val_acc).alias("saved_val_acc"),
    )


def validate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy for each ResNet and ViT checkpoint on the current validation split."""
    checkpoints = _read_checkpoints_with_stored_vectors(spark, data_dir)
    return validation.evaluate_checkpoints(
        checkpoints, *_read_validation_inputs(spark, data_dir)
    )


def best_vs_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's best and final checkpoints row by row to help choose which to deploy."""
    checkpoints = _read_checkpoints_with_stored_vectors(spark, data_dir)
    return validation.compare_best_with_final(
        checkpoints, *_read_validation_inputs(spark, data_dir)
    )


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-category precision and recall for the best ResNet checkpoint."""
    model = _read_best_checkpoint(spark, data_dir, "resnet")
    predictions = _predict_validation_rows(spark, data_dir, model)
    return evaluation.compute_precision_recall(predictions, model.head.categories)


def accuracy_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best ResNet checkpoint's validation accuracy by colour and by season."""
    predictions = _predict_validation_rows(
        spark, data_dir, _read_best_checkpoint(spark, data_dir, "resnet")
    )
    return evaluation.compute_accuracy_by(predictions, ["base_colour", "season"])


def _read_best_checkpoint(
    spark: SparkSession, data_dir: str, backbone: str
) -> Checkpoint:
    return best_checkpoint(read_table(spark, data_dir, "checkpoints"), backbone)


def _read_checkpoints_with_stored_vectors(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    checkpoints = read_table(spark, data_dir, "checkpoints")
    return checkpoints.filter(col("backbone").isin(*FEATURE_DIMS))


def _read_latest_vectors(
    spark: SparkSession, data_dir: str, model: Checkpoint
) -> DataFrame:
    features = read_table(spark, data_dir, "image_features")
    return get_latest_valid_vectors(features, {model.backbone: model.head.width})


def _read_validation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    val_rows = evaluation.filter_validation_rows(
        read_table(spark, data_dir, "split_rows")
    )
    return val_rows, read_table(spark, data_dir, "image_features")


def _predict_validation_rows(
    spark: SparkSession, data_dir: str, model: Checkpoint
) -> DataFrame:
    return evaluation.predict_rows(*_read_validation_inputs(spark, data_dir), model)
