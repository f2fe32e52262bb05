"""Queries that train classifier heads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from trinket.models.backbones import FINE_GRID, GRID, Backbone
from trinket.models.heads import GridNetwork, NormHead
from trinket.operators.evaluation import filter_validation_rows
from trinket.operators.history import number_epochs
from trinket.operators.metrics import compute_running_metrics
from trinket.operators.scoring import predict
from trinket.plans.export import export_raw_folder
from trinket.plans.project import load_training_data, run_pipeline
from trinket.plans.training import TrainingData, TrainingSettings, fit, refit, train
from trinket.scaling.joins import SmallTable
from trinket.sources.checkpoints import EPOCH_RESULT_SCHEMA, best_checkpoint
from trinket.sources.run_logs import RunLogs
from trinket.sources.tables import create_small_df, read_table, read_tables
from trinket.storage.location import Location
from trinket.storage.scratch import create_scratch_folder
from trinket.vocabulary import FEATURE_DIMS, TRAIN


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored ResNet vectors for 20 epochs and return one row per epoch."""
    history = train(
        _load_vector_training_data(spark, data_dir, "resnet"),
        create_scratch_folder(spark, "model"),
    )
    return create_small_df(spark, history, EPOCH_RESULT_SCHEMA)


def log_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train like ``train_classifier`` with logging and return batch metrics for each epoch and split."""
    work_dir = create_scratch_folder(spark, "model")
    logs = RunLogs(work_dir / "logs")
    train(_load_vector_training_data(spark, data_dir, "resnet"), work_dir, logs=logs)

    def get_split_metric(metric: str) -> Column:
        is_train = col("split_name") == TRAIN
        return when(is_train, col(f"train_{metric}")).otherwise(col(f"val_{metric}"))

    batch_metrics = compute_running_metrics(logs.outputs())
    joined = SmallTable(number_epochs(logs.epochs())).add_to(
        batch_metrics, ["run_id", "epoch"]
    )
    return joined.select(
        *batch_metrics.drop("run_id").columns,
        get_split_metric("loss").alias("epoch_loss"),
        get_split_metric("acc").alias("epoch_acc"),
    )


def train_from_exported_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw dataset as plain files, train on them, and return one row per epoch."""
    work_dir = create_scratch_folder(spark, "project")
    accessory_types = read_table(spark, data_dir, "accessory_types")
    export_dir = export_raw_folder(
        Location(spark, data_dir), work_dir / "plain", accessory_types
    )
    history = train(load_training_data(export_dir), work_dir / "model")
    return create_small_df(spark, history, EPOCH_RESULT_SCHEMA)


def train_from_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the processed photos using the grid backbone and return one row per epoch."""
    history = train(
        _load_photo_training_data(spark, data_dir, GRID),
        create_scratch_folder(spark, "model"),
    )
    return create_small_df(spark, history, EPOCH_RESULT_SCHEMA)


def finetune_grid_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the processed photos with the grid backbone frozen for 5 epochs and unfrozen for 15."""
    data = _load_photo_training_data(spark, data_dir, FINE_GRID)
    history = train(
        data, create_scratch_folder(spark, "model"), TrainingSettings(GridNetwork)
    )
    return create_small_df(spark, history, EPOCH_RESULT_SCHEMA)


def raw_files_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw data to a trained model and classify every accessory record."""
    work_dir = create_scratch_folder(spark, "project")
    accessory_types = read_table(spark, data_dir, "accessory_types")
    predictions = run_pipeline(
        Location(spark, data_dir),
        work_dir / "processed",
        work_dir / "model",
        accessory_types,
    )
    return predictions.select(
        "product_id",
        "article_type",
        "is_fallback",
        "split_name",
        "predicted",
        "confidence",
    )


def fit_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the two-layer head to the train rows' ResNet vectors and predict the validation rows."""
    return _fit_and_predict(
        _load_vector_training_data(spark, data_dir, "resnet"), TrainingSettings()
    )


def fit_norm_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the normalising head to the train rows' ViT vectors and predict the validation rows."""
    # With no hidden units to destabilise, a linear model tolerates a higher learning rate and needs fewer epochs.
    settings = TrainingSettings(NormHead, epochs=10, learning_rate=0.02)
    return _fit_and_predict(
        _load_vector_training_data(spark, data_dir, "vit"), settings
    )


def refit_output_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best ViT checkpoint's output layer on the current split and return one row per epoch."""
    base_model = best_checkpoint(read_table(spark, data_dir, "checkpoints"), "vit")
    scores = refit(
        base_model,
        _load_vector_training_data(spark, data_dir, "vit"),
        create_scratch_folder(spark, "model"),
    )
    history = [
        (n, train_score.loss, val_score.loss, val_score.accuracy)
        for n, (train_score, val_score) in enumerate(scores)
    ]
    return create_small_df(
        spark, history, "epoch int, train_loss double, val_loss double, val_acc double"
    )


def _load_vector_training_data(
    spark: SparkSession, data_dir: str, backbone: str
) -> TrainingData:
    split_rows, features = read_tables(spark, data_dir, "split_rows", "image_features")
    return TrainingData.from_vectors(
        split_rows, features, backbone, FEATURE_DIMS[backbone]
    )


def _load_photo_training_data(
    spark: SparkSession, data_dir: str, backbone: Backbone
) -> TrainingData:
    split_rows, files = read_tables(spark, data_dir, "split_rows", "processed_files")
    split_rows = split_rows.select("row_no", "split_name", "product_id", "article_type")
    return TrainingData.from_photos(split_rows, files, backbone)


def _fit_and_predict(data: TrainingData, settings: TrainingSettings) -> DataFrame:
    model = fit(
        data, create_scratch_folder(data.examples.sparkSession, "model"), settings
    )
    predictions = predict(filter_validation_rows(data.examples), model.head)
    return predictions.select(
        "row_no", "article_type", "is_fallback", "predicted", "confidence"
    )
