"""Command-line interface: ``python -m trinket <command> ...``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from trinket.functions.common import percent
from trinket.functions.paths import is_photo
from trinket.models.backbones import FINE_GRID, GRID, Backbone, onnx_backbone
from trinket.models.heads import GridNetwork, NormHead, TwoLayerHead
from trinket.models.preprocessing import RESNET_PREPROCESSING, VIT_PREPROCESSING
from trinket.operators.evaluation import predict_photos
from trinket.operators.features import select_raw_photos
from trinket.operators.statistics import summarize_dataset
from trinket.plans.export import export_files, export_raw_folder
from trinket.plans.preprocess import inspect_delivery, preprocess_folder
from trinket.plans.project import load_training_data, run_pipeline
from trinket.plans.stores import PhotoFeatureStore, publish_features
from trinket.plans.training import (
    ROWS_PER_SHARD,
    TrainingSettings,
    load_best_checkpoint,
    train,
)
from trinket.queries import all_queries
from trinket.reporting import log
from trinket.session import build_session
from trinket.sources.datasets import ProcessedDataset, RawDataset
from trinket.sources.run_logs import RunLogs
from trinket.sources.tables import publish_table
from trinket.storage.location import Location
from trinket.storage.versions import VersionedFolder
from trinket.vocabulary import ACCESSORY_TYPES, EPOCHS, SEED, TRAIN_RATIO, WARMUP_EPOCHS

# Feature dimension, preprocessing and head of the two pretrained networks: ResNet-152 and ViT-Base.
NETWORKS = {
    "resnet": (2048, RESNET_PREPROCESSING, TwoLayerHead),
    "vit": (768, VIT_PREPROCESSING, NormHead),
}

Options = argparse.Namespace


def verify(options: Options, raw: Location) -> int:
    """Check that a raw folder contains valid catalog exports and photos."""
    report = inspect_delivery(RawDataset.open(raw)).first()
    print(json.dumps(report.asDict(), indent=2))
    return 0 if report.structure_ok else 1


def preprocess(options: Options, raw: Location, processed: Location) -> None:
    """Build a train/validation dataset with metadata and statistics from a raw folder."""
    preprocess_folder(raw, processed, options.types, options.train_ratio, options.seed)
    summarize_dataset(ProcessedDataset.open(processed).statistics()).show(
        truncate=False
    )


def export(options: Options, processed: Location, output: Location) -> None:
    """Export a processed dataset as individual photo files and CSV metadata."""
    print(export_files(ProcessedDataset.open(processed), output))


def deliver(options: Options, raw: Location, output: Location) -> None:
    """Export a raw folder directly as individual photo files and CSV metadata per split."""
    print(
        export_raw_folder(raw, output, options.types, options.train_ratio, options.seed)
    )


def refresh(options: Options, raw: Location, store: Location) -> None:
    """Incrementally update the feature store with new and changed raw photos."""
    feature_store = PhotoFeatureStore(store, _backbone(raw.spark, options))
    feature_store.refresh(select_raw_photos(RawDataset.open(raw).files)).groupBy(
        "outcome"
    ).count().show()


def superseded(options: Options, output: Location) -> None:
    """List older versions in an output folder that the current version does not depend on."""
    for version in VersionedFolder(output).superseded():
        print(version)


def extract(options: Options, raw: Location, output: Location) -> None:
    """Write a feature vector for every raw photo."""
    publish_features(RawDataset.open(raw).files, _backbone(raw.spark, options), output)


def train_model(options: Options, processed: Location, model: Location) -> None:
    """Train a classifier on a processed or plain dataset, or resume an interrupted run."""
    data = load_training_data(processed, _backbone(processed.spark, options))
    logs = options.logs and RunLogs(Location(model.spark, options.logs))
    train(data, model, _settings(options), logs)


def predict(
    options: Options, model: Location, photos: Location, output: Location
) -> None:
    """Classify every photo under a folder with a trained model's best checkpoint."""
    checkpoint = load_best_checkpoint(model)
    photos_df = (
        RawDataset.open(photos)
        .files.filter(is_photo())
        .select("file_path", "file_bytes")
    )
    publish_table(
        predict_photos(photos_df, _backbone(model.spark, options), checkpoint), output
    )


def run(options: Options, raw: Location, processed: Location, model: Location) -> None:
    """Run the end-to-end pipeline: verify, preprocess, train and predict."""
    backbone = _backbone(raw.spark, options)
    predictions_df = run_pipeline(
        raw, processed, model, options.types, backbone, _settings(options)
    )
    num_correct = count_if(col("predicted") == col("article_type"))
    predictions_df.groupBy("split_name").agg(
        percent(num_correct, count("*")).alias("accuracy")
    ).show()


def query(options: Options, data: Location) -> None:
    """Run a named query on a folder of Parquet tables."""
    result_df: DataFrame = all_queries()[options.name](data.spark, data.path)
    if options.output:
        publish_table(result_df, Location(data.spark, options.output))
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    (
        seed_args,
        type_args,
        split_args,
        backbone_args,
        training_args,
        log_args,
        query_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    seed_args.add_argument("--seed", type=int, default=SEED)
    type_args.add_argument(
        "--types", nargs="+", default=ACCESSORY_TYPES, help="article types to keep"
    )
    split_args.add_argument("--train-ratio", type=float, default=TRAIN_RATIO)
    backbone_group = backbone_args.add_mutually_exclusive_group()
    backbone_group.add_argument(
        "--finetune", action="store_true", help="use the trainable grid backbone"
    )
    backbone_group.add_argument(
        "--onnx", help="file of a pretrained network; default: the grid backbone"
    )
    backbone_args.add_argument(
        "--network", choices=NETWORKS, default="resnet", help="its kind"
    )
    backbone_args.add_argument(
        "--width", type=int, help="its vector width, if not the usual one"
    )
    training_args.add_argument(
        "--epochs", type=int, default=EPOCHS, help="epochs of both phases"
    )
    training_args.add_argument("--warmup-epochs", type=int, default=WARMUP_EPOCHS)
    training_args.add_argument("--rows-per-shard", type=int, default=ROWS_PER_SHARD)
    log_args.add_argument(
        "--logs", help="data folder to record every output and epoch in"
    )
    query_args.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_args.add_argument(
        "--output", help="folder to publish the result to; default: show it"
    )

    parser = argparse.ArgumentParser(
        prog="trinket", description="Product photo jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument("--memory", help="JVM memory of a local session, such as 8g")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, folders: list[str], *parents: argparse.ArgumentParser
    ) -> None:
        subparser = subparsers.add_parser(name, help=job.__doc__, parents=parents)
        subparser.set_defaults(job=job, folders=folders)
        for folder in folders:
            subparser.add_argument(folder, help=f"{folder} folder")

    add_command("verify", verify, ["raw"])
    add_command(
        "preprocess", preprocess, ["raw", "processed"], type_args, split_args, seed_args
    )
    add_command("export", export, ["processed", "output"])
    add_command("deliver", deliver, ["raw", "output"], type_args, split_args, seed_args)
    add_command("superseded", superseded, ["output"])
    add_command("refresh", refresh, ["raw", "store"], backbone_args)
    add_command("extract", extract, ["raw", "output"], backbone_args)
    add_command(
        "train",
        train_model,
        ["processed", "model"],
        backbone_args,
        training_args,
        log_args,
        seed_args,
    )
    add_command("predict", predict, ["model", "photos", "output"], backbone_args)
    add_command(
        "run",
        run,
        ["raw", "processed", "model"],
        type_args,
        backbone_args,
        training_args,
        seed_args,
    )
    add_command("query", query, ["data"], query_args)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(options.master, memory=options.memory)
    folders = (Location(spark, getattr(options, name)) for name in options.folders)
    try:
        return options.job(options, *folders) or 0
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1


def _backbone(spark: SparkSession, options: Options) -> Backbone:
    if not options.onnx:
        return FINE_GRID if options.finetune else GRID
    feature_dim, preprocessing, _ = NETWORKS[options.network]
    feature_dim = options.width or feature_dim
    return onnx_backbone(
        spark, options.onnx, options.network, feature_dim, preprocessing
    )


def _settings(options: Options) -> TrainingSettings:
    head = GridNetwork if options.finetune else NETWORKS[options.network][-1]
    epochs = (options.epochs, options.warmup_epochs)
    return TrainingSettings(
        head, *epochs, seed=options.seed, rows_per_shard=options.rows_per_shard
    )
