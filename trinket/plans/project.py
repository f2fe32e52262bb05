"""End-to-end pipeline from a raw folder to a trained model and its predictions."""

from pyspark.sql import DataFrame

from trinket.models.backbones import GRID, Backbone
from trinket.operators.batching import assign_row_numbers
from trinket.operators.catalog import TypeList
from trinket.operators.scoring import predict
from trinket.plans.preprocess import inspect_delivery, preprocess
from trinket.plans.training import (
    TrainingData,
    TrainingSettings,
    load_best_checkpoint,
    train,
)
from trinket.sources.datasets import RawDataset, open_split_dataset
from trinket.storage.location import Location
from trinket.storage.scratch import checkpoint
from trinket.vocabulary import ACCESSORY_TYPES


def load_training_data(
    processed_folder: Location, backbone: Backbone = GRID
) -> TrainingData:
    """Load examples from the metadata and photos of a processed dataset or plain-file export."""
    dataset = open_split_dataset(processed_folder)
    metadata = assign_row_numbers(
        dataset.metadata().select("split_name", "product_id", "article_type")
    )
    return TrainingData.from_photos(checkpoint(metadata), dataset.images(), backbone)


def run_pipeline(
    raw_folder: Location,
    processed_folder: Location,
    checkpoint_folder: Location,
    types: TypeList = ACCESSORY_TYPES,
    backbone: Backbone = GRID,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Validate, preprocess and train, then score every record with the reloaded best checkpoint."""
    raw = RawDataset.open(raw_folder)
    raw_summary = inspect_delivery(raw).first()
    if not raw_summary.structure_ok:
        raise ValueError(
            f"{raw_folder} lacks usable exports or photos: {raw_summary.asDict()}"
        )

    preprocess(raw, processed_folder, types, seed=settings.seed)
    data = load_training_data(processed_folder, backbone)
    train(data, checkpoint_folder, settings)
    return predict(data.examples, load_best_checkpoint(checkpoint_folder).head)
