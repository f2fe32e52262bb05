"""Export the accessory dataset as plain files for external tools.

The export folder holds ``<split>/<category>/<id>.jpg``, ``<split>_metadata.csv`` and the statistics.
The metadata has exactly the columns of the raw exports, under their original names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from trinket.operators import layout
from trinket.operators.catalog import TypeList
from trinket.operators.images import repartition_if_skewed
from trinket.operators.statistics import describe_dataset
from trinket.plans.preprocess import load_accessories, split_catalog
from trinket.reporting import log
from trinket.sources.catalog_csv import HEADER_TO_COLUMN, collect_header_names
from trinket.sources.datasets import ProcessedDataset, RawDataset
from trinket.sources.folders import write_files
from trinket.sources.split_csv import write_split_csv
from trinket.sources.statistics_json import write_statistics
from trinket.storage.location import Location
from trinket.storage.reruns import fingerprint
from trinket.storage.scratch import materialize
from trinket.storage.versions import VersionedFolder
from trinket.vocabulary import ACCESSORY_TYPES, SEED, TRAIN_RATIO


def export_raw_folder(
    raw_folder: Location,
    output: Location,
    types: TypeList = ACCESSORY_TYPES,
    train_ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> Location:
    """Filter and split a raw dataset as ``preprocess`` does, and publish it as plain files."""
    raw = RawDataset.open(raw_folder)
    accessories, load_counts = load_accessories(raw, types)
    log.info("Of %d records, %d loaded and %d left after cleaning", *load_counts)
    metadata = materialize(split_catalog(accessories, train_ratio, seed), "metadata")
    photos = layout.copy_photos(
        layout.build_destination_paths(metadata), repartition_if_skewed(raw.files)
    )
    return _publish(metadata, collect_header_names(raw.headers), photos, output)


def export_files(dataset: ProcessedDataset, output: Location) -> Location:
    """Publish a processed dataset as plain files and return the export folder."""
    return _publish(dataset.metadata(), dataset.header(), dataset.images(), output)


def _publish(
    metadata: DataFrame, header: Sequence[str], photos: DataFrame, output: Location
) -> Location:
    def resolve_column(name: str) -> Column:
        if name not in HEADER_TO_COLUMN and "other_columns" in metadata.columns:
            return col("other_columns")[name]
        return col(HEADER_TO_COLUMN.get(name, name))

    def write_version(version: Location) -> None:
        log.info("Exported %d photos to %s", write_files(photos, version), version)
        csv_columns = (
            resolve_column(name).alias(f"c{index}") for index, name in enumerate(header)
        )
        write_split_csv(metadata.select("split_name", *csv_columns), version, header)
        write_statistics(describe_dataset(metadata, photos), version / "statistics")

    photo_hashes = photos.select("file_path", xxhash64("file_bytes"))
    input_fingerprint = fingerprint(metadata, photo_hashes, settings=header)
    return VersionedFolder(output).publish_once(input_fingerprint, write_version)
