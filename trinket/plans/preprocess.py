"""The main job: turn a raw dataset into train/validation splits with metadata and statistics."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    map_from_entries,
    struct,
)

from trinket.functions import paths
from trinket.functions.common import sum_if
from trinket.operators import layout
from trinket.operators.catalog import TypeList, filter_by_types
from trinket.operators.split import split_stratified
from trinket.operators.statistics import describe_dataset
from trinket.plans.catalog import LoadCounts, clean_records
from trinket.reporting import log
from trinket.scaling.joins import join_lookup
from trinket.sources.catalog_csv import (
    HEADER_TO_COLUMN,
    EXPORT_COLUMNS,
    has_required_headers,
    collect_header_names,
)
from trinket.sources.datasets import ProcessedDataset, RawDataset
from trinket.storage.location import Location
from trinket.storage.reruns import fingerprint
from trinket.storage.scratch import materialize
from trinket.storage.versions import VersionedFolder
from trinket.vocabulary import ACCESSORY_TYPES, SEED, SPLITS, TRAIN, TRAIN_RATIO, VAL


class CopyCounts(NamedTuple):
    """Counts of a split's rows with and without a photo."""

    copied: int = 0
    missing: int = 0


class PreprocessCounts(NamedTuple):
    """Record counts at each preprocessing stage."""

    records: int
    loaded: int
    cleaned: int
    accessories: int
    train: int
    val: int


def inspect_delivery(raw: RawDataset) -> DataFrame:
    """Return one row with a raw dataset's CSV and photo counts and a ``structure_ok`` flag."""
    export_counts = raw.headers.agg(
        struct(
            count("*").alias("csv_files"),
            count_if(~has_required_headers()).alias("unusable_csv_files"),
        )
    )
    is_top_level_photo = paths.is_photo() & ~paths.strip_top_folder().contains("/")
    photo_counts = raw.files.filter(
        col("file_path").startswith(f"{paths.RAW_FOLDER}/")
    ).agg(
        count_distinct(paths.path_segment(2)).alias("image_entries"),
        count_if(is_top_level_photo).alias("jpg_files"),
        count_if(is_top_level_photo & (col("size_bytes") == 0)).alias(
            "empty_jpg_files"
        ),
    )
    counts = photo_counts.withColumn("exports", export_counts.scalar()).select(
        "exports.*", *photo_counts.columns
    )
    has_valid_export = col("csv_files") > col("unusable_csv_files")
    return counts.withColumn("structure_ok", has_valid_export & (col("jpg_files") > 0))


def preprocess_folder(
    raw_folder: Location,
    output: Location,
    types: TypeList = ACCESSORY_TYPES,
    train_ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> PreprocessCounts:
    """Run ``preprocess`` on the dataset in ``raw_folder``."""
    return preprocess(RawDataset.open(raw_folder), output, types, train_ratio, seed)


def preprocess(
    raw: RawDataset,
    output: Location,
    types: TypeList = ACCESSORY_TYPES,
    train_ratio: float = TRAIN_RATIO,
    seed: int = SEED,
) -> PreprocessCounts:
    """Load and clean the exports, filter them by ``types``, and run ``publish_dataset``."""
    accessories, load_counts = load_accessories(raw, types)
    copy_counts = publish_dataset(
        accessories,
        raw.files,
        output,
        train_ratio,
        seed,
        collect_header_names(raw.headers),
    )
    n_train = sum(copy_counts[TRAIN])
    n_val = sum(copy_counts[VAL])
    counts = PreprocessCounts(
        *load_counts, accessories=n_train + n_val, train=n_train, val=n_val
    )
    log.info(
        "%d records: %d loaded, %d cleaned, %d accessories, %d train, %d val", *counts
    )
    return counts


def load_accessories(raw: RawDataset, types: TypeList) -> tuple[DataFrame, LoadCounts]:
    """Load valid records of the given types, materialized so the CSV is parsed only once."""
    observation = Observation()
    filtered = filter_by_types(clean_records(raw.chunks, observation), types)
    accessories = materialize(
        filtered.select(*EXPORT_COLUMNS, "other_columns"), "accessories"
    )
    return accessories, LoadCounts(**observation.get)


def split_catalog(
    catalog: DataFrame, train_ratio: float, seed: int, report_to: Location | None = None
) -> DataFrame:
    """Build the dataset metadata by assigning a ``split_name`` to every catalog row."""
    split_df = split_stratified(catalog, train_ratio, seed, report_to=report_to).drop(
        "train_quota"
    )
    if "other_columns" in split_df.columns:
        return split_df.withColumn("other_columns", map_from_entries("other_columns"))
    return split_df


def publish_dataset(
    catalog: DataFrame,
    files: DataFrame,
    output: Location,
    train_ratio: float = TRAIN_RATIO,
    seed: int = SEED,
    header: Sequence[str] | None = None,
) -> dict[str, CopyCounts]:
    """Split a cleaned catalog and publish its metadata, photos and statistics as one dataset.

    Rows without a photo stay in the metadata. Rerunning on the same inputs writes nothing, and an
    interrupted run resumes with the missing output. ``header`` names the columns for later export.
    """
    column_to_header = {column: name for name, column in HEADER_TO_COLUMN.items()}
    header = header or [
        column_to_header.get(column, column) for column in catalog.columns
    ]

    def write_version(version: Location) -> None:
        dataset = ProcessedDataset(version)
        split_df = split_catalog(
            catalog, train_ratio, seed, dataset.reports / "single_row_types"
        )
        dataset.write_metadata(split_df, header)
        metadata = dataset.metadata()
        dest_paths = layout.build_destination_paths(metadata)
        if dataset.has_images():
            dest_paths = dest_paths.join(dataset.images(), "file_path", "left_anti")
        dataset.add_images(layout.copy_photos(dest_paths, files, gather=True))
        dataset.write_statistics(describe_dataset(metadata, dataset.images()))

    # The fingerprint excludes photo bytes, so only reruns incur the cost of comparing them.
    def is_valid_version(version: Location) -> bool:
        dataset = ProcessedDataset(version)
        return not dataset.has_images() or layout.copies_match_source(
            dataset.images(), files
        )

    input_fingerprint = fingerprint(
        catalog, files.drop("file_bytes"), settings=(train_ratio, seed, header)
    )
    version = VersionedFolder(output).publish_once(
        input_fingerprint, write_version, is_valid_version
    )

    metadata = ProcessedDataset(version).metadata()
    copy_counts = dict.fromkeys(SPLITS, CopyCounts())
    for row in layout.count_copies(metadata, files).take(len(SPLITS)):
        copy_counts[row.split_name] = CopyCounts(row.copied, row.missing)
        log.info(
            "%s: %d photos copied, %d missing", row.split_name, row.copied, row.missing
        )
    return copy_counts


def build_manifest(dataset: ProcessedDataset) -> DataFrame:
    """Return each metadata row with its ``dest_path``, photo digest and modification time."""
    metadata = dataset.metadata().select(
        "product_id",
        "article_type",
        "split_name",
        paths.category_dir().alias("category_dir"),
        paths.processed_path().alias("dest_path"),
    )
    stored = layout.with_digests(dataset.images()).select(
        col("file_path").alias("dest_path"), "image_sha256", "modified_at"
    )
    is_copied = col("image_sha256").isNotNull().alias("copied")
    joined = join_lookup(metadata, stored, ["dest_path"])
    return joined.select(*metadata.columns, is_copied, "image_sha256", "modified_at")


def count_by_type(dataset: ProcessedDataset) -> DataFrame:
    """Count each article type's rows per split, and its rows with and without a stored photo."""
    grouped = dataset.metadata().groupBy(
        "article_type", "split_name", paths.processed_path().alias("file_path")
    )
    stored = dataset.images().select("file_path", "size_bytes")
    conditions = {
        "train_rows": col("split_name") == TRAIN,
        "val_rows": col("split_name") == VAL,
        "copied": col("size_bytes").isNotNull(),
        "missing": col("size_bytes").isNull(),
    }
    aggregates = [
        sum_if(condition, "count").alias(name) for name, condition in conditions.items()
    ]
    return (
        grouped.count()
        .join(stored, "file_path", "left")
        .groupBy("article_type")
        .agg(*aggregates)
    )
