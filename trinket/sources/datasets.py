"""Dataset layouts shared between jobs: raw, processed and plain (CSV and JPEG files)."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trinket.functions.paths import RAW_FOLDER, is_split_photo
from trinket.sources.catalog_csv import (
    csv_chunks,
    parse_csv_headers,
    parse_values_by_header,
)
from trinket.sources.csv_parts import MAX_PART_BYTES, read_csv_parts
from trinket.sources.folders import list_folder, with_contents
from trinket.sources.split_csv import metadata_path
from trinket.sources.statistics_json import read_statistics, write_statistics
from trinket.sources.tables import (
    FILE_SCHEMA,
    SCHEMAS,
    create_small_df,
    read_with_schema,
    read_table,
    write_with_schema,
)
from trinket.storage.location import Location
from trinket.storage.reruns import create_append_writer
from trinket.storage.versions import VersionedFolder
from trinket.vocabulary import SPLITS, TRAIN

# ``folder`` equals ``category_dir`` unless that is not a valid directory name.
LAYOUT_PARTITION_COLUMNS = ("split_name", "folder")
LAYOUT_SCHEMA = f"{FILE_SCHEMA}, category_dir string, split_name string, folder string"

_PACKED_TABLES = ("style_files", "image_files")


@dataclass(frozen=True)
class RawDataset:
    """Raw input data: CSV headers, CSV record chunks and all remaining files."""

    headers: DataFrame
    chunks: DataFrame
    files: DataFrame

    @classmethod
    def of(cls, style_files: DataFrame, image_files: DataFrame) -> RawDataset:
        return cls(parse_csv_headers(style_files), csv_chunks(style_files), image_files)

    @classmethod
    def open(cls, folder: Location) -> RawDataset:
        """Read a raw dataset directory, treating missing inputs as empty.

        It contains either individual ``*.csv`` and ``images/<id>.jpg`` files, or the same data in
        the ``style_files`` and ``image_files`` tables, which scale better to many files.
        """
        if any(_has_table(folder, name) for name in _PACKED_TABLES):
            return cls.of(
                *(_read_table_or_empty(folder, name) for name in _PACKED_TABLES)
            )

        listing = list_folder(folder)
        path = col("file_path")
        is_export = path.endswith(".csv") & ~path.startswith(f"{RAW_FOLDER}/")
        exports = read_csv_parts(listing.filter(is_export), folder)
        return cls.of(exports, with_contents(listing.filter(~is_export), folder))


class ProcessedDataset:
    """One version of a processed dataset: split metadata, partitioned images and statistics.

    Images are stored as Parquet rows partitioned by split and category, because one file per image
    would cause a small files problem at scale.
    """

    def __init__(self, version: Location):
        self.reports = version / "reports"
        self._header = version / "header.json"
        self._metadata = version / "metadata"
        self._images = version / "images"
        self._statistics = version / "statistics"

    @classmethod
    def open(cls, folder: Location) -> ProcessedDataset:
        """Open the latest published version."""
        return cls(VersionedFolder(folder).current())

    def metadata(self) -> DataFrame:
        return read_with_schema(self._metadata)

    def header(self) -> list[str]:
        """Return the catalog's original column names from the CSV exports."""
        return json.loads(self._header.read_bytes())

    def has_images(self) -> bool:
        return self._images.exists()

    def images(self) -> DataFrame:
        return self._images.spark.read.schema(LAYOUT_SCHEMA).parquet(self._images.path)

    def statistics(self) -> DataFrame:
        return read_statistics(self._statistics)

    def write_metadata(self, split_rows: DataFrame, header: Sequence[str]) -> None:
        # Rebalance into evenly sized files to avoid task skew in downstream reads.
        write_with_schema(split_rows.hint("rebalance"), self._metadata, ["split_name"])
        if not self._header.exists():
            self._header.write_bytes(json.dumps(header).encode())

    def add_images(self, files: DataFrame) -> None:
        create_append_writer(files).parquet(
            self._images.path, partitionBy=list(LAYOUT_PARTITION_COLUMNS)
        )

    def write_statistics(self, statistics: DataFrame) -> None:
        write_statistics(statistics, self._statistics)


class PlainDataset:
    """A directory of ``<split>_metadata.csv`` and ``<split>/<category>/<id>.jpg`` from any tool."""

    def __init__(self, folder: Location):
        self._folder = folder

    def records(self) -> DataFrame:
        """Return each record's ``split_name`` and a ``values`` map keyed by header name."""
        split_dfs = (
            parse_values_by_header(csv_chunks(text_df)).select(
                lit(name).alias("split_name"), "values"
            )
            for name in SPLITS
            for text_df in self._csv_texts(metadata_path(self._folder, name))
        )
        return reduce(DataFrame.union, split_dfs)

    def metadata(self) -> DataFrame:
        """Add ``product_id`` and ``article_type`` to ``records``, dropping rows missing either."""
        required_columns = {
            "product_id": col("values.id"),
            "article_type": col("values.articleType"),
        }
        return (
            self.records()
            .withColumns(required_columns)
            .dropna(subset=list(required_columns))
        )

    def images(self) -> DataFrame:
        return with_contents(self._listing.filter(is_split_photo()), self._folder)

    def _csv_texts(self, metadata: Location) -> Iterator[DataFrame]:
        """Read a split's large ``*.csv`` files in record-aligned parts and other files whole."""
        files = self._folder.spark.read.text(metadata.path, wholetext=True).select(
            col("_metadata.file_name").alias("file_path"),
            col("_metadata.file_modification_time").alias("modified_at"),
            col("_metadata.file_size").alias("size_bytes"),
            col("value").alias("csv_text"),
        )
        is_large = col("file_path").endswith(".csv") & (
            col("size_bytes") > MAX_PART_BYTES
        )
        yield files.filter(~is_large)
        if metadata.size() > MAX_PART_BYTES:
            is_split_metadata = col("file_path").rlike(
                rf"\A\Q{metadata.name}\E(?:/[^/_.][^/]*)?\z"
            )
            yield read_csv_parts(
                self._listing.filter(is_split_metadata & is_large), self._folder
            )

    @cached_property
    def _listing(self) -> DataFrame:
        return list_folder(self._folder)


def open_split_dataset(folder: Location) -> ProcessedDataset | PlainDataset:
    """Open a dataset of per-split metadata and images, detecting a plain or processed layout."""
    if metadata_path(folder, TRAIN).exists():
        return PlainDataset(folder)
    version = VersionedFolder(folder).current()
    is_plain = metadata_path(version, TRAIN).exists()
    return PlainDataset(version) if is_plain else ProcessedDataset(version)


def _has_table(folder: Location, name: str) -> bool:
    return (folder / f"{name}.parquet").exists()


def _read_table_or_empty(folder: Location, name: str) -> DataFrame:
    if _has_table(folder, name):
        return read_table(folder.spark, folder.path, name)
    return create_small_df(folder.spark, [], SCHEMAS[name])
