"""Streaming ingestion of catalogue exports and photos.

Both jobs are stateless and append through Spark's file sink, which makes them exactly-once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, map_from_entries
from pyspark.sql.streaming import StreamingQuery

from trinket.operators import layout
from trinket.operators.catalog import TypeList, filter_by_types
from trinket.sources.catalog_csv import (
    EXPORT_COLUMNS,
    parse_catalog_records,
    csv_chunks,
    is_clean,
)
from trinket.sources.datasets import LAYOUT_PARTITION_COLUMNS, LAYOUT_SCHEMA
from trinket.storage.location import Location
from trinket.streaming.running import start
from trinket.vocabulary import ACCESSORY_TYPES


class CatalogIngest:
    """Cleans incoming catalogue exports and appends the accessory records to a table."""

    _SCHEMA = ", ".join(
        ["file_path string", "modified_at timestamp"]
        + [f"{name} string" for name in EXPORT_COLUMNS]
        + ["other_columns map<string, string>"]
    )

    def __init__(self, output: Location, types: TypeList = ACCESSORY_TYPES):
        self._output = output
        self._table = output / "accessories"
        self._types = types

    def start(
        self, style_files: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        records_df = parse_catalog_records(csv_chunks(style_files)).filter(is_clean())
        other_columns = map_from_entries("other_columns").alias("other_columns")
        accessories_df = filter_by_types(records_df, self._types).select(
            "file_path", "modified_at", *EXPORT_COLUMNS, other_columns
        )
        writer = accessories_df.writeStream.format("parquet").option(
            "path", self._table.path
        )
        return start(writer, self._output, interval)

    def read(self) -> DataFrame:
        return self._table.spark.read.schema(self._SCHEMA).parquet(self._table.path)

    def summary(self) -> DataFrame:
        """Return row, product and file counts and the latest modification time per article type."""
        return (
            self.read()
            .groupBy("article_type")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("product_id").alias("n_products"),
                count_distinct("file_path").alias("n_files"),
                F.max("modified_at").alias("last_modified_at"),
            )
        )


class PhotoLayout:
    """Copies each incoming raw photo to every split and category it is assigned to."""

    def __init__(self, output: Location, split_rows: DataFrame):
        self._output = output
        self._table = output / "images"
        self._split_rows = split_rows

    def start(
        self, image_files: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        copies_df = layout.copy_photos(
            layout.build_destination_paths(self._split_rows), image_files
        )
        writer = copies_df.writeStream.format("parquet").partitionBy(
            *LAYOUT_PARTITION_COLUMNS
        )
        return start(writer.option("path", self._table.path), self._output, interval)

    def read(self) -> DataFrame:
        return self._table.spark.read.schema(LAYOUT_SCHEMA).parquet(self._table.path)

    def summary(self) -> DataFrame:
        """Return counts of stored files, bytes and pending files per split and category."""
        return layout.count_copies_by_folder(self._split_rows, self.read())
