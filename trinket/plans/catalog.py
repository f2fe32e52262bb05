"""Jobs that load CSV exports into catalog tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, map_from_entries, struct

from trinket.operators.catalog import clean_catalog
from trinket.reporting import log
from trinket.sources.catalog_csv import (
    EXPORT_COLUMNS,
    parse_catalog_records,
    is_clean,
    is_well_formed,
)
from trinket.sources.keyed_table import KeyedTable
from trinket.sources.tables import publish_table
from trinket.storage.location import Location

# Lineage columns, in the order they are compared to determine the latest record.
_ORIGIN_COLUMNS = ("modified_at", "file_path", "record_no")
_ORIGIN_TYPE = "struct<modified_at: timestamp, file_path: string, record_no: bigint>"


class LoadCounts(NamedTuple):
    """Counts of all records, those matching their header, and those also having an ID and type."""

    records: int
    loaded: int
    cleaned: int


def clean_records(chunks: DataFrame, observation: Observation) -> DataFrame:
    """Return valid records. The first action fills ``observation`` with ``LoadCounts`` metrics."""
    observed = parse_catalog_records(chunks).observe(
        observation,
        count("*").alias("records"),
        count_if(is_well_formed()).alias("loaded"),
        count_if(is_clean()).alias("cleaned"),
    )
    return observed.filter(is_clean())


def load_exports(chunks: DataFrame, output: Location) -> LoadCounts:
    """Publish the valid records from all exports as one table."""
    observation = Observation()
    other_columns = map_from_entries("other_columns").alias("other_columns")
    records = clean_records(chunks, observation)
    publish_table(records.select("file_path", *EXPORT_COLUMNS, other_columns), output)
    counts = LoadCounts(**observation.get)
    log.info("Of %d records, %d loaded and %d left after cleaning", *counts)
    return counts


def quarantine_rejects(chunks: DataFrame, output: Location) -> None:
    """Publish rejected records with their raw text and rejection reason so they can be fixed."""
    rejects = parse_catalog_records(chunks).filter(~is_clean())
    columns = ("file_path", "record_no", "field_count", "reason", "record_text")
    publish_table(rejects.select(*columns), output)


class CatalogStore:
    """A catalog table that upserts exports by product ID, keeping the latest record.

    Each merged row records its origin, so merge order does not matter. Its ``outcome`` indicates
    whether it was inserted or replaced existing rows. Initially loaded rows are marked ``kept``.
    """

    def __init__(self, folder: Location):
        self._table = KeyedTable(folder, ["product_id"], repeated_keys=True)

    def start_from(self, catalog: DataFrame) -> None:
        """Initialize a new store with the valid rows of a catalog, including duplicates."""
        if self._table.exists():
            raise FileExistsError("the catalogue store has been started before")
        audit_columns = {"outcome": lit("kept"), "origin": lit(None).cast(_ORIGIN_TYPE)}
        self._table.upsert(clean_catalog(catalog).withColumns(audit_columns))

    def merge(self, chunks: DataFrame) -> None:
        """Upsert each product's latest incoming record, replacing all its stored rows if newer."""
        stored = self._table.read()
        value_columns = stored.drop("product_id", "outcome", "origin").columns
        latest_records = (
            parse_catalog_records(chunks)
            .filter(is_clean())
            .groupBy("product_id")
            .agg(
                F.max(
                    struct(struct(*_ORIGIN_COLUMNS).alias("origin"), *value_columns)
                ).alias("record")
            )
            .select("product_id", "record.*")
        )
        stored_origins = stored.groupBy("product_id").agg(
            F.max("origin").alias("stored_origin"), lit("replaced").alias("outcome")
        )
        is_newer = col("stored_origin").isNull() | (
            col("origin") > col("stored_origin")
        )
        changes = latest_records.join(stored_origins, "product_id", "left").filter(
            is_newer
        )
        self._table.upsert(
            changes.fillna({"outcome": "inserted"}).select(stored.columns)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("origin")
