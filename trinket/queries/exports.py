"""Queries on the raw CSV exports of the catalog."""

from pyspark.sql import DataFrame, SparkSession

from trinket.operators.catalog import count_records_by_stage
from trinket.plans.catalog import CatalogStore, load_exports, quarantine_rejects
from trinket.sources.catalog_csv import parse_catalog_records, column_types, csv_chunks
from trinket.sources.tables import read_published, read_table
from trinket.storage.scratch import create_scratch_folder


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records that match their file's header and have an id and a type, as raw strings."""
    output = create_scratch_folder(spark, "catalog")
    load_exports(_read_csv_chunks(spark, data_dir), output)
    return read_published(output).drop("other_columns")


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected on load and return them with their rejection reasons."""
    output = create_scratch_folder(spark, "quarantine")
    quarantine_rejects(_read_csv_chunks(spark, data_dir), output)
    return read_published(output).drop("record_text")


def catalog_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each preprocessing stage, as a dry run."""
    records = parse_catalog_records(_read_csv_chunks(spark, data_dir))
    return count_records_by_stage(
        records, read_table(spark, data_dir, "accessory_types")
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect schema drift between exports."""
    return column_types(_read_csv_chunks(spark, data_dir))


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exports into the catalog and return each row with its merge outcome."""
    store = CatalogStore(create_scratch_folder(spark, "catalog"))
    store.start_from(read_table(spark, data_dir, "styles"))
    store.merge(_read_csv_chunks(spark, data_dir))
    return store.read()


def _read_csv_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_chunks(read_table(spark, data_dir, "style_files"))
