"""Queries that validate the raw dataset, build the processed dataset and compute its statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_entries, sort_array

from trinket.functions.paths import processed_path
from trinket.operators.layout import with_digests
from trinket.operators.statistics import describe_dataset, summarize_dataset
from trinket.plans import preprocess
from trinket.plans.export import export_raw_folder
from trinket.queries.catalog import filter_accessories
from trinket.queries.sql_parts import MISSING_MARKERS_SQL_LIST
from trinket.scaling.joins import join_lookup
from trinket.sources.datasets import PlainDataset, ProcessedDataset, RawDataset
from trinket.sources.statistics_json import read_statistics, write_statistics
from trinket.sources.tables import read_table, read_tables
from trinket.storage.location import Location
from trinket.storage.scratch import checkpoint, create_scratch_folder


def verify_raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row indicating whether the raw dataset has usable exports and photos."""
    return preprocess.inspect_delivery(RawDataset.open(Location(spark, data_dir)))


def preprocess_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job and count the output rows and photos per article type."""
    output = create_scratch_folder(spark, "processed")
    types = read_table(spark, data_dir, "accessory_types")
    preprocess.preprocess_folder(Location(spark, data_dir), output, types)
    return preprocess.count_by_type(ProcessedDataset.open(output))


def organize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the loaded catalog, publish it with its photos and return the manifest."""
    output = create_scratch_folder(spark, "processed")
    files = read_table(spark, data_dir, "image_files")
    preprocess.publish_dataset(filter_accessories(spark, data_dir), files, output)
    return preprocess.build_manifest(ProcessedDataset.open(output))


def export_processed_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accessories as plain CSV and photo files, then read the records back."""
    types = read_table(spark, data_dir, "accessory_types")
    output = create_scratch_folder(spark, "plain")
    dataset = PlainDataset(export_raw_folder(Location(spark, data_dir), output, types))
    records = checkpoint(dataset.metadata().withColumn("file_path", processed_path()))
    digests = with_digests(dataset.images()).select("file_path", "image_sha256")
    fields = sort_array(map_entries("values"))
    return join_lookup(records, digests, ["file_path"]).select(
        "product_id",
        "article_type",
        "split_name",
        fields["key"].alias("column_names"),
        fields["value"].alias("field_values"),
        "image_sha256",
    )


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored split's statistics as JSON and read them back."""
    output = create_scratch_folder(spark, "statistics") / "statistics"
    write_statistics(_statistics(spark, data_dir), output)
    return read_statistics(output)


DATASET_STATISTICS_SQL = f"""
WITH train AS (
    SELECT article_type AS categories, base_colour AS color_distribution,
        season AS season_distribution
    FROM split_rows WHERE split_name = 'train'),
images AS (
    SELECT count(*) FILTER (file_path LIKE 'train/%.jpg') AS train_images,
        count(*) FILTER (file_path LIKE 'val/%.jpg') AS val_images,
        train_images + val_images AS total_images
    FROM processed_files)
SELECT 'images' AS section, item, n FROM (UNPIVOT images ON * INTO NAME item VALUE n)
UNION ALL
SELECT section, item, count(*) AS n FROM (UNPIVOT train ON * INTO NAME section VALUE item)
WHERE item NOT IN {MISSING_MARKERS_SQL_LIST} GROUP BY section, item
QUALIFY section <> 'color_distribution'
    OR row_number() OVER (PARTITION BY section ORDER BY n DESC, item) <= 10
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored split: image counts, category count and the five largest categories."""
    return summarize_dataset(_statistics(spark, data_dir))


DATASET_SUMMARY_SQL = f"""
WITH report AS ({DATASET_STATISTICS_SQL})
SELECT 'totals' AS section, item, n FROM report r WHERE r.section = 'images'
UNION ALL
SELECT 'totals', 'categories', count(*) FROM report WHERE section = 'categories'
UNION ALL
(SELECT 'top_categories', item, n FROM report WHERE section = 'categories'
 ORDER BY n DESC, item LIMIT 5)
"""


def _statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_dataset(
        *read_tables(spark, data_dir, "split_rows", "processed_files")
    )
