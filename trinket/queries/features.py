"""Queries that extract, validate and store feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, timestamp_seconds, unix_seconds

from trinket.models.backbones import GRID
from trinket.operators.features import (
    attach_vectors,
    count_vectors_by_status,
    select_processed_photos,
    select_raw_photos,
)
from trinket.operators.images import repartition_if_skewed
from trinket.plans.stores import FeatureStore, PhotoFeatureStore, publish_features
from trinket.queries.sql_parts import LATEST_VALID_VECTORS_CTE, VECTOR_STATUS_CTE
from trinket.sources.tables import read_published, read_table, read_tables
from trinket.storage.scratch import create_scratch_folder
from trinket.vocabulary import FEATURE_DIMS


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write grid backbone features for each product's raw photo to a table and read it back."""
    output = create_scratch_folder(spark, "features")
    publish_features(read_table(spark, data_dir, "image_files"), GRID, output)
    return read_published(output).select("product_id", "is_fallback", "features")


def refresh_photo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a store from processed photos, refresh it from raw photos and return outcomes."""
    processed, raw = read_tables(spark, data_dir, "processed_files", "image_files")
    store = PhotoFeatureStore(create_scratch_folder(spark, "features"), GRID)
    initial_ids = store.refresh(
        select_processed_photos(repartition_if_skewed(processed))
    ).select("product_id")
    outcomes = initial_ids.join(
        store.refresh(select_raw_photos(repartition_if_skewed(raw))),
        "product_id",
        "full",
    )
    return outcomes.fillna({"outcome": "absent"}).join(
        store.read(), "product_id", "left"
    )


def feature_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split row with its ResNet vector, or a zero vector and the fallback reason."""
    split_rows, features = read_tables(spark, data_dir, "split_rows", "image_features")
    split_rows = split_rows.select("row_no", "product_id")
    return attach_vectors(split_rows, features, "resnet", FEATURE_DIMS["resnet"])


FEATURE_FALLBACK_SQL = f"""
WITH {LATEST_VALID_VECTORS_CTE}
SELECT row_no, product_id, coalesce(v.features, [0::FLOAT FOR i IN range(128)]) AS features,
    v.features IS NULL AS is_fallback,
    CASE WHEN v.features IS NOT NULL THEN NULL
        WHEN product_id IN (SELECT product_id FROM judged WHERE backbone = 'resnet') THEN 'unsound'
        ELSE 'absent' END AS reason
FROM split_rows LEFT JOIN (FROM vectors WHERE backbone = 'resnet') v USING (product_id)
"""


def feature_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input vectors by status: valid, missing, wrong width or non-finite."""
    return count_vectors_by_status(read_table(spark, data_dir, "image_features"))


FEATURE_SHAPE_CHECK_SQL = f"""
WITH {VECTOR_STATUS_CTE}
SELECT backbone, verdict, count(*) AS n_rows, count(DISTINCT product_id) AS n_products
FROM judged GROUP BY ALL
"""


def feature_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and read a feature store, upserting recent vectors first so it is usable sooner."""
    features = read_table(spark, data_dir, "image_features")
    mean_timestamp = features.agg(avg(unix_seconds("extracted_at"))).first()[0] or 0
    is_recent = col("extracted_at") >= timestamp_seconds(lit(mean_timestamp))
    store = FeatureStore(create_scratch_folder(spark, "features"))
    store.merge(features.filter(is_recent))
    store.merge(features.filter(~is_recent))
    return store.read()


FEATURE_STORE_UPSERT_SQL = f"WITH {LATEST_VALID_VECTORS_CTE} SELECT * FROM vectors"
