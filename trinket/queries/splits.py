"""Queries that create, audit, label and batch the train/validation split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, zeroifnull

from trinket.operators import batching, labels, split
from trinket.queries.catalog import filter_accessories
from trinket.queries.sql_parts import ACCESSORIES_CTE, LABEL_DICTIONARY_CTE, cleaned
from trinket.scaling.joins import SmallTable
from trinket.sources.split_csv import publish_split_csv, read_split_csv
from trinket.sources.tables import read_table
from trinket.storage.scratch import create_scratch_folder
from trinket.vocabulary import TRAIN


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the accessories, exactly stratified by article type."""
    accessories = filter_accessories(spark, data_dir).select(
        "product_id", "article_type"
    )
    return split.split_stratified(accessories)


def split_metadata_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the split as CSV, read it back, and aggregate the result by split and article type."""
    split_rows = _split_rows(spark, data_dir)
    output_dir = create_scratch_folder(spark, "metadata")
    publish_split_csv(split_rows, output_dir)
    return (
        read_split_csv(output_dir, split_rows.schema)
        .groupBy("split_name", "article_type")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("product_id").alias("n_products"),
            count("base_colour").alias("with_colour"),
            count("season").alias("with_season"),
            zeroifnull(F.sum(length("display_name"))).alias("name_chars"),
        )
    )


SPLIT_METADATA_ROUNDTRIP_SQL = f"""
SELECT split_name, article_type, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
    count(base_colour) AS with_colour, count(season) AS with_season,
    coalesce(sum(length(display_name)), 0)::BIGINT AS name_chars
FROM (SELECT * REPLACE ({cleaned("base_colour", "season", "display_name")}) FROM split_rows)
GROUP BY ALL
"""


def split_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are leaked, unassigned, stale or miscounted in the stored split."""
    return split.find_split_violations(
        filter_accessories(spark, data_dir), _split_rows(spark, data_dir)
    )


SPLIT_INVARIANTS_SQL = f"""
WITH {ACCESSORIES_CTE},
listed AS (SELECT product_id, count(*) AS c FROM accessories GROUP BY ALL),
assigned AS (
    SELECT product_id, count(*) FILTER (split_name = 'train') AS t,
        count(*) FILTER (split_name = 'val') AS v
    FROM split_rows GROUP BY ALL)
SELECT product_id, coalesce(c, 0) AS catalog_rows, coalesce(t, 0) AS train_rows,
    coalesce(v, 0) AS val_rows,
    CASE WHEN t > 0 AND v > 0 THEN 'leaked' WHEN t IS NULL THEN 'unassigned'
        WHEN c IS NULL THEN 'stale' WHEN t + v <> c THEN 'miscounted' END AS fault
FROM listed FULL JOIN assigned USING (product_id) WHERE fault IS NOT NULL
"""


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected validation row counts per article type in the stored split."""
    return split.measure_balance(_split_rows(spark, data_dir))


SPLIT_BALANCE_SQL = """
SELECT article_type, c - v AS train_rows, v AS val_rows, 100 * v / c AS val_pct,
    c * sum(v) OVER () / sum(c) OVER () AS expected_val,
    abs(v * sum(c) OVER () - c * sum(v) OVER ()) <= sum(c) OVER () AS is_balanced
FROM (
    SELECT article_type, count(*) AS c, count(*) FILTER (split_name = 'val') AS v
    FROM split_rows GROUP BY ALL)
"""


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the train split's article types to zero-based class indices in sorted order."""
    return labels.build_label_dictionary(_split_rows(spark, data_dir))


LABEL_DICTIONARY_SQL = f"WITH {LABEL_DICTIONARY_CTE} SELECT * FROM dictionary"


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the class index from the train label dictionary to every row of both splits."""
    split_rows = _split_rows(spark, data_dir).select(
        "row_no", "split_name", "product_id", "article_type"
    )
    return labels.label_split(split_rows)


LABEL_ENCODE_SQL = f"""
WITH {LABEL_DICTIONARY_CTE}
SELECT row_no, split_name, product_id, article_type, label_idx
FROM split_rows LEFT JOIN dictionary USING (article_type)
"""


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category name and per-split row counts for each class index."""
    split_rows = _split_rows(spark, data_dir)
    dictionary = SmallTable(labels.build_label_dictionary(split_rows))
    counts = (
        labels.encode_labels(split_rows, dictionary)
        .groupBy("label_idx")
        .agg(*split.split_count_aggregates())
    )
    decoded = labels.decode_labels(counts, dictionary, "label_idx", "category")
    return decoded.select("label_idx", "category", "train_rows", "val_rows")


LABEL_DECODE_SQL = f"""
WITH {LABEL_DICTIONARY_CTE}
SELECT label_idx, d.article_type AS category, count(*) FILTER (split_name = 'train') AS train_rows,
    count(*) FILTER (split_name = 'val') AS val_rows
FROM split_rows LEFT JOIN dictionary d USING (article_type) GROUP BY ALL
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag article types found in only one split, or indexed differently by per-split dictionaries."""
    return labels.compare_dictionaries(_split_rows(spark, data_dir))


UNSEEN_CATEGORIES_SQL = """
WITH numbered AS (
    SELECT split_name, article_type, count(*) AS n,
        (row_number() OVER (PARTITION BY split_name ORDER BY article_type) - 1)::INT AS idx
    FROM split_rows GROUP BY split_name, article_type)
SELECT article_type, t.idx AS train_idx, v.idx AS val_idx, coalesce(v.n, 0) AS val_rows,
    CASE WHEN t.idx IS NULL THEN 'val_only' WHEN v.idx IS NULL THEN 'train_only'
        WHEN t.idx <> v.idx THEN 'shifted' ELSE 'same' END AS finding
FROM (FROM numbered WHERE split_name = 'train') t
FULL JOIN (FROM numbered WHERE split_name = 'val') v USING (article_type)
"""


def batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each split's rows to batches of 32 in metadata order."""
    return batching.assign_batches(
        _split_rows(spark, data_dir).select("row_no", "split_name")
    )


BATCH_ASSIGN_SQL = """
SELECT row_no, split_name, place // 32 AS batch_no, (place % 32)::INT AS slot,
    (count(*) OVER (PARTITION BY split_name, place // 32))::INT AS batch_rows,
    (count(*) OVER (PARTITION BY split_name) + 31) // 32 AS batch_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY split_name ORDER BY row_no) - 1 AS place
    FROM split_rows)
"""


def epoch_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshuffle the train rows for each of 20 epochs and return each row's position and batch."""
    return batching.shuffle_epochs(
        _split_rows(spark, data_dir).filter(col("split_name") == TRAIN)
    )


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "split_rows")
