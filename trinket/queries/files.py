"""Queries on the file listings of the raw and processed photo directories."""

from pyspark.sql import DataFrame, SparkSession

from trinket.operators import layout
from trinket.operators.batching import sample_one_per_group
from trinket.plans.stores import PhotoStore
from trinket.queries.catalog import filter_accessories
from trinket.queries.sql_parts import (
    ACCESSORIES_CTE,
    CATALOG_CTE,
    MISSING_MARKERS_SQL_LIST,
    EXPECTED_FILES_CTE,
)
from trinket.sources.tables import read_table, read_tables
from trinket.storage.scratch import create_scratch_folder
from trinket.vocabulary import VAL


def image_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all raw photos with the product id parsed from each path."""
    return layout.list_photos(read_table(spark, data_dir, "image_files"))


IMAGE_LISTING_SQL = """
SELECT file_path, coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder,
    left(string_split(file_path, '/')[-1], -4) AS product_id, size_bytes, modified_at
FROM image_files WHERE file_path LIKE '%.jpg'
"""


def image_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accessory row has a raw photo."""
    accessories = filter_accessories(spark, data_dir).select(
        "product_id", "article_type"
    )
    return layout.check_presence(
        accessories, read_table(spark, data_dir, "image_files")
    )


IMAGE_PRESENCE_SQL = f"""
WITH {ACCESSORIES_CTE}
SELECT product_id, article_type, 'images/' || product_id || '.jpg' AS source_path,
    file_path IS NOT NULL AS is_present, size_bytes
FROM accessories LEFT JOIN image_files ON file_path = 'images/' || product_id || '.jpg'
"""


def orphan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw files that no valid catalog row references, with the reason for each."""
    return layout.find_orphans(*read_tables(spark, data_dir, "styles", "image_files"))


ORPHAN_IMAGES_SQL = f"""
WITH {CATALOG_CTE}
SELECT file_path, size_bytes,
    CASE WHEN NOT regexp_full_match(file_path, 'images/[^/]+[.]jpg') THEN 'odd_path'
        WHEN file_path IN (SELECT 'images/' || product_id || '.jpg' FROM styles) THEN 'dropped_row'
        ELSE 'no_row' END AS reason
FROM image_files ANTI JOIN catalog ON file_path = 'images/' || product_id || '.jpg'
"""


def copy_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the photos and bytes to copy and the missing photos per split, as a dry run."""
    return layout.count_copies(
        *read_tables(spark, data_dir, "split_rows", "image_files")
    )


COPY_COUNTERS_SQL = f"""
WITH {EXPECTED_FILES_CTE}
SELECT split_name, count(file_path) AS copied, count(*) - count(file_path) AS missing,
    count(file_path) FILTER (is_first) AS n_files,
    coalesce(sum(size_bytes) FILTER (is_first), 0)::BIGINT AS total_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY split_name, inner_path) = 1 AS is_first FROM wanted)
LEFT JOIN image_files ON file_path = source_path GROUP BY split_name
"""


def category_dir_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article type's directory name and the number of types that map to it."""
    return layout.find_folder_collisions(read_table(spark, data_dir, "styles"))


CATEGORY_DIR_COLLISIONS_SQL = f"""
SELECT article_type, replace(article_type, '/', '_') AS category_dir, count(*) AS n_rows,
    count(*) OVER (PARTITION BY category_dir) AS types_in_dir
FROM styles WHERE article_type NOT IN {MISSING_MARKERS_SQL_LIST} GROUP BY article_type
"""


def first_hit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each row to its first matching file, which may be in the other split's directory."""
    resolved = layout.resolve_photos(
        *read_tables(spark, data_dir, "split_rows", "processed_files")
    )
    return resolved.select(
        "row_no", "split_name", "hits", "file_path", "from_other_split"
    )


FIRST_HIT_LOOKUP_SQL = f"""
WITH {EXPECTED_FILES_CTE}
SELECT row_no, split_name, (t.file_path IS NOT NULL)::INT + (v.file_path IS NOT NULL)::INT AS hits,
    coalesce(t.file_path, v.file_path) AS file_path,
    NOT starts_with(coalesce(t.file_path, v.file_path, split_name), split_name) AS from_other_split
FROM wanted
LEFT JOIN processed_files t ON t.file_path = 'train/' || inner_path
LEFT JOIN processed_files v ON v.file_path = 'val/' || inner_path
"""


def split_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up processed photo counts and bytes by category directory, by split and overall."""
    return layout.count_files(read_table(spark, data_dir, "processed_files"))


SPLIT_FILE_COUNTS_SQL = """
SELECT ['category', 'split', NULL, 'total'][grouping(split_name, category_dir) + 1] AS grain,
    split_name, category_dir, count(*) AS n_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (
    SELECT split_part(file_path, '/', 1) AS split_name, size_bytes,
        regexp_extract(file_path, '^[^/]*/([^/]*)/', 1) AS category_dir
    FROM processed_files WHERE file_path LIKE 'train/%.jpg' OR file_path LIKE 'val/%.jpg')
GROUP BY ROLLUP (split_name, category_dir)
"""


def sample_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one random validation photo per category directory for manual inspection."""
    photos = layout.list_category_photos(
        read_table(spark, data_dir, "processed_files"), VAL
    )
    return sample_one_per_group(
        photos.select("category_dir", "file_path"), "category_dir", "file_path"
    )


def processed_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the processed photos and return each file's sync action and final digest."""
    store = PhotoStore(create_scratch_folder(spark, "photos"))
    store.put(read_table(spark, data_dir, "processed_files"))
    actions = store.sync(*read_tables(spark, data_dir, "split_rows", "image_files"))
    digests = layout.with_digests(store.read()).select("file_path", "image_sha256")
    return actions.join(digests, "file_path", "left")


PROCESSED_STORE_SYNC_SQL = f"""
WITH {EXPECTED_FILES_CTE},
copies AS (
    SELECT DISTINCT split_name || '/' || inner_path AS file_path, file_bytes
    FROM wanted JOIN image_files i ON i.file_path = source_path)
SELECT file_path,
    CASE WHEN p.file_bytes IS NULL THEN 'add' WHEN c.file_bytes IS NULL THEN 'delete'
        WHEN c.file_bytes = p.file_bytes THEN 'keep' ELSE 'replace' END AS sync_action,
    sha256(c.file_bytes) AS image_sha256
FROM copies c FULL JOIN processed_files p USING (file_path)
"""
