"""Queries that clean and profile the loaded catalog."""

from pyspark.sql import DataFrame, SparkSession

from trinket.operators import statistics
from trinket.operators.catalog import (
    clean_catalog,
    filter_by_types,
    find_near_miss_types,
    cast_catalog_columns,
)
from trinket.queries.sql_parts import (
    ACCESSORIES_CTE,
    CATALOG_CTE,
    MISSING_MARKERS_SQL_LIST,
)
from trinket.sources.tables import read_table, table_path

PROFILED_COLUMNS = ("article_type", "base_colour", "season", "material")


def typed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid catalog rows with an integer year and a numeric id alongside the string id."""
    return cast_catalog_columns(
        clean_catalog(read_table(spark, data_dir, "styles"))
    ).select(
        "product_id",
        "id_number",
        "gender",
        "article_type",
        "base_colour",
        "season",
        "model_year",
        "bad_year",
        "display_name",
    )


_INTEGER_PATTERN = r"'^ *([+-]?[0-9]+)(\.0+)? *$'"
TYPED_CATALOG_SQL = f"""
WITH {CATALOG_CTE}
SELECT product_id, TRY_CAST(regexp_extract(product_id, {_INTEGER_PATTERN}, 1) AS BIGINT) AS id_number,
    gender, article_type, base_colour, season, year_number AS model_year,
    c.model_year IS NOT NULL AND year_number IS NULL AS bad_year, display_name
FROM (
    SELECT *, TRY_CAST(regexp_extract(model_year, {_INTEGER_PATTERN}, 1) AS INT) AS year_number
    FROM catalog) c
"""


def filter_accessories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid catalog rows whose article type is in the accessory list."""
    catalog = clean_catalog(read_table(spark, data_dir, "styles"))
    return filter_by_types(catalog, read_table(spark, data_dir, "accessory_types"))


FILTER_ACCESSORIES_SQL = f"WITH {ACCESSORIES_CTE} SELECT * FROM accessories"


def accessory_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accessory types by frequency, including types with no rows."""
    types = read_table(spark, data_dir, "accessory_types")
    return statistics.compute_type_distribution(
        filter_accessories(spark, data_dir), types
    )


ACCESSORY_DISTRIBUTION_SQL = f"""
WITH {ACCESSORIES_CTE}
SELECT article_type, count(product_id) AS n_rows, count(DISTINCT product_id) AS n_products,
    100 * n_rows / nullif(sum(n_rows) OVER (), 0) AS share_pct,
    (row_number() OVER (ORDER BY n_rows DESC, article_type))::INT AS type_rank
FROM accessory_types LEFT JOIN accessories USING (article_type) GROUP BY article_type
"""


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for the type, colour, season and material columns, if present."""
    styles = spark.read.parquet(table_path(data_dir, "styles"))
    return statistics.profile_columns(styles, PROFILED_COLUMNS)


CATALOG_PROFILE_SQL = f"""
SELECT column_name, item, count(*) AS n, 100 * n / (SELECT count(*) FROM styles) AS share_pct,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, item) AS item_rank
FROM (UNPIVOT styles ON COLUMNS('^({"|".join(PROFILED_COLUMNS)})$')
      INTO NAME column_name VALUE item)
WHERE item NOT IN {MISSING_MARKERS_SQL_LIST} GROUP BY column_name, item
"""


def top_colours_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common colours for each accessory type."""
    return statistics.get_top_colours(filter_accessories(spark, data_dir))


TOP_COLOURS_BY_TYPE_SQL = f"""
WITH {ACCESSORIES_CTE}
SELECT article_type, base_colour, count(*) AS n,
    (row_number() OVER (PARTITION BY article_type ORDER BY n DESC, base_colour))::INT AS colour_rank
FROM accessories WHERE base_colour IS NOT NULL
GROUP BY article_type, base_colour QUALIFY colour_rank <= 10
"""


def filter_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find types that differ from an accessory type only by case or surrounding whitespace."""
    styles = read_table(spark, data_dir, "styles")
    return find_near_miss_types(styles, read_table(spark, data_dir, "accessory_types"))


_NORMALIZED_TYPE_EXPR = """translate(trim(article_type, ' ' || chr(9) || chr(10) || chr(13) || chr(160)),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
FILTER_NEAR_MISSES_SQL = f"""
SELECT article_type, listed_type, count(*) AS n_rows
FROM (SELECT article_type, {_NORMALIZED_TYPE_EXPR} AS folded FROM styles)
JOIN (SELECT article_type AS listed_type, {_NORMALIZED_TYPE_EXPR} AS folded FROM accessory_types) USING (folded)
WHERE article_type NOT IN (FROM accessory_types) GROUP BY ALL
"""


def approx_catalog_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-missing count and approximate distinct count for each column."""
    return statistics.estimate_distinct_counts(read_table(spark, data_dir, "styles"))
