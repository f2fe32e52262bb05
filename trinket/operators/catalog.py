"""Cleaning, type casting and filtering of the product catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from trinket.functions.text import (
    normalize_text,
    has_value,
    null_if_missing,
    parse_integer,
)
from trinket.operators.split import train_size
from trinket.scaling.joins import flag_members
from trinket.sources.catalog_csv import is_clean, is_well_formed
from trinket.vocabulary import ACCESSORY_TYPES, TRAIN_RATIO

# A list of article types, or a DataFrame with an ``article_type`` column.
type TypeList = Sequence[str] | DataFrame

MAX_INLINE_TYPES = 1000


def clean_catalog(styles: DataFrame) -> DataFrame:
    """Drop rows without a product ID or article type, and null out other missing-value markers."""
    required = ("product_id", "article_type")
    optional = [
        name
        for name, dtype in styles.dtypes
        if dtype == "string" and name not in required
    ]
    valid_rows = styles.filter(has_value("product_id") & has_value("article_type"))
    return valid_rows.withColumns({name: null_if_missing(name) for name in optional})


def cast_catalog_columns(catalog: DataFrame) -> DataFrame:
    """Cast ``model_year`` to an integer and add ``id_number``, keeping the string ID as the key.

    ``bad_year`` flags non-null years that cannot be parsed as integers.
    """
    year = parse_integer("model_year", "int")
    return catalog.withColumns(
        {
            "id_number": parse_integer("product_id", "bigint"),
            "bad_year": col("model_year").isNotNull() & year.isNull(),
            "model_year": year,
        }
    )


def flag_listed_types(rows: DataFrame, types: TypeList) -> DataFrame:
    """Add ``is_listed``, which is true when ``article_type`` exactly matches one of ``types``.

    Lists and small DataFrames are inlined for predicate pushdown. Larger DataFrames are joined.
    """
    if isinstance(types, DataFrame):
        first_rows = types.select("article_type").take(MAX_INLINE_TYPES + 1)
        if len(first_rows) > MAX_INLINE_TYPES:
            return flag_members(rows, types, "article_type", "is_listed")
        types = [row.article_type for row in first_rows]
    article_type = col("article_type")
    return rows.withColumn(
        "is_listed", article_type.isNotNull() & article_type.isin(list(types))
    )


def filter_by_types(rows: DataFrame, types: TypeList = ACCESSORY_TYPES) -> DataFrame:
    """Return the rows whose ``article_type`` exactly matches one of ``types``."""
    return flag_listed_types(rows, types).filter("is_listed").drop("is_listed")


def find_near_miss_types(styles: DataFrame, types: DataFrame) -> DataFrame:
    """Count rows per type that ``filter_by_types`` drops only due to case or outer whitespace."""
    type_counts = styles.groupBy("article_type").agg(count("*").alias("n_rows"))
    unlisted = type_counts.join(types, "article_type", "left_anti")
    listed = types.select(col("article_type").alias("listed_type"))
    matches = unlisted.join(
        listed, normalize_text("article_type") == normalize_text("listed_type")
    )
    return matches.select("article_type", "listed_type", "n_rows")


def count_records_by_stage(
    records: DataFrame,
    types: TypeList = ACCESSORY_TYPES,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Count the CSV records that reach each preprocessing ``stage`` in a single pass."""
    counts = flag_listed_types(records, types).agg(
        count("*").alias("records"),
        count_if(is_well_formed()).alias("loaded"),
        count_if(is_clean()).alias("cleaned"),
        count_if(is_clean() & col("is_listed")).alias("accessories"),
    )
    train_count = train_size("accessories", train_ratio)
    counts = counts.withColumns(
        {"train": train_count, "val": col("accessories") - train_count}
    )
    return counts.unpivot([], counts.columns, "stage", "n")
