"""Frequency tables and summary statistics for a catalog or a processed dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    row_number,
    struct,
)

from trinket.functions.common import percent
from trinket.functions.paths import is_split_photo, path_segment
from trinket.functions.text import has_value, null_if_missing
from trinket.scaling.ordering import top_per_group, with_positions
from trinket.sources.statistics_json import DISTRIBUTIONS, IMAGE_COUNTS, IMAGES_SECTION
from trinket.sources.tables import create_small_df
from trinket.storage.scratch import checkpoint
from trinket.vocabulary import TRAIN, VAL

TOP_COLOURS = 10
SUMMARY_CATEGORIES = 5

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of several columns in one pass, as ``column_name``, ``item`` and ``n``.

    Missing values and columns not present in ``df`` are ignored.
    """
    existing_columns = [name for name in columns if name in df.columns]
    if not existing_columns:
        return create_small_df(
            df.sparkSession, [], "column_name string, item string, n bigint"
        )
    cleaned = df.select(
        [null_if_missing(col(c).cast("string")).alias(c) for c in existing_columns]
    )
    unpivoted = cleaned.unpivot([], existing_columns, "column_name", "item").dropna()
    return unpivoted.groupBy("column_name", "item").agg(count("*").alias("n"))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's count, percentage of all rows and rank within its column."""
    counts = value_counts(df, columns)
    return with_positions(counts, ["column_name"], [desc("n"), "item"]).select(
        "column_name",
        "item",
        "n",
        percent("n", df.select(count("*")).scalar()).alias("share_pct"),
        (col("position") + 1).alias("item_rank"),
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return exact filled and missing counts and an HLL distinct estimate per string column."""
    cleaned = df.select([null_if_missing(name).alias(name) for name in df.columns])
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("filled"),
            (count("*") - count(name)).alias("missing"),
            hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
        for name in df.columns
    ]
    return cleaned.agg(array(*summaries).alias("columns")).select(inline("columns"))


def compute_type_distribution(catalog: DataFrame, types: DataFrame) -> DataFrame:
    """Return row count, product count, share and rank per listed type, including unused types."""
    counts = catalog.groupBy("article_type").agg(
        count("*").alias("n_rows"), count_distinct("product_id").alias("n_products")
    )
    type_counts = types.join(counts, "article_type", "left").fillna(
        0, ["n_rows", "n_products"]
    )
    # These unpartitioned windows process only one row per listed type.
    by_frequency = Window.orderBy(desc("n_rows"), "article_type")
    return type_counts.withColumns(
        {
            "share_pct": percent("n_rows", F.sum("n_rows").over(Window.partitionBy())),
            "type_rank": row_number().over(by_frequency),
        }
    )


def get_top_colours(catalog: DataFrame, limit: int = TOP_COLOURS) -> DataFrame:
    """Return the most frequent colours per article type, breaking ties by ascending name."""
    with_colour = catalog.filter(has_value("base_colour"))
    counts = with_colour.groupBy("article_type", "base_colour").agg(
        count("*").alias("n")
    )
    order = [desc("n"), "base_colour"]
    return top_per_group(counts, ["article_type"], order, limit, "colour_rank")


def describe_dataset(
    split_df: DataFrame, files: DataFrame, scope: Sequence[str] = (TRAIN,)
) -> DataFrame:
    """Compute statistics for a processed dataset as rows of ``section``, ``item`` and ``n``.

    Image counts cover the stored files of both splits. Distributions cover all rows of the splits
    in ``scope`` (train by default), whether or not they have an image.
    """
    photos = files.filter(is_split_photo()).select(path_segment(1).alias("split_name"))
    image_counts = photos.agg(
        count("*").alias("total_images"),
        count_if(col("split_name") == TRAIN).alias("train_images"),
        count_if(col("split_name") == VAL).alias("val_images"),
    )
    image_stats = image_counts.unpivot([], list(IMAGE_COUNTS), "item", "n")

    column_to_section = map_from_arrays(
        lit(list(DISTRIBUTIONS.values())), lit(list(DISTRIBUTIONS))
    )
    in_scope = split_df.filter(col("split_name").isin(*scope))
    section = column_to_section[col("column_name")].alias("section")
    counts = value_counts(in_scope, list(DISTRIBUTIONS.values()))
    counts = checkpoint(counts.select(section, "item", "n"))
    is_colour = col("section") == "color_distribution"
    top_colours = counts.filter(is_colour).orderBy(desc("n"), "item").limit(TOP_COLOURS)
    return (
        image_stats.select(lit(IMAGES_SECTION).alias("section"), "item", "n")
        .unionByName(counts.filter(~is_colour))
        .unionByName(top_colours)
    )


def summarize_dataset(
    statistics: DataFrame, limit: int = SUMMARY_CATEGORIES
) -> DataFrame:
    """Summarize ``describe_dataset`` output as image counts, category count and top categories."""
    categories = statistics.filter(col("section") == "categories")
    category_count = categories.agg(count("*").alias("n")).select(
        lit("totals").alias("section"), lit("categories").alias("item"), "n"
    )
    image_stats = statistics.filter(col("section") == IMAGES_SECTION)
    top_categories = categories.orderBy(desc("n"), "item").limit(limit)
    return (
        image_stats.withColumn("section", lit("totals"))
        .unionByName(category_count)
        .unionByName(top_categories.withColumn("section", lit("top_categories")))
    )
