"""Extraction, validation, deduplication and lookup of feature vectors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    max_by,
    size,
    struct,
    when,
)

from trinket.functions import paths
from trinket.functions.vectors import all_finite, is_valid_vector, zeros
from trinket.models.backbones import Backbone
from trinket.operators.images import encode_photos, repartition_if_skewed
from trinket.scaling.joins import SmallTable, join_lookup
from trinket.vocabulary import FEATURE_DIMS, TRAIN, VAL


def select_raw_photos(files: DataFrame) -> DataFrame:
    """Select ``product_id``, ``file_path`` and ``file_bytes`` for each ``images/<id>.jpg``."""
    photos = files.filter(paths.is_raw_photo())
    return photos.select(
        paths.photo_id().alias("product_id"), "file_path", "file_bytes"
    )


def select_processed_photos(files: DataFrame) -> DataFrame:
    """Select ``product_id``, ``file_path`` and ``file_bytes`` for ``<split>/<category>/<id>.jpg``.

    Photos are deduplicated by product, keeping the first in path order.
    """
    photos = files.filter(paths.is_category_photo(TRAIN) | paths.is_category_photo(VAL))
    photos = photos.select(
        paths.photo_id().alias("product_id"), "file_path", "file_bytes"
    )
    first_paths = photos.groupBy("product_id").agg(
        F.min("file_path").alias("file_path")
    )
    return SmallTable(first_paths.select("file_path")).match(photos, "file_path")


def extract_raw_photo_features(files: DataFrame, backbone: Backbone) -> DataFrame:
    """Encode each ``images/<id>.jpg`` as ``product_id``, ``is_fallback`` and ``features``."""
    encoded = encode_photos(repartition_if_skewed(select_raw_photos(files)), backbone)
    return encoded.select("product_id", "is_fallback", "features")


def get_most_common_width(features: DataFrame, backbone: str) -> int:
    """Return a backbone's most common vector length, preferring the larger on ties."""
    non_empty = features.filter((col("backbone") == backbone) & (size("features") > 0))
    counts = non_empty.groupBy(size("features").alias("width")).count()
    width = counts.agg(max_by("width", struct("count", "width"))).first()[0]
    if width is None:
        raise ValueError(f"there are no vectors of the backbone {backbone!r}")
    return width


def vector_validation_status(width: Column) -> Column:
    """Return the reason ``features`` fails validation, or ``sound`` if it is valid."""
    return (
        when(col("features").isNull(), "no_vector")
        .when(~size("features").eqNullSafe(width), "wrong_width")
        .when(~all_finite("features"), "not_finite")
        .otherwise("sound")
    )


def count_vectors_by_status(
    features: DataFrame, widths: Mapping[str, int] = FEATURE_DIMS
) -> DataFrame:
    """Count rows and distinct products by backbone and vector validation status."""
    status = vector_validation_status(expected_vector_width(widths))
    return features.groupBy("backbone", status.alias("verdict")).agg(
        count("*").alias("n_rows"), count_distinct("product_id").alias("n_products")
    )


def filter_valid_vectors(
    features: DataFrame, widths: Mapping[str, int] = FEATURE_DIMS
) -> DataFrame:
    """Return rows for the given backbones whose vector is finite and has the expected width."""
    backbone_features = features.filter(col("backbone").isin(list(widths)))
    return backbone_features.filter(
        is_valid_vector("features", expected_vector_width(widths))
    )


def get_latest_valid_vectors(
    features: DataFrame, widths: Mapping[str, int] = FEATURE_DIMS
) -> DataFrame:
    """Return the latest valid vector per product and backbone, ignoring failed extractions."""
    return get_latest_vectors(filter_valid_vectors(features, widths))


def get_latest_vectors(features: DataFrame) -> DataFrame:
    """Return the most recently extracted vector per product and backbone."""
    return features.groupBy("product_id", "backbone").agg(
        F.max("extracted_at").alias("extracted_at"),
        max_by("features", "extracted_at").alias("features"),
    )


def attach_vectors(
    df: DataFrame, features: DataFrame, backbone: str, width: int
) -> DataFrame:
    """Join each row to its latest valid ``features`` vector.

    Rows without one get a zero vector, with ``is_fallback`` set and a ``reason``.
    """
    valid_extracted_at = when(is_valid_vector("features", width), col("extracted_at"))
    latest_vectors = (
        features.filter(col("backbone") == backbone)
        .select("product_id", "features", valid_extracted_at.alias("sound_at"))
        .groupBy("product_id")
        .agg(
            max_by("features", "sound_at").alias("_vector"),
            count("sound_at").alias("_sound"),
        )
    )
    is_fallback = col("_vector").isNull()
    reason = when(col("_sound").isNull(), "absent").when(is_fallback, "unsound")
    return join_lookup(df, latest_vectors, ["product_id"]).select(
        *df.columns,
        coalesce("_vector", zeros(width)).alias("features"),
        is_fallback.alias("is_fallback"),
        reason.alias("reason"),
    )


def expected_vector_width(widths: Mapping[str, int]) -> Column:
    """Look up the expected width for a row's backbone, or null if it is not in ``widths``."""
    return map_from_arrays(lit(list(widths)), lit(list(widths.values())))[
        col("backbone")
    ]
