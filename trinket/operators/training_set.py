"""Build training examples from a processed dataset: one input and label per metadata row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
)

from trinket.functions import paths
from trinket.functions.common import integer_divide
from trinket.models.backbones import Backbone, identity_backbone
from trinket.models.preprocessing import RESNET_PREPROCESSING, Preprocessing
from trinket.operators.images import encode_photos, repartition_if_skewed
from trinket.operators.labels import label_split
from trinket.operators.layout import resolve_photos
from trinket.scaling.joins import join_lookup
from trinket.sources.tables import create_small_df
from trinket.storage.scratch import checkpoint
from trinket.vocabulary import BATCH_SIZE

# Vectors up to this width are smaller than a photo, and therefore cheaper to shuffle.
MAX_SHUFFLED_WIDTH = 8192


def build_training_tensors(
    split_df: DataFrame,
    files: DataFrame,
    preprocessing: Preprocessing = RESNET_PREPROCESSING,
) -> DataFrame:
    """Add ``label_idx`` and the full 3 x 224 x 224 input ``tensor`` to each row."""
    inputs = build_labelled_features(split_df, files, identity_backbone(preprocessing))
    return inputs.withColumnRenamed("features", "tensor")


def build_labelled_features(
    split_df: DataFrame, files: DataFrame, backbone: Backbone
) -> DataFrame:
    """Add photo features and ``label_idx``, which is null for types absent from the train split."""
    return attach_photo_features(label_split(split_df), files, backbone)


def attach_photo_features(
    split_df: DataFrame, files: DataFrame, backbone: Backbone
) -> DataFrame:
    """Add the ``source_path`` of each row's photo and the ``features`` extracted by the backbone.

    The train folder is searched first. If no file is found, or the first match is unreadable, a
    black image is used instead and ``is_fallback`` is set.
    """
    strategy = (
        _encode_then_join if backbone.width <= MAX_SHUFFLED_WIDTH else _join_then_encode
    )
    inputs = strategy(split_df, files.filter(paths.is_split_photo()), backbone)
    return inputs.select(*split_df.columns, "source_path", "is_fallback", "features")


def describe_training_set(rows: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Count rows, batches, fallbacks and distinct classes per split."""
    return rows.groupBy("split_name").agg(
        count("*").alias("n_rows"),
        integer_divide(count("*") + (batch_size - 1), batch_size).alias("batches"),
        count_if("is_fallback").alias("fallbacks"),
        count_distinct("label_idx").alias("classes"),
    )


def _encode_then_join(
    rows: DataFrame, photos: DataFrame, backbone: Backbone
) -> DataFrame:
    encoded = encode_photos(
        repartition_if_skewed(photos.select("file_path", "file_bytes")), backbone
    )
    candidate = struct("file_path", "is_fallback", "features")
    feature_lookup = encoded.groupBy(paths.strip_top_folder().alias("_wanted")).agg(
        max_by(candidate, paths.is_train_path()).alias("_hit")
    )
    null_photo = create_small_df(rows.sparkSession, [(None,)], "file_bytes binary")
    fallback_features = encode_photos(null_photo, backbone).select("features").scalar()
    # Spark estimates each array as one element and would broadcast all vectors without the hint.
    with_join_key = rows.withColumn("_wanted", paths.path_in_split())
    joined = join_lookup(with_join_key, feature_lookup.hint("merge"), ["_wanted"])
    return joined.withColumns(
        {
            "source_path": col("_hit.file_path"),
            "is_fallback": coalesce("_hit.is_fallback", lit(True)),
            "features": coalesce("_hit.features", fallback_features),
        }
    )


def _join_then_encode(
    rows: DataFrame, photos: DataFrame, backbone: Backbone
) -> DataFrame:
    resolved = resolve_photos(rows, photos).select(
        *rows.columns,
        col("file_path").alias("source_path"),
        # Rows without a photo join on their expected path to avoid skew from null join keys.
        coalesce("file_path", paths.processed_path()).alias("file_path"),
    )
    contents = photos.select("file_path", "file_bytes")
    joined = join_lookup(
        checkpoint(resolved), contents, ["file_path"], use_all_tasks=True
    )
    return encode_photos(joined, backbone)
