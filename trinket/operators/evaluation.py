"""Inference and evaluation metrics for a saved model checkpoint."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from trinket.functions.common import percent, sum_if
from trinket.functions.text import null_if_missing
from trinket.functions.vectors import to_vectors
from trinket.models.backbones import Backbone
from trinket.operators import scoring
from trinket.operators.batching import sample_one_across_groups
from trinket.operators.features import filter_valid_vectors
from trinket.operators.images import encode_photos, repartition_if_skewed
from trinket.scaling.joins import join_lookup, prefilter_by_keys
from trinket.sources.checkpoints import Checkpoint
from trinket.sources.tables import create_small_df
from trinket.vocabulary import SEED, VAL


def filter_validation_rows(split_rows: DataFrame) -> DataFrame:
    return split_rows.filter(col("split_name") == VAL)


def predict_rows(df: DataFrame, features: DataFrame, model: Checkpoint) -> DataFrame:
    """Add ``is_fallback``, ``predicted``, ``confidence`` and ``is_correct`` to metadata rows.

    Feature vectors are scored before the join, so predictions are shuffled instead of vectors.
    """
    head = model.head
    vectors = prefilter_by_keys(
        filter_valid_vectors(features, {model.backbone: head.width}), df, "product_id"
    )
    latest = F.max(struct("extracted_at", "predicted", "confidence")).alias("_latest")
    predictions = scoring.predict(vectors, head).groupBy("product_id").agg(latest)
    (fallback,) = scoring.predict_batch(
        head, to_vectors(np.zeros((1, head.width)))
    ).to_pylist()
    joined = join_lookup(df, predictions, ["product_id"]).select(
        *df.columns,
        isnull("_latest").alias("is_fallback"),
        *(
            coalesce(f"_latest.{name}", lit(fallback[name])).alias(name)
            for name in fallback
        ),
    )
    return joined.withColumn("is_correct", col("predicted") == col("article_type"))


def predict_photos(
    files: DataFrame, backbone: Backbone, model: Checkpoint
) -> DataFrame:
    """Replace ``file_bytes`` with ``is_readable`` and the prediction (null if unreadable)."""
    if (backbone.name, backbone.width) != (model.backbone, model.head.width):
        raise ValueError(f"the checkpoint needs the backbone {model.backbone!r}")
    predictions = scoring.predict(
        encode_photos(repartition_if_skewed(files), backbone), model.head
    )
    is_readable = ~col("is_fallback")
    return predictions.select(
        *files.drop("file_bytes").columns,
        is_readable.alias("is_readable"),
        *(
            when(is_readable, col(name)).alias(name)
            for name in ("predicted", "confidence")
        ),
    )


def predict_random_row(
    df: DataFrame, features: DataFrame, model: Checkpoint, seed: int = SEED
) -> DataFrame:
    """Predict one random row, sampling an article type first and then a row of that type."""
    sampled = sample_one_across_groups(df, "article_type", "row_no", seed).take(1)
    sampled_features = features.filter(
        col("product_id").isin([row.product_id for row in sampled])
    )
    return predict_rows(
        create_small_df(df.sparkSession, sampled, df.schema), sampled_features, model
    )


def compute_precision_recall(
    predictions: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Compute counts, precision and recall for every category in the model or the data."""
    label_cols = ["article_type", "predicted"]
    confusion_counts = predictions.groupBy(*label_cols, "is_correct").count()
    unpivoted = confusion_counts.unpivot(
        ["is_correct", "count"], label_cols, "role", "category"
    )
    model_categories = predictions.sparkSession.tvf.explode(lit(list(categories))).toDF(
        "category"
    )
    is_actual, is_predicted = (col("role") == name for name in label_cols)
    return (
        unpivoted.unionByName(model_categories, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            sum_if(is_actual, "count").alias("true_rows"),
            sum_if(is_predicted, "count").alias("predicted_rows"),
            sum_if(is_actual & col("is_correct"), "count").alias("correct_rows"),
        )
        .withColumn("precision_pct", percent("correct_rows", "predicted_rows"))
        .withColumn("recall_pct", percent("correct_rows", "true_rows"))
    )


def compute_accuracy_by(predictions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute accuracy and mean confidence for each value of each column.

    Missing values are grouped under an empty-string ``item``.
    """
    filled_cols = {name: coalesce(null_if_missing(name), lit("")) for name in columns}
    unpivoted = predictions.withColumns(filled_cols).unpivot(
        ["is_fallback", "is_correct", "confidence"],
        list(columns),
        "column_name",
        "item",
    )
    return unpivoted.groupBy("column_name", "item").agg(
        count("*").alias("n_rows"),
        count_if("is_fallback").alias("fallback_rows"),
        percent(count_if("is_correct"), count("*")).alias("accuracy_pct"),
        avg("confidence").alias("mean_confidence"),
    )
