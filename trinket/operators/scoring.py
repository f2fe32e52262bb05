"""Apply a classifier head to a ``features`` column in double precision.

The head's size is independent of the row count. It is serialized in the UDF closure and applied to
Arrow batches by matrix multiplication. All feature vectors must be valid, which the operators in
``trinket.operators.features`` ensure.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from trinket.functions.vectors import to_matrix, to_struct, to_vectors
from trinket.models.heads import Head, log_softmax

# A multiple of the tile heights that BLAS libraries use.
_TILE_ROWS = 192


def logits(head: Head) -> Column:
    """Return one logit per class, in the order of the head's categories."""

    @arrow_udf("array<double>")
    def head_logits(features: pa.Array) -> pa.Array:
        return to_vectors(compute_batch_logits(head, features))

    return head_logits("features")


def embedding(head: Head) -> Column:
    """Return the embedding produced by the head's first layer."""

    @arrow_udf("array<double>")
    def head_embedding(features: pa.Array) -> pa.Array:
        return to_vectors(
            _forward_in_tiles(head.in_double_precision().embed, features, head.width)
        )

    return head_embedding("features")


def prediction_column(head: Head) -> Column:
    """Return a struct of the ``predicted`` class (first on ties) and its ``confidence`` in percent."""

    @arrow_udf("predicted string, confidence double")
    def head_prediction(features: pa.Array) -> pa.Array:
        return predict_batch(head, features)

    return head_prediction("features")


def predict_batch(head: Head, features: pa.Array) -> pa.StructArray:
    """Compute the ``prediction_column`` struct for a batch of feature vectors."""
    scores = compute_batch_logits(head, features)
    return to_struct(
        predicted=pa.array(head.categories, pa.string()).take(scores.argmax(axis=1)),
        confidence=pa.array(100 * np.exp(log_softmax(scores).max(axis=1))),
    )


def compute_batch_logits(head: Head, features: pa.Array) -> np.ndarray:
    """Return one row of logits for each feature vector in a batch."""
    return _forward_in_tiles(head.in_double_precision().logits, features, head.width)


def predict(df: DataFrame, head: Head) -> DataFrame:
    """Replace ``features`` with the ``predicted`` class name and its ``confidence``."""
    scored = df.withColumn("_scored", prediction_column(head))
    return scored.select(
        *df.drop("features").columns, "_scored.predicted", "_scored.confidence"
    )


def _forward_in_tiles(
    forward: Callable[[np.ndarray], np.ndarray], vectors: pa.Array, width: int
) -> np.ndarray:
    """Run the forward pass on tiles padded to a fixed shape.

    BLAS uses a different summation order for partial tiles at the edge of a matrix. Padding avoids
    them, so identical vectors give bitwise-identical results regardless of how they are batched.
    """
    inputs = to_matrix(vectors, width)
    tile = np.zeros((_TILE_ROWS, width))
    results = []
    for start in range(0, max(len(inputs), 1), _TILE_ROWS):
        rows = inputs[start : start + _TILE_ROWS]
        tile[: len(rows)] = rows
        results.append(forward(tile)[: len(rows)])
    return np.concatenate(results)
