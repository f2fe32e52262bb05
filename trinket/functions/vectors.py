"""Array column validation, and conversion between Arrow and NumPy inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_repeat,
    array_size,
    coalesce,
    lit,
)

from trinket.functions.common import ColumnOrName, column


def all_finite(vector: ColumnOrName) -> Column:
    """Check that the array is non-empty with no null, NaN or infinite elements. Never returns null.

    Avoids higher-order functions so that it stays eligible for codegen. ``array_contains`` returns
    null rather than false when there is a null element, and ``array_max`` sorts NaN above infinity.
    """
    neg_inf, pos_inf = (lit(float(bound)).cast("float") for bound in ("-inf", "inf"))
    is_finite = ~array_contains(vector, neg_inf) & (array_max(vector) < pos_inf)
    return coalesce(is_finite, lit(False))


def is_valid_vector(vector: ColumnOrName, dim: Column | int) -> Column:
    """Check that the vector has exactly ``dim`` elements, all finite."""
    return array_size(vector).eqNullSafe(dim) & all_finite(vector)


def zeros(dim: int) -> Column:
    """Return a zero vector of length ``dim``."""
    return array_repeat(lit(0).cast("float"), dim)


def elements(vector: ColumnOrName, names: Sequence[str]) -> list[Column]:
    """Extract the leading array elements as columns with the given names."""
    return [column(vector)[i].alias(name) for i, name in enumerate(names)]


def to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """View equal-length Arrow lists as a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Return one Arrow list per entry of the first axis, flattened in row-major order."""
    dim = int(np.prod(matrix.shape[1:]))
    offsets = pa.array(np.arange(len(matrix) + 1) * dim, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1)))


def to_struct(**fields: pa.Array) -> pa.StructArray:
    """Combine equal-length Arrow arrays as the fields of a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
