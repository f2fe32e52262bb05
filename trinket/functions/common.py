"""Common column expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    nanvl,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

type ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(column(part) * 100.0, total)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching the condition, returning zero if none match."""
    return zeroifnull(F.sum(when(condition, column(value))))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return call_function("div", column(dividend), lit(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark would otherwise sort it above every number."""
    return nanvl(value, lit(None).cast("double"))


def seeded_hash(seed: int, *cols: ColumnOrName) -> Column:
    """Return a deterministic, pseudo-random 64-bit hash of the seed and the columns.

    Unlike ``rand()``, it is independent of row order and partitioning, so task retries and
    reruns on another cluster produce the same values.
    """
    return xxhash64(lit(seed).cast("bigint"), *cols)


def evaluate_once(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return explode(array(expression))
