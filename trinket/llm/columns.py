"""Column expressions shared by the text operators. All of them run inside the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType

from trinket.functions.common import ColumnOrName, column, evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: ColumnOrName) -> Column:
    """Return the text as valid UTF-8. Nulls become empty strings and invalid bytes U+FFFD."""
    return coalesce(make_valid_utf8(column(text).cast("string")), lit(""))


def extract_words(text: ColumnOrName) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(sanitize_text(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it in a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = Column.__add__
) -> Column:
    """Return an array's inclusive scan (cumulative sum by default) in O(n log n) by doubling."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        powers = sequence(lit(0), log2(size(array) + 0.5).cast("int"))
        return aggregate(F.filter(powers, lambda power: power >= 0), array, scan_step)

    return let(values, scan)


def nested_literal(value: list, data_type: DataType) -> Column:
    """Build a nested literal that is sent to the JVM in one call, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a name for a helper column that does not collide with any existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, evaluate_once(struct_col))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )
