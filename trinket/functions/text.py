"""String expressions for missing values, numeric parsing and report formatting."""

import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, btrim, lit, regexp_extract, translate, when

from trinket.functions.common import ColumnOrName, column
from trinket.vocabulary import MISSING_MARKERS

# Ordered from narrowest to widest: each type can hold the values of those before it.
VALUE_TYPES = ("empty", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_WHOLE_NUMBER_PATTERN = r"\A *([+-]?[0-9]++)(?:\.0++)? *\z"
_WHITESPACE_CHARS = " \t\n\r\N{NO-BREAK SPACE}"


def has_value(text: ColumnOrName) -> Column:
    """Check that the text is neither null nor an exact match for a missing-value marker."""
    text = column(text)
    return text.isNotNull() & ~text.isin(*MISSING_MARKERS)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    text = column(text)
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_integer(text: ColumnOrName, data_type: str) -> Column:
    """Parse integers like ``7``, `` +007`` or ``7.0`` without a float cast; null if invalid."""
    return regexp_extract(text, _WHOLE_NUMBER_PATTERN, 1).try_cast(data_type)


def value_type_rank(text: ColumnOrName) -> Column:
    """Return the ``VALUE_TYPES`` index of the narrowest type for the text; null is ``empty``."""
    text = column(text)
    return (
        when(text.isNull(), 0)
        .when(text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Trim whitespace and lowercase ASCII letters, leaving all other characters unchanged."""
    trimmed = btrim(text, lit(_WHITESPACE_CHARS))
    return translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def format_fixed_point(number: ColumnOrName, decimals: int) -> Column:
    """Format a double from its exact binary value, rounding half to even.

    The built-in formatters use the shortest decimal representation: ``format_string`` rounds 80.125
    to 80.13, and ``format_number`` rounds 0.00005 to 0.0000 although it is just above the midpoint.
    """
    format_spec = f".{decimals}f"

    @arrow_udf("string")
    def format_numbers(numbers: pa.Array) -> pa.Array:
        formatted = [
            None if n is None else format(n, format_spec) for n in numbers.to_pylist()
        ]
        return pa.array(formatted, pa.string())

    return format_numbers(number)
