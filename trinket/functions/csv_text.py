"""Regex-based parsing of CSV text into records and fields.

Spark's CSV reader applies one header to all files and cannot distinguish a record with too many
fields from one with too few. Catalog exports need per-file headers and that distinction, so they
are parsed here, still in the JVM.

A field that starts with a quote extends to its closing quote and may contain commas, line breaks
and doubled quotes. Other quotes, backslashes and lone carriage returns are treated as literals.
All quantifiers are possessive, which keeps matching linear and avoids stack overflows for fields
of any size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from trinket.functions.common import ColumnOrName, column

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}")?+{UNQUOTED_TEXT_PATTERN}'
_BOM_PATTERN = r"\A\x{FEFF}"
_NEXT_RECORD_PATTERN = (
    rf"\G(?:{_BOM_PATTERN})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_QUOTED_PREFIX_PATTERN = rf'\A"({QUOTED_TEXT_PATTERN})"'


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, skipping a leading byte order mark and empty lines."""
    return regexp_extract_all(text, lit(_NEXT_RECORD_PATTERN), 1)


def extract_first_record(text: ColumnOrName) -> Column:
    """Return the first record without scanning the rest, or an empty string if there is none."""
    return regexp_extract(text, _NEXT_RECORD_PATTERN, 1)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted field values, including empty ones."""
    record = column(record)
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ",", -1))


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_PREFIX_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, _QUOTED_PREFIX_PATTERN, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
