"""Parsing for catalogue CSV exports, where each file has its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from trinket.functions.common import evaluate_once, sum_if
from trinket.functions.csv_text import extract_first_record, split_fields, split_records
from trinket.functions.text import VALUE_TYPES, null_if_missing, value_type_rank

# Maps export header names to catalogue column names.
HEADER_TO_COLUMN = {
    "id": "product_id",
    "gender": "gender",
    "articleType": "article_type",
    "baseColour": "base_colour",
    "season": "season",
    "year": "model_year",
    "name": "display_name",
    "material": "material",
}
REQUIRED_HEADERS = ("id", "articleType")
EXPORT_COLUMNS = tuple(HEADER_TO_COLUMN.values())

TOO_MANY_FIELDS = "too_many_fields"
CHUNK_RECORDS = 2048


def parse_csv_headers(files: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``header`` of every file, including empty files."""
    first_parts = _ensure_parts(files).filter(col("records_before") == 0)
    first_records = first_parts.select(
        "file_path", extract_first_record("csv_text").alias("record")
    )
    headers = first_records.groupBy("file_path").agg(F.max("record").alias("record"))
    return headers.select("file_path", split_fields("record").alias("header"))


def collect_header_names(headers: DataFrame) -> list[str]:
    """Return the required header names, followed by all other names in code point order.

    Files missing a required header are ignored.
    """
    names = headers.filter(has_required_headers()).select(explode("header")).distinct()
    return [
        *REQUIRED_HEADERS,
        *sorted({name for (name,) in names.collect()} - {*REQUIRED_HEADERS}),
    ]


def csv_chunks(files: DataFrame, chunk_records: int = CHUNK_RECORDS) -> DataFrame:
    """Split each ``csv_text`` into chunks at record boundaries.

    ``files`` has one row per file, or per file part as returned by ``read_csv_parts``. Each chunk
    has its file's ``file_path``, ``modified_at`` and ``header``, its raw records in ``texts``, and
    its starting record number in ``first_record_no``. The header is record 0.

    File parts and single-chunk files are not shuffled. The chunks of larger files are
    repartitioned across the cluster, since one file can hold most of the records.
    """
    if _is_split_into_parts(files):
        return _split_into_chunks(files, chunk_records)
    first_lines = substring_index("csv_text", "\n", chunk_records + 1)
    is_large = octet_length(first_lines) < octet_length("csv_text")
    small_file_chunks, large_file_chunks = (
        _split_into_chunks(files.filter(predicate), chunk_records)
        for predicate in (~is_large, is_large)
    )
    return small_file_chunks.union(
        large_file_chunks.repartition("file_path", "first_record_no")
    )


def _split_into_chunks(files: DataFrame, chunk_records: int) -> DataFrame:
    records = _ensure_parts(files).withColumn(
        "records", evaluate_once(split_records("csv_text"))
    )
    header = split_fields(coalesce("header_text", get("records", 0)))
    with_header = records.filter(size("records") > 0).withColumn("header", header)
    chunks = transform(
        sequence(lit(0), size("records") - 1, lit(chunk_records)),
        lambda start: struct(
            (col("records_before") + start).alias("first_record_no"),
            F.slice("records", start + 1, chunk_records).alias("texts"),
        ),
    )
    return with_header.select("file_path", "modified_at", "header", inline(chunks))


def parse_values_by_header(chunks: DataFrame) -> DataFrame:
    """Return ``file_path`` and a ``values`` map keyed by header name for each well-formed record."""
    values = transform("header", lambda _, index: null_if_missing(get("fields", index)))
    records = _rows(chunks).filter(
        (col("record_no") > 0) & (size("fields") <= size("header"))
    )
    return records.select(
        "file_path", map_from_arrays("header", values).alias("values")
    )


def parse_catalog_records(chunks: DataFrame) -> DataFrame:
    """Parse chunks into one row per data record, including invalid records.

    Each row has the catalogue columns with missing-value markers replaced by null, source metadata
    (``file_path``, ``modified_at``, ``record_no``, ``record_text``, ``field_count``), the values
    of any unmapped headers as sorted ``other_columns`` entries, and a rejection ``reason``,
    which is null for valid records.
    """
    field_indices = {
        f"_at_{name}": (array_position("header", header) - 1).cast("int")
        for header, name in HEADER_TO_COLUMN.items()
    }
    rows = _rows(chunks.withColumns({**field_indices, "_others": _extra_headers()}))
    values = [
        null_if_missing(get("fields", col(f"_at_{name}"))).alias(name)
        for name in EXPORT_COLUMNS
    ]
    other_columns = transform(
        "_others",
        lambda entry: struct(
            entry["header"].alias("key"),
            null_if_missing(get("fields", entry["place"])).alias("value"),
        ),
    )
    records = rows.filter(col("record_no") > 0).select(
        "file_path",
        "modified_at",
        "record_no",
        "record_text",
        size("fields").alias("field_count"),
        size("header").alias("_header_count"),
        *values,
        other_columns.alias("other_columns"),
    )
    rejection_reason = (
        when(col("field_count") > col("_header_count"), TOO_MANY_FIELDS)
        .when(col("product_id").isNull(), "missing_id")
        .when(col("article_type").isNull(), "missing_type")
    )
    return records.withColumn("reason", rejection_reason).drop("_header_count")


def is_well_formed() -> Column:
    """Return a predicate for records with no more fields than their header."""
    return ~col("reason").eqNullSafe(TOO_MANY_FIELDS)


def is_clean() -> Column:
    """Return a predicate for well-formed records with a product ID and an article type."""
    return col("reason").isNull()


def has_required_headers() -> Column:
    """Return a predicate for files whose ``header`` contains all ``REQUIRED_HEADERS``."""
    return size(array_except(lit(list(REQUIRED_HEADERS)), "header")) == 0


def column_types(chunks: DataFrame) -> DataFrame:
    """Count non-missing values and infer the narrowest data type for each column of each file."""
    rows = _rows(chunks).filter(size("fields") <= size("header"))
    cells = rows.select(
        "file_path",
        (col("record_no") == 0).alias("is_header"),
        posexplode("fields").alias("place", "text"),
    )
    value = when(~col("is_header"), null_if_missing("text"))
    type_ranks = cells.select(
        "file_path",
        (col("place") + 1).alias("column_no"),
        when(col("is_header"), col("text")).alias("column_name"),
        value_type_rank(value).alias("type_rank"),
    )
    # Count first so most rows go through a hash aggregate; max() on a string needs a sort aggregate.
    type_counts = type_ranks.groupBy(type_ranks.columns).count()
    return type_counts.groupBy("file_path", "column_no").agg(
        F.max("column_name").alias("column_name"),
        sum_if(col("type_rank") > 0, "count").alias("filled"),
        get(lit(list(VALUE_TYPES)), F.max("type_rank")).alias("inferred_type"),
    )


def _is_split_into_parts(files: DataFrame) -> bool:
    return "records_before" in files.columns


def _ensure_parts(files: DataFrame) -> DataFrame:
    """Add the part metadata columns if missing, treating each whole file as a single part."""
    part_defaults = {
        "records_before": lit(0).cast("bigint"),
        "header_text": lit(None).cast("string"),
    }
    return files if _is_split_into_parts(files) else files.withColumns(part_defaults)


def _rows(chunks: DataFrame) -> DataFrame:
    records = chunks.select("*", posexplode("texts").alias("_offset", "record_text"))
    numbered = records.withColumn("record_no", col("first_record_no") + col("_offset"))
    return numbered.drop("texts").withColumn(
        "fields", evaluate_once(split_fields("record_text"))
    )


def _extra_headers() -> Column:
    indexed_headers = transform(
        "header",
        lambda header, index: struct(header.alias("header"), index.alias("place")),
    )
    return sort_array(
        F.filter(
            indexed_headers, lambda entry: ~entry["header"].isin(*HEADER_TO_COLUMN)
        )
    )
