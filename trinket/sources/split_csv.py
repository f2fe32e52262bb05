"""Read and write split metadata as CSV, for trainers that do not support Parquet."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trinket.functions.text import null_if_missing
from trinket.storage.location import Location
from trinket.storage.reruns import create_append_writer, fingerprint, write_idempotently
from trinket.storage.versions import VersionedFolder
from trinket.vocabulary import SPLITS

# Standard, lossless CSV: quotes are escaped by doubling, all other characters are literal,
# and a fixed line separator stops the reader from normalizing line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each), so limit their size.
_RECORDS_PER_FILE = 250_000
_CASE_SENSITIVE_KEY = "spark.sql.caseSensitive"


def metadata_path(folder: Location, split_name: str) -> Location:
    """Return a split's metadata path: one CSV file, or a directory of CSV files with headers."""
    return folder / f"{split_name}_metadata.csv"


def write_split_csv(
    df: DataFrame, folder: Location, header: Sequence[str] | None = None
) -> None:
    """Write each split as CSV without the ``split_name`` column, resuming any interrupted write.

    ``header`` renames the remaining columns by position and may contain any distinct strings.
    """
    for split_name in SPLITS:
        split_df = _nullify_missing_markers(
            df.filter(col("split_name") == split_name).drop("split_name")
        )
        _write_csv(
            split_df, metadata_path(folder, split_name), header or split_df.columns
        )


def publish_split_csv(df: DataFrame, output: Location) -> None:
    """Publish the split CSV files as a new version of ``output``, unless the data is unchanged."""
    VersionedFolder(output).publish_once(
        fingerprint(df), lambda version: write_split_csv(df, version)
    )


def read_split_csv(output: Location, schema: StructType) -> DataFrame:
    """Read both splits with their original schema, converting missing-value markers to null."""
    version = VersionedFolder(output).current()
    file_schema = StructType([field for field in schema if field.name != "split_name"])
    split_dfs = (
        _read_csv(metadata_path(version, name), file_schema).withColumn(
            "split_name", lit(name)
        )
        for name in SPLITS
    )
    return reduce(DataFrame.union, split_dfs).select(schema.names)


def _write_csv(df: DataFrame, folder: Location, header: Sequence[str]) -> None:
    def append_rows(pending_df: DataFrame) -> None:
        # Temporarily enable case sensitivity, or Spark rejects columns that differ only in case.
        conf = folder.spark.conf
        previous_value = conf.get(_CASE_SENSITIVE_KEY)
        conf.set(_CASE_SENSITIVE_KEY, True)
        try:
            writer = create_append_writer(pending_df.toDF(*header)).options(
                **_CSV_OPTIONS, quoteAll=True
            )
            writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(folder.path)
        finally:
            conf.set(_CASE_SENSITIVE_KEY, previous_value)

    write_idempotently(df, folder, append_rows, lambda: _read_csv(folder, df.schema))


def _read_csv(folder: Location, schema: StructType) -> DataFrame:
    reader = folder.spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True)
    return _nullify_missing_markers(reader.csv(folder.path))


def _nullify_missing_markers(df: DataFrame) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: null_if_missing(name) for name in string_columns})
