"""Helpers for idempotent reruns: fingerprinting inputs and resuming interrupted writes."""

import hashlib
import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, MapType

from trinket.storage.location import Location

_COMPLETE_MARKER = "_SUCCESS"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


def fingerprint(*tables: DataFrame, settings: object = None) -> str:
    """Hash the tables' schemas and rows, ignoring row order, with the repr of ``settings``."""
    checksum_dfs = [
        table.agg(
            lit(index), count("*"), F.sum(_row_hash(table).cast("decimal(28, 0)"))
        )
        for index, table in enumerate(
            _rename_columns_by_position(table) for table in tables
        )
    ]
    checksums = sorted(map(tuple, reduce(DataFrame.union, checksum_dfs).collect()))
    schemas = [table.schema.simpleString() for table in tables]
    return hashlib.sha256(repr((schemas, checksums, settings)).encode()).hexdigest()


def is_complete(folder: Location) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed write."""
    return (folder / _COMPLETE_MARKER).exists()


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that does not commit files left pending by a killed job."""
    return df.write.mode("append").option(_ATTEMPT_ID_KEY, secrets.randbits(31))


def write_idempotently(
    df: DataFrame,
    folder: Location,
    save: Callable[[DataFrame], None],
    load: Callable[[], DataFrame],
) -> None:
    """Write the rows of ``df`` missing from ``folder``, which must be absent or hold a subset.

    ``save`` must write with ``create_append_writer``, and ``load`` reads the existing rows.
    """
    if not is_complete(folder):
        save(_except_all(df, load()) if folder.exists() else df)


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))


def _row_hash(df: DataFrame) -> Column:
    """Hash each row, including per-column null flags because Spark's hash skips nulls."""
    values = [
        (
            col(field.name)
            if isinstance(field.dataType, AtomicType)
            else to_json(field.name)
        )
        for field in df.schema
    ]
    return xxhash64(*values, *map(isnull, df.columns))


def _except_all(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the multiset difference. Spark cannot compare maps, so their entries are compared."""
    map_columns = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    entries = {name: map_entries(name) for name in map_columns}
    missing_df = df.withColumns(entries).exceptAll(existing_df.withColumns(entries))
    return missing_df.withColumns(
        {name: map_from_entries(name) for name in map_columns}
    )
