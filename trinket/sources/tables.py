"""Parquet I/O for input tables (``<name>.parquet`` in a data directory) and job outputs."""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trinket.storage.location import Location
from trinket.storage.reruns import create_append_writer, write_idempotently
from trinket.storage.versions import VersionedFolder

_SCHEMA_FILE = "_schema.json"

# One row per file in a directory. Paths are relative to that directory.
FILE_SCHEMA = (
    "file_path string, modified_at timestamp, size_bytes bigint, file_bytes binary"
)

SCHEMAS = {
    "style_files": "file_path string, modified_at timestamp, csv_text string",
    "styles": """
        product_id string, gender string, article_type string, base_colour string, season string,
        model_year string, display_name string""",
    "accessory_types": "article_type string",
    "image_files": FILE_SCHEMA,
    "processed_files": FILE_SCHEMA,
    "split_rows": """
        row_no bigint, split_name string, product_id string, article_type string,
        base_colour string, season string, display_name string""",
    "image_features": """
        product_id string, backbone string, extracted_at timestamp, features array<float>""",
    "checkpoints": """
        checkpoint_id bigint, run_id bigint, checkpoint_name string, backbone string, epoch int,
        val_acc double, num_classes int, categories array<string>,
        hidden_weight array<array<float>>, hidden_bias array<float>,
        norm_weight array<float>, norm_bias array<float>,
        out_weight array<array<float>>, out_bias array<float>""",
    "logit_log": """
        run_id bigint, epoch int, split_name string, sample_no bigint, product_id string,
        label_idx int, logits array<float>, logged_at timestamp""",
    "epoch_log": """
        run_id bigint, phase int, phase_epoch int, train_loss double, val_loss double,
        train_acc double, val_acc double, logged_at timestamp""",
    "history_files": "run_id bigint, modified_at timestamp, json_text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = 10_000
) -> DataFrame:
    """Stream a table's Parquet files, splitting any backlog into micro-batches."""
    # The streaming source requires a directory or glob. Use a glob so single files work too.
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", table_path(data_dir, name))
    glob_pattern = f"{escaped_path[:-1]}[{escaped_path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(glob_pattern)


def create_arrow_table(rows: Sequence[tuple], schema: str | StructType) -> pa.Table:
    """Create an Arrow table from a few rows and a Spark schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_with_schema(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write a new table with a schema file, so the schema is preserved even if the table is empty.

    Retrying with the same data after an interruption appends only the missing rows.
    """
    write_idempotently(
        df,
        folder,
        lambda pending_df: create_append_writer(pending_df).parquet(
            folder.path, partitionBy=list(partition_by) or None
        ),
        lambda: folder.spark.read.schema(df.schema)
        .parquet(folder.path)
        .select(df.columns),
    )
    if not (folder / _SCHEMA_FILE).exists():
        (folder / _SCHEMA_FILE).write_bytes(df.schema.json().encode())


def read_with_schema(folder: Location) -> DataFrame:
    """Read a table written by ``write_with_schema``."""
    schema = StructType.fromJson(json.loads((folder / _SCHEMA_FILE).read_bytes()))
    return folder.spark.read.schema(schema).parquet(folder.path).select(schema.names)


def publish_table(df: DataFrame, output: Location) -> None:
    """Atomically publish a DataFrame as a new version of ``output``."""
    with VersionedFolder(output).publish() as version:
        write_with_schema(df, version / "rows")


def read_published(output: Location) -> DataFrame:
    """Read the latest published version of a table."""
    return read_with_schema(VersionedFolder(output).current() / "rows")
