"""Read and write directories as DataFrames with one row per file.

Tasks list, read and write files through Arrow file systems (local or mounted, HDFS, S3, GCS,
Azure). Spark's binary file source would hold the whole listing on the driver, and it skips empty
and hidden files, which raw data audits must include.
"""

import posixpath
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from trinket.scaling.joins import get_shuffle_partitions
from trinket.storage.location import Location
from trinket.storage.scratch import materialize

_ENTRY_DDL = (
    "file_path string, modified_at timestamp, size_bytes bigint, is_folder boolean"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 16


def list_folder(root: Location) -> DataFrame:
    """Recursively list each file's ``file_path``, ``modified_at`` and ``size_bytes``.

    The result is empty if ``root`` does not exist.

    Each directory level is listed in parallel and materialized as Parquet so Spark knows its size.
    A checkpoint would inherit the size estimate of the single seed row, causing joins to broadcast
    the listing, or anything derived from it, regardless of its actual size.
    """
    root_uri = root.uri

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_file_system(root_uri)
        folders = (path for batch in batches for path in batch["file_path"].to_pylist())
        entries = (
            entry for folder in folders for entry in _list_children(file_system, folder)
        )
        for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(entry_batch), _ENTRY_ARROW_SCHEMA)

    levels = []
    folders = root.spark.sql("SELECT '' AS file_path")
    num_partitions = get_shuffle_partitions(folders)
    while not folders.isEmpty():
        levels.append(
            materialize(folders.mapInArrow(list_children, _ENTRY_DDL), "listing")
        )
        folders = (
            levels[-1].filter("is_folder").repartition(num_partitions, "file_path")
        )
    files = (
        reduce(DataFrame.unionByName, levels)
        .filter(~col("is_folder"))
        .drop("is_folder")
    )
    return files.repartition(num_partitions, "file_path")


def with_contents(listing: DataFrame, root: Location) -> DataFrame:
    """Add ``file_bytes`` to a listing. Files are opened only by queries that use that column."""
    root_uri = root.uri

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system = open_file_system(root_uri)
        for paths in batches:
            for path_batch in batched(paths.to_pylist(), _FILES_PER_BATCH):
                yield pa.array(
                    [_read_file_bytes(file_system, path) for path in path_batch],
                    pa.binary(),
                )

    return listing.withColumn("file_bytes", read_files("file_path"))


def write_files(files: DataFrame, root: Location) -> int:
    """Write each row's ``file_bytes`` to ``file_path`` under a new directory; return the count."""
    root.file_system.mkdirs(root.hadoop_path)
    root_uri = root.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_file_system(root_uri)
        created_folders = {""}
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"{path!r} would lie outside the output folder")
                if (folder := posixpath.dirname(path)) not in created_folders:
                    file_system.create_dir(folder)
                    created_folders.add(folder)
                with file_system.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"written": [len(batch)]})

    counts = files.select("file_path", "file_bytes").mapInArrow(
        write_partition, "written bigint"
    )
    return counts.agg(F.sum("written")).first()[0] or 0


def open_file_system(root_uri: str) -> fs.FileSystem:
    """Return an Arrow file system that resolves paths relative to ``root_uri``."""
    file_system, path = fs.FileSystem.from_uri(root_uri.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, file_system)


def _list_children(file_system: fs.FileSystem, folder: str) -> Iterator[dict]:
    for info in file_system.get_file_info(
        fs.FileSelector(folder, allow_not_found=True)
    ):
        if info.type in (fs.FileType.File, fs.FileType.Directory):
            yield dict(
                zip(
                    _ENTRY_ARROW_SCHEMA.names,
                    (info.path, info.mtime, info.size, not info.is_file),
                )
            )


def _read_file_bytes(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as stream:
        return stream.read()
