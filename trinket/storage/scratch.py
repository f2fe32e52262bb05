"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from trinket.storage.location import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty directory shared by all executors and deleted on application exit."""
    folder = (
        Location(spark, _get_shared_folder(spark))
        / f"trinket-{label}-{uuid.uuid4().hex}"
    )
    folder.file_system.mkdirs(folder.hadoop_path)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and return the checkpointed DataFrame."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet so that wide rows benefit from column pruning."""
    spark = rows.sparkSession
    path = (create_scratch_folder(spark, label) / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        folder = _get_local_folder(spark)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _get_local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = Location(spark, "file://" + tempfile.mkdtemp(prefix="trinket-"))
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path
