"""Training run logs, stored as the tables that the metrics, sweep and monitor jobs read."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trinket.sources.tables import SCHEMAS, create_arrow_table, read_table, table_path
from trinket.storage.location import Location
from trinket.storage.reruns import create_append_writer

# Disable dictionary encoding: logits rarely repeat, so Parquet would discard the dictionary anyway.
_LOGITS_WRITE_OPTIONS = {"parquet.enable.dictionary#logits.list.element": "false"}


class RunLogs:
    """The ``logit_log`` and ``epoch_log`` tables in a data directory. One run appends at a time.

    An epoch that is retried after an interruption may log exact duplicates of its outputs.
    """

    def __init__(self, folder: Location):
        self._folder = folder

    def add_outputs(
        self, run_id: int, epoch: int, split_name: str, outputs: DataFrame
    ) -> None:
        """Log ``sample_no``, ``product_id``, ``label_idx`` and ``logits`` for one epoch's split."""
        log_df = outputs.select(
            lit(run_id).cast("bigint").alias("run_id"),
            lit(epoch).alias("epoch"),
            lit(split_name).alias("split_name"),
            "*",
            lit(self._time_of(run_id, epoch)).alias("logged_at"),
        )
        create_append_writer(log_df).options(**_LOGITS_WRITE_OPTIONS).parquet(
            table_path(self._folder.path, "logit_log")
        )

    def add_epoch(
        self, run_id: int, epoch: int, phase: int, phase_epoch: int, **metrics
    ) -> None:
        """Log a completed epoch's losses and accuracies as a single row, without a Spark job."""
        file = (
            self._folder / f"epoch_log.parquet/run-{run_id}-epoch-{epoch:06d}.parquet"
        )
        if not file.exists():
            values = (
                metrics[name]
                for name in ("train_loss", "val_loss", "train_acc", "val_acc")
            )
            row = (run_id, phase, phase_epoch, *values, datetime.now(UTC))
            buffer = pa.BufferOutputStream()
            pq.write_table(create_arrow_table([row], SCHEMAS["epoch_log"]), buffer)
            file.write_bytes(buffer.getvalue().to_pybytes())

    def outputs(self) -> DataFrame:
        return read_table(self._folder.spark, self._folder.path, "logit_log")

    def epochs(self) -> DataFrame:
        return read_table(self._folder.spark, self._folder.path, "epoch_log")

    def _time_of(self, run_id: int, epoch: int) -> datetime:
        """Return the time the epoch was first logged, persisting it on the first call."""
        timestamp_file = self._folder / f"_times/run-{run_id}-epoch-{epoch:06d}"
        if not timestamp_file.exists():
            timestamp_file.write_bytes(datetime.now(UTC).isoformat().encode())
        return datetime.fromisoformat(timestamp_file.read_bytes().decode())
