"""Live tables of predictions, training metrics and run status."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, struct
from pyspark.sql.streaming import StreamingQuery

from trinket.operators.features import filter_valid_vectors
from trinket.operators.history import EPOCH_KEY, get_latest_attempts
from trinket.operators.metrics import compute_hourly_metrics
from trinket.operators.schedule import run_status
from trinket.operators.scoring import predict
from trinket.scaling.joins import flag_members
from trinket.sources.checkpoints import Checkpoint
from trinket.sources.keyed_table import KeyedTable
from trinket.storage.location import Location
from trinket.storage.scratch import checkpoint
from trinket.streaming.running import start, create_upsert_writer


class LivePredictions:
    """Classifies incoming vectors and upserts the prediction for each product's latest vector."""

    _SCHEMA = (
        "product_id string, extracted_at timestamp, predicted string, confidence double"
    )

    def __init__(self, output: Location, model: Checkpoint):
        self._output = output
        self._table = KeyedTable(output / "predictions", ["product_id"])
        self._model = model

    def start(self, features: DataFrame, interval: str | None = None) -> StreamingQuery:
        vectors_df = filter_valid_vectors(
            features, {self._model.backbone: self._model.head.width}
        )
        # Score before aggregating to keep vectors out of the shuffle and the state store.
        latest_df = (
            predict(vectors_df, self._model.head)
            .groupBy("product_id")
            .agg(
                F.max(struct("extracted_at", "predicted", "confidence")).alias("latest")
            )
            .select("product_id", "latest.*")
        )
        return start(
            create_upsert_writer(latest_df, self._table), self._output, interval
        )

    def read(self) -> DataFrame:
        return self._table.read(self._SCHEMA)


class HourlyMetrics:
    """Maintains loss and accuracy per run, split and hour from incoming model outputs.

    Duplicates can arrive at any time, so the deduplication state holds one bit per row seen.
    """

    _SCHEMA = """
        run_id bigint, split_name string, hour_start timestamp, scored_rows bigint,
        skipped_rows bigint, mean_loss double, accuracy_pct double"""

    def __init__(self, output: Location):
        self._output = output
        self._table = KeyedTable(
            output / "metrics", ["run_id", "split_name", "hour_start"]
        )

    def start(
        self, logit_log: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start(
            create_upsert_writer(compute_hourly_metrics(logit_log), self._table),
            self._output,
            interval,
        )

    def read(self) -> DataFrame:
        return self._table.read(self._SCHEMA)


class TrainingMonitor:
    """Tracks each run's progress, best accuracy and next learning rate.

    A late or retried epoch can change the schedule from that epoch on, so fixed-size state per run
    is not enough. Epochs are stored in a table instead, and each micro-batch replays affected runs.
    """

    _SCHEMA = """
        run_id bigint, epochs_logged bigint, last_phase int, last_phase_epoch int,
        last_val_acc double, best_val_acc double, lr_next double"""

    def __init__(self, output: Location):
        self._output = output
        self._epochs = KeyedTable(output / "epochs", EPOCH_KEY)
        self._status = KeyedTable(output / "status", ["run_id"])

    def start(
        self, epoch_log: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start(
            epoch_log.writeStream.foreachBatch(self._update), self._output, interval
        )

    def read(self) -> DataFrame:
        return self._status.read(self._SCHEMA)

    def _update(self, batch_df: DataFrame, _: int) -> None:
        latest_df = checkpoint(get_latest_attempts(batch_df))
        run_filter = _build_run_id_range_filter(latest_df)
        # Both upserts are idempotent, so it is safe to retry after a failure between them.
        self._epochs.upsert_newer(latest_df, "logged_at", within=run_filter)
        epochs_df = flag_members(
            self._epochs.read().filter(run_filter), latest_df, "run_id", "_touched"
        )
        self._status.upsert(run_status(epochs_df.filter("_touched")))


def _build_run_id_range_filter(df: DataFrame) -> Column:
    """Build a filter of narrow ``run_id`` ranges covering ``df``, for Parquet predicate pushdown.

    Runs are bucketed by the log2 of their distance from the latest run, so that a late row from an
    old run adds a separate range instead of including all the runs in between.
    """
    max_run_id = df.agg(F.max("run_id").cast("double")).scalar()
    bucketed_df = df.withColumn("age", floor(log2(max_run_id - col("run_id") + 1)))
    ranges = bucketed_df.groupBy("age").agg(F.min("run_id"), F.max("run_id")).collect()
    return reduce(
        or_, (col("run_id").between(*bounds) for _, *bounds in ranges), lit(False)
    )
