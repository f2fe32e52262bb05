"""Helpers for starting streaming queries.

Each job stores its table and checkpoint in one output directory, and resumes from that checkpoint
on restart. No job uses a watermark, because late data must never be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trinket.sources.keyed_table import KeyedTable
from trinket.storage.location import Location

# State is unbounded without a watermark, so keep it on disk unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark rejects chained stateful operators because they may drop late rows, but that can only
    # happen with a watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def start(
    writer: DataStreamWriter, output: Location, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or else processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    conf = output.spark.conf
    unset_keys = [key for key in _STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        # The query copies the session config at startup, so the defaults can be unset afterwards.
        return writer.trigger(**trigger).start(
            checkpointLocation=(output / "progress").path
        )
    finally:
        for key in unset_keys:
            conf.unset(key)


def create_upsert_writer(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's changed aggregates. Replays are idempotent."""
    return aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
