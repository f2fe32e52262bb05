"""Skew-resistant joins to lookup tables with one row per join key."""

from collections.abc import Sequence
from copy import copy
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from trinket.storage.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 << 20
HASHED_BYTES_PER_TASK = 32 << 20
_ROW_OVERHEAD_BYTES = 32
# The Bloom filter packs 64 bits per row, so it is capped at about two million rows of two bigints.
SIEVE_BITS = 1 << 27

HOT_KEY_ROWS = 20_000
SAMPLE_FRACTION = 0.001
# Any key beyond this limit accounts for under 0.1% of the rows and uses the regular join.
MAX_HOT_KEYS = 1000


def join_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    use_all_tasks: bool = False,
) -> DataFrame:
    """Left join ``rows`` to ``lookup_table``, which must have at most one row per key.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation, so rows with hot keys are repartitioned evenly and joined separately against their
    few lookup rows. Hot keys are detected by sampling, which affects the plan but never the result.
    Sampling requires an extra scan of the keys, so ``rows`` should be cheap to scan.

    Spark sizes tasks by bytes. Set ``use_all_tasks`` if expensive per-row work follows the join.
    """
    keys = list(keys)
    num_partitions = get_shuffle_partitions(rows)
    is_hot = _build_hot_key_predicate(rows, keys)
    regular_rows = rows if is_hot is None else rows.filter(~is_hot)
    joined = _left_join(
        (
            regular_rows.repartition(num_partitions, *keys)
            if use_all_tasks
            else regular_rows
        ),
        lookup_table,
        keys,
    )
    if is_hot is None:
        return joined
    hot_rows = rows.filter(is_hot).repartition(num_partitions)
    return joined.union(
        _left_join(
            hot_rows, SmallTable(lookup_table.filter(is_hot)).as_build_side(), keys
        )
    )


class SmallTable:
    """A typically small table (e.g. one row per class), checkpointed and sized for broadcast joins."""

    def __init__(self, table: DataFrame):
        self.rows = checkpoint(table)
        row_bytes = octet_length(to_json(struct(*table.columns))) + _ROW_OVERHEAD_BYTES
        self._bytes = self.rows.agg(F.sum(row_bytes)).first()[0] or 0
        self.fits = self._bytes <= MAX_BROADCAST_BYTES

    def view(self, *columns: Column | str) -> "SmallTable":
        """Select or rename columns, reusing the existing checkpoint and size estimate."""
        projected = copy(self)
        projected.rows = self.rows.select(*columns)
        return projected

    def as_build_side(self) -> DataFrame:
        """Return the rows with a broadcast hint if small enough, otherwise a shuffle hash hint.

        Neither strategy sorts the probe side, and broadcasting also avoids shuffling it.
        """
        return broadcast(self.rows) if self.fits else self.rows.hint("shuffle_hash")

    def add_to(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left join like ``join_lookup``, without shuffling ``rows`` if this table can be broadcast."""
        if self.fits:
            return _left_join(rows, self.as_build_side(), list(keys))
        return join_lookup(rows, self.rows, keys)

    def match(self, rows: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
        """Inner join wide ``rows``, one per key, to this table without sorting them.

        This table is broadcast if small enough. Otherwise ``rows`` is prefiltered and shuffled once
        into enough partitions to keep each hash table small. If ``tasks`` is set, the result is
        coalesced to as few as that many partitions, subject to the same hash table size limit.
        """
        if self.fits:
            return rows.join(self.as_build_side(), key)
        min_partitions = 1 + self._bytes // HASHED_BYTES_PER_TASK
        num_partitions = max(get_shuffle_partitions(rows), min_partitions)
        build_side = self.rows.repartition(num_partitions, key).hint("shuffle_hash")
        matched = (
            prefilter_by_keys(rows, self.rows, key)
            .repartition(num_partitions, key)
            .join(build_side, key)
        )
        return matched.coalesce(max(tasks, min_partitions)) if tasks else matched


def prefilter_by_keys(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``members``, without shuffling ``rows``.

    Uses a broadcast, single-hash Bloom filter of ``SIEVE_BITS`` bits. Matching rows are never
    dropped, but the false positive rate grows with the number of members.
    """
    bit_index = pmod(xxhash64(key), SIEVE_BITS)
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bloom_filter = checkpoint(
        members.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bloom_filter), is_set, "left_semi")


def flag_members(
    rows: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``members``, typically a small table."""
    member_keys = members.select(key, lit(True).alias(flag_col)).distinct()
    return (
        SmallTable(member_keys)
        .add_to(rows, [key])
        .withColumn(flag_col, isnotnull(flag_col))
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _left_join(rows: DataFrame, lookup_table: DataFrame, keys: list[str]) -> DataFrame:
    value_cols = [name for name in lookup_table.columns if name not in keys]
    return rows.join(lookup_table, keys, "left").select(*rows.columns, *value_cols)


def _build_hot_key_predicate(rows: DataFrame, keys: list[str]) -> Column | None:
    """Return a null-safe predicate covering the hot keys, or None if none are detected."""
    if rows.isStreaming:
        return None
    sample_counts = (
        rows.select(keys).sample(SAMPLE_FRACTION, seed=0).groupBy(keys).count()
    )
    frequent_keys = sample_counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    hot_keys = frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)
    hot_values = {
        key: [row[key] for row in hot_keys if row[key] is not None] for key in keys
    }
    predicates = [isnull(key) | col(key).isin(hot_values[key]) for key in keys]
    return reduce(and_, predicates) if hot_keys else None
