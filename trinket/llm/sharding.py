"""Range-partition records into shards of nearly equal byte size. Rows are processed in the JVM.

A size-weighted sample of the keys gives the initial splitters, with several ranges per shard. Exact
range sizes are then computed. Any range that is too large for one task or crosses a shard boundary
is resampled and split, until no such range remains. A shard consists of consecutive ranges, so its
records are numbered in parallel and shuffled only once.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType

from trinket.llm.columns import nested_literal, unique_column_name
from trinket.llm.ranges import SplitRequest, KeyRanges
from trinket.scaling.joins import get_shuffle_partitions
from trinket.sources.tables import write_with_schema
from trinket.storage.location import Location
from trinket.storage.scratch import checkpoint

RECORD_HEADER_BYTES = 8
MIN_RANGES_PER_SHARD = 8
# Margin on each side of a shard boundary, as a fraction of its range, to allow for sampling error.
_MARGIN = 0.07


class _RangeStats(NamedTuple):
    size: int = 0
    rows: int = 0
    keys: int = 0


@dataclass(frozen=True)
class ShardPlan:
    """Key ranges, with the shard and starting slot assigned to each."""

    ranges: KeyRanges
    shards: list[int]
    first_slots: list[int]


def record_size(text_col: str = "text") -> Column:
    """Return a record's stored size in bytes: its UTF-8 text (0 if null) plus a length header."""
    return zeroifnull(octet_length(text_col)).cast("bigint") + RECORD_HEADER_BYTES


def content_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a pseudorandom sort key that keeps duplicate texts adjacent, ordered by id."""
    return struct(xxhash64(text_col).alias("content"), col(id_col).alias("id"))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, the row's 0-based index in its shard in key order.

    ``key`` consists of strings and integers; nulls sort first. Each shard boundary deviates from
    its ideal offset by at most ``tolerance`` times the shard size, or by half the bytes of the key
    at that boundary. Rows with equal keys go to the same shard and task, so end the key with an id
    to avoid skew. A ``size`` that is null or below 1 counts as 1. With too few rows or none, shards
    are left empty. Other columns are preserved unless an output column has the same name. ``df`` is
    read twice.
    """
    plan = plan_shards(df, num_shards, key, size, tolerance, seed)
    key_col = unique_column_name(df, "_key")
    range_col = unique_column_name(df, "_range")
    bucketed_df = df.withColumn(key_col, key).withColumn(
        range_col, plan.ranges.index(col(key_col))
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    first_slot = nested_literal(plan.first_slots, ArrayType(LongType()))[col(range_col)]
    shard = nested_literal(plan.shards, ArrayType(IntegerType()))[col(range_col)]
    sharded_df = bucketed_df.withColumns(
        {"shard": shard, "slot": first_slot + index_in_range}
    )
    return sharded_df.drop(key_col, range_col)


def write_shards(docs: DataFrame, num_shards: int, output: Location) -> None:
    """Write documents to a new directory partitioned by ``shard``, each file sorted by ``slot``."""
    sharded_df = assign_shards(docs, num_shards, content_key(), record_size())
    write_with_schema(
        sharded_df.sortWithinPartitions("shard", "slot"), output, ["shard"]
    )


def plan_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tolerance: float,
    seed: int,
) -> ShardPlan:
    """Compute key ranges and assign them to shards, collecting only samples and per-range totals."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    weight = greatest(size.cast("bigint"), lit(1))
    keys = checkpoint(
        df.select(key.alias("key"), weight.alias("size"))
        .groupBy("key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    )
    ranges_per_shard = max(
        MIN_RANGES_PER_SHARD, math.ceil(4 * get_shuffle_partitions(df) / num_shards)
    )
    ranges = KeyRanges(keys.schema["key"].dataType)
    for sample_seed in count(seed):
        range_stats = _compute_range_stats(keys, ranges)
        offsets = [0, *accumulate(stats.size for stats in range_stats)]
        shard_size = max(offsets[-1], 1) / num_shards
        split_requests = {
            index: request
            for index, (offset, stats) in enumerate(zip(offsets, range_stats))
            if (
                request := _plan_range_split(
                    offset, stats, shard_size, shard_size / ranges_per_shard, tolerance
                )
            )
        }
        if not split_requests:
            break
        ranges = ranges.subdivide(keys, split_requests, sample_seed)

    shard_ids = []
    first_slots = []
    shard_row_counts = Counter()
    for offset, stats in zip(offsets, range_stats):
        shard = min(int((offset + stats.size / 2) / shard_size), num_shards - 1)
        shard_ids.append(shard)
        first_slots.append(shard_row_counts[shard])
        shard_row_counts[shard] += stats.rows
    return ShardPlan(ranges, shard_ids, first_slots)


def _compute_range_stats(keys: DataFrame, ranges: KeyRanges) -> list[_RangeStats]:
    totals_df = keys.groupBy(ranges.index(col("key"))).agg(
        F.sum("size"), F.sum("rows"), F.count("*")
    )
    range_stats = [_RangeStats()] * len(ranges)
    for index, *totals in totals_df.collect():
        range_stats[index] = _RangeStats(*totals)
    return range_stats


def _plan_range_split(
    offset: int,
    stats: _RangeStats,
    shard_size: float,
    target_range_size: float,
    tolerance: float,
) -> SplitRequest | None:
    """Return a split request if a multi-key range is too large or crosses a shard boundary."""
    if stats.keys < 2:
        return None
    if stats.size > 2 * target_range_size:
        return SplitRequest.even(stats.size, round(stats.size / target_range_size))
    bytes_to_boundary = -offset % shard_size
    if min(bytes_to_boundary, stats.size - bytes_to_boundary) <= tolerance * shard_size:
        return None
    fraction = bytes_to_boundary / stats.size
    return SplitRequest(stats.size, [fraction - _MARGIN, fraction, fraction + _MARGIN])
