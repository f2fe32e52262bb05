"""Row positions and running aggregates within groups of any size.

A window function processes each group in a single task. These operators split each group into
ordered blocks, process the blocks in parallel, and combine only one summary row per block across
the group. Grouping columns must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from trinket.functions.common import ColumnOrName, column, integer_divide
from trinket.scaling.joins import SmallTable, get_shuffle_partitions
from trinket.storage.scratch import checkpoint

BLOCK_ROWS = 16_384

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum over preceding rows, which is zero for the first row."""
    return RunningAggregate(
        column(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum over preceding rows, which is null if none of them has a value."""
    return RunningAggregate(column(value), F.max, greatest)


def counter_reaches_limit(rows: DataFrame, counter_col: str, limit: int) -> bool:
    """Return whether the absolute value of ``counter_col`` is at least ``limit`` in any row.

    Parquet footer statistics can usually answer this without a full scan.
    """
    return not rows.filter(~col(counter_col).between(1 - limit, limit - 1)).isEmpty()


def block_from_hash(rows: DataFrame, hash_col: ColumnOrName) -> Column:
    """Return block IDs for rows ordered by a 64-bit hash, with a few blocks per shuffle partition."""
    return shiftright(hash_col, 62 - get_shuffle_partitions(rows).bit_length())


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    block_id: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, aggregated over the preceding rows in each group.

    ``block_id`` must be non-decreasing in ``order``. It affects partitioning but not the result.
    ``rows`` is scanned twice.
    """
    with_blocks = rows.withColumn("_block", block_id)
    block_key = [*group_cols, "_block"]
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    preceding_rows = (
        Window.partitionBy(*block_key)
        .orderBy(*order)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )

    block_aggs, prefix_aggs, result_cols = [], [], []
    for name, measure in measures.items():
        carry_col = f"_carry_{name}"
        agg_expr = measure.aggregate(measure.value)
        block_aggs.append(agg_expr.alias(carry_col))
        prefix_aggs.append(
            measure.aggregate(col(carry_col)).over(preceding_blocks).alias(carry_col)
        )
        result_cols.append(
            measure.combine(col(carry_col), agg_expr.over(preceding_rows)).alias(name)
        )
    block_prefixes = (
        with_blocks.groupBy(block_key).agg(*block_aggs).select(*block_key, *prefix_aggs)
    )
    return with_blocks.join(block_prefixes, block_key, "left").select(
        *rows.columns, *result_cols
    )


def with_running_aggregates_by_counter(
    rows: DataFrame,
    group_cols: Sequence[str],
    counter_col: str,
    has_long_groups: bool,
    **measures: RunningAggregate,
) -> DataFrame:
    """Like ``with_running_aggregates``, but ordered by a counter that is unique within each group.

    ``has_long_groups`` indicates whether the counter reaches ``BLOCK_ROWS`` (see
    ``counter_reaches_limit``). If not, each group is a single block and a plain window is enough.
    """
    if has_long_groups:
        block_id = integer_divide(counter_col, BLOCK_ROWS)
        return with_running_aggregates(
            checkpoint(rows), group_cols, [counter_col], block_id, **measures
        )
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy(counter_col)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    return rows.withColumns(
        {
            name: measure.combine(
                lit(None), measure.aggregate(measure.value).over(preceding_rows)
            )
            for name, measure in measures.items()
        }
    )


def with_positions(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the group's size as ``group_rows``.

    Blocks come from Spark's range partitioning, so this handles any distribution of sort keys.
    The range boundaries are sampled, so the sorted rows are checkpointed before they are counted.
    """
    sort_key = [*group_cols, *order]
    sorted_rows = checkpoint(
        rows.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    block_key = [*group_cols, "_block"]
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_block")) - col("_rows")
    block_offsets = (
        sorted_rows.groupBy(block_key)
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *block_key,
            (preceding_count - col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    position = (col("_serial") + col("_shift")).alias("position")
    with_offsets = SmallTable(block_offsets).add_to(sorted_rows, block_key)
    return with_offsets.select(*rows.columns, position, "group_rows")


def replicate(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value (at least 1), adding a 0-based ``copy_no``.

    The copies of a single row are generated in blocks across multiple tasks.
    """
    last_copy_no = col(count_col) - 1
    block_starts = sequence(
        lit(0).cast("bigint"), last_copy_no, lit(BLOCK_ROWS).cast("bigint")
    )
    blocks = rows.withColumn("_start", explode(block_starts))
    copy_numbers = sequence(
        "_start", least(col("_start") + (BLOCK_ROWS - 1), last_copy_no)
    )
    repartitioned = blocks.repartition(get_shuffle_partitions(rows))
    return repartitioned.select(*rows.columns, explode(copy_numbers).alias("copy_no"))


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies the window group limit in each task before the shuffle, so large groups are safe.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= limit)
