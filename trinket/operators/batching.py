"""Batching, shuffling and random sampling of training rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, struct

from trinket.functions.common import seeded_hash, integer_divide
from trinket.scaling.ordering import (
    with_running_aggregates,
    block_from_hash,
    replicate,
    sum_before,
    with_positions,
)
from trinket.vocabulary import BATCH_SIZE, EPOCHS, SEED, VAL


def assign_batches(
    df: DataFrame,
    group_cols: Sequence[str] = ("split_name",),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split each group into batches ordered by ``row_no``; only the last batch may be partial.

    Adds ``batch_no``, ``slot`` (index within the batch), ``batch_rows`` (rows in the batch) and
    ``batch_count`` (batches in the group).
    """
    batch_no = integer_divide("position", batch_size)
    remaining_rows = col("group_rows") - batch_no * batch_size
    return with_positions(df, group_cols, ["row_no"]).select(
        *df.columns,
        batch_no.alias("batch_no"),
        (col("position") % batch_size).cast("int").alias("slot"),
        least(remaining_rows, lit(batch_size)).cast("int").alias("batch_rows"),
        integer_divide(col("group_rows") + (batch_size - 1), batch_size).alias(
            "batch_count"
        ),
    )


def shuffle_epochs(
    df: DataFrame, epochs: int = EPOCHS, seed: int = SEED, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Shuffle the rows for each epoch, returning the sample and batch number of each ``row_no``."""
    epoch_rows = df.select(
        explode(lit(list(range(1, epochs + 1)))).alias("epoch"), "row_no"
    )
    epoch_rows = epoch_rows.withColumn("_draw", seeded_hash(seed, "epoch", "row_no"))
    block = block_from_hash(epoch_rows, "_draw")
    offset = sum_before(lit(1))
    ranked = with_running_aggregates(
        epoch_rows, ["epoch"], ["_draw", "row_no"], block, sample_no=offset
    )
    batch_no = integer_divide("sample_no", batch_size).alias("batch_no")
    return ranked.select("epoch", "row_no", "sample_no", batch_no)


def assign_row_numbers(split_rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a unique ``row_no`` in a shuffled order that depends only on the rows and the seed.

    Training rows get even numbers and validation rows get odd numbers, so changing one split does
    not renumber the other.
    """
    columns = split_rows.columns
    distinct = split_rows.groupBy(columns).agg(count("*").alias("_copies"))
    hashed = distinct.withColumn("_draw", seeded_hash(seed, *columns))
    block = block_from_hash(hashed, "_draw")
    offset = sum_before("_copies")
    ranked = with_running_aggregates(
        hashed, ["split_name"], ["_draw", *columns], block, _before=offset
    )
    row_no = 2 * (col("_before") + col("copy_no")) + (col("split_name") == VAL).cast(
        "int"
    )
    return replicate(ranked, "_copies").select(row_no.alias("row_no"), *columns)


def sample_one_per_group(
    df: DataFrame, group_col: str, key_col: str, seed: int = SEED
) -> DataFrame:
    """Sample one row uniformly from each group and add the group size as ``candidates``.

    ``key_col`` must uniquely identify a row.
    """
    other_cols = [name for name in df.columns if name not in (group_col, key_col)]
    sort_key = struct(seeded_hash(seed, key_col).alias("_draw"), key_col, *other_cols)
    sampled = df.groupBy(group_col).agg(
        count("*").alias("candidates"), F.min(sort_key).alias("_pick")
    )
    return sampled.select(group_col, "candidates", "_pick.*").drop("_draw")


def sample_one_across_groups(
    df: DataFrame, group_col: str, key_col: str, seed: int = SEED
) -> DataFrame:
    """Sample a single row, giving each group equal probability regardless of its size."""
    sampled = sample_one_per_group(df, group_col, key_col, seed)
    return (
        sampled.orderBy(seeded_hash(seed, group_col), group_col)
        .limit(1)
        .select(df.columns)
    )
