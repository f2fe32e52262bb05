"""Exact, deterministic stratified train/validation split, and checks on the resulting split."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from trinket.functions.common import (
    ColumnOrName,
    column,
    seeded_hash,
    percent,
    integer_divide,
)
from trinket.reporting import report
from trinket.scaling.joins import SmallTable, get_shuffle_partitions
from trinket.scaling.ordering import replicate
from trinket.storage.location import Location
from trinket.storage.scratch import checkpoint
from trinket.vocabulary import SEED, TRAIN, TRAIN_RATIO, VAL

_MAX_BUCKET_BITS = 16


def train_size(row_count: ColumnOrName, train_ratio: float) -> Column:
    """Return the number of train rows out of ``row_count``, rounded down."""
    if not 0 <= train_ratio <= 1:
        raise ValueError(f"train_ratio must lie between 0 and 1, not {train_ratio}")
    ratio = Fraction(train_ratio).limit_denominator(10**9)
    return integer_divide(_widen_count(row_count) * ratio.numerator, ratio.denominator)


def split_stratified(
    df: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    seed: int = SEED,
    class_col: str = "article_type",
    report_to: Location | None = None,
) -> DataFrame:
    """Add ``split_name`` and ``train_quota``, the exact number of train rows in each class.

    Rows in each class are ordered by a seeded hash, and the first ``train_quota`` go to train.
    ``class_col`` must not contain nulls. To avoid a full sort, rows are counted per hash bucket to
    find the boundary bucket where each class exceeds its quota. Only rows in that bucket are
    shuffled; all other rows are assigned within their current partition.

    Single-row classes are reported as a table, written to ``report_to`` if provided.
    """
    bucket_bits = min(get_shuffle_partitions(df).bit_length() + 4, _MAX_BUCKET_BITS)
    hashed = df.withColumn("_draw", seeded_hash(seed, *df.columns))
    bucketed = hashed.withColumn("_bucket", shiftright("_draw", 64 - bucket_bits))

    class_counts = _count_class_buckets(bucketed, class_col)
    quotas = _allocate_train_quotas(
        class_counts.drop("_buckets"), class_col, train_ratio
    ).select(class_col, "train_quota")
    boundaries = SmallTable(
        _find_boundary_buckets(class_counts.join(quotas, class_col, "left"), class_col)
    )
    report(
        boundaries.rows.filter("_rows = 1").select(class_col),
        "Classes with a single row",
        report_to,
    )
    joined = boundaries.add_to(bucketed, [class_col])

    is_boundary = col("_bucket").eqNullSafe(col("_cut_bucket"))
    is_before_boundary = col("_cut_bucket").isNull() | (
        col("_bucket") < col("_cut_bucket")
    )
    non_boundary = joined.filter(~is_boundary).select(
        *df.columns, _split_name(is_before_boundary), "train_quota"
    )
    return non_boundary.unionByName(
        _split_boundary_buckets(joined.filter(is_boundary), df.columns, class_col)
    )


def _count_class_buckets(bucketed: DataFrame, class_col: str) -> DataFrame:
    counts = bucketed.groupBy(class_col, "_bucket").agg(F.count("*").alias("n"))
    return counts.groupBy(class_col).agg(
        F.sum("n").alias("_rows"),
        sort_array(collect_list(struct("_bucket", "n"))).alias("_buckets"),
    )


def _allocate_train_quotas(
    class_counts: DataFrame, class_col: str, train_ratio: float
) -> DataFrame:
    """Allocate train quotas by the largest remainder method, prioritizing single-row classes.

    The unpartitioned windows process only one name and count per class.
    """
    global_window = Window.partitionBy()
    with_total = class_counts.withColumn("_total", F.sum("_rows").over(global_window))
    train_total = train_size("_total", train_ratio)
    numerator = _widen_count("_rows") * _widen_count(train_total)
    base_quotas = with_total.withColumns(
        {
            "_floor": integer_divide(numerator, col("_total")),
            "_remainder": numerator % col("_total"),
        }
    )
    rank = row_number().over(
        global_window.orderBy(col("_rows") > 1, desc("_remainder"), class_col)
    )
    gets_extra = rank <= train_total - F.sum("_floor").over(global_window)
    return base_quotas.withColumn(
        "train_quota", col("_floor") + gets_extra.cast("bigint")
    )


def _find_boundary_buckets(quotas: DataFrame, class_col: str) -> DataFrame:
    """Find the first bucket that exceeds each class's quota, and the quota remaining for it."""

    def make_state(bucket: Column, remaining: Column) -> Column:
        return struct(
            bucket.cast("bigint").alias("_cut_bucket"), remaining.alias("_places_left")
        )

    def consume_quota(state: Column, bucket: Column) -> Column:
        remaining = state["_places_left"]
        return (
            when(state["_cut_bucket"].isNotNull(), state)
            .when(
                bucket["n"] <= remaining, make_state(lit(None), remaining - bucket["n"])
            )
            .otherwise(make_state(bucket["_bucket"], remaining))
        )

    boundary = aggregate(
        "_buckets", make_state(lit(None), col("train_quota")), consume_quota
    )
    return quotas.withColumn("_cut", boundary).select(
        class_col, "_rows", "train_quota", "_cut.*"
    )


def _split_boundary_buckets(
    df: DataFrame, columns: list[str], class_col: str
) -> DataFrame:
    """Assign the remaining train quota in hash order. Duplicate rows are ranked only once."""
    distinct = df.groupBy(*columns, "_draw", "train_quota", "_places_left").agg(
        F.count("*").alias("_copies")
    )
    running_total = F.sum("_copies").over(
        Window.partitionBy(class_col).orderBy("_draw", *columns)
    )
    ranked = distinct.withColumn("_before", running_total - col("_copies"))
    is_train = col("_before") + col("copy_no") < col("_places_left")
    return replicate(ranked, "_copies").select(
        *columns, _split_name(is_train), "train_quota"
    )


def _split_name(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(VAL).alias("split_name")


def _widen_count(count: ColumnOrName) -> Column:
    """Cast a count to decimal so that multiplying two counts does not overflow."""
    return column(count).cast("decimal(18, 0)")


def split_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``train_rows`` and ``val_rows``."""
    return [
        count_if(col("split_name") == name).alias(f"{name}_rows")
        for name in (TRAIN, VAL)
    ]


def find_split_violations(catalog: DataFrame, split_df: DataFrame) -> DataFrame:
    """Return products that are leaked, unassigned, stale or miscounted, with their ``fault``."""
    catalog_ids = catalog.select("product_id", lit("catalog").alias("split_name"))
    counts = (
        catalog_ids.unionByName(split_df.select("product_id", "split_name"))
        .groupBy("product_id")
        .agg(
            count_if(col("split_name") == "catalog").alias("catalog_rows"),
            *split_count_aggregates(),
        )
    )
    assigned_count = col("train_rows") + col("val_rows")
    violation = (
        when((col("train_rows") > 0) & (col("val_rows") > 0), "leaked")
        .when(assigned_count == 0, "unassigned")
        .when(col("catalog_rows") == 0, "stale")
        .when(assigned_count != col("catalog_rows"), "miscounted")
    )
    return counts.withColumn("fault", violation).filter(col("fault").isNotNull())


def measure_balance(split_df: DataFrame) -> DataFrame:
    """Check whether each type's validation count is within one row of its proportional share."""
    counts = checkpoint(split_df.groupBy("article_type").agg(*split_count_aggregates()))
    type_rows = col("train_rows") + col("val_rows")
    totals = counts.agg(F.sum(type_rows), F.sum("val_rows")).first()
    total_rows, total_val_rows = (_widen_count(lit(total)) for total in totals)
    scaled_expected = _widen_count(type_rows) * total_val_rows
    return counts.withColumns(
        {
            "val_pct": percent("val_rows", type_rows),
            "expected_val": try_divide(
                scaled_expected.cast("double"), total_rows.cast("double")
            ),
            "is_balanced": F.abs(
                _widen_count("val_rows") * total_rows - scaled_expected
            )
            <= total_rows,
        }
    )
