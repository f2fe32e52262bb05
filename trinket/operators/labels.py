"""Label encoding: map article types to zero-based class indices in code point order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from trinket.functions.common import sum_if
from trinket.operators.split import split_count_aggregates
from trinket.reporting import log
from trinket.scaling.joins import SmallTable
from trinket.scaling.ordering import with_positions
from trinket.storage.scratch import checkpoint
from trinket.vocabulary import TRAIN, VAL


def build_label_dictionary(split_rows: DataFrame) -> DataFrame:
    """Return ``article_type``, ``label_idx`` and ``num_classes`` for each type in the train split."""
    train_rows = split_rows.filter(col("split_name") == TRAIN)
    return _assign_label_indexes(train_rows.select("article_type").distinct())


def label_split(split_rows: DataFrame) -> DataFrame:
    """Add ``label_idx`` to both splits using the training types, and warn about unseen types."""
    counts = checkpoint(
        split_rows.groupBy("article_type").agg(*split_count_aggregates())
    )
    in_train = col("train_rows") > 0
    if unseen_count := counts.agg(sum_if(~in_train, "val_rows")).first()[0]:
        log.warning(
            "Validation rows of a type that training never sees: %d", unseen_count
        )
    return encode_labels(
        split_rows, SmallTable(_assign_label_indexes(counts.filter(in_train)))
    )


def encode_labels(df: DataFrame, dictionary: SmallTable) -> DataFrame:
    """Add ``label_idx``, which is null for types missing from the dictionary."""
    return dictionary.view("article_type", "label_idx").add_to(df, ["article_type"])


def decode_labels(
    df: DataFrame, dictionary: SmallTable, index_col: str, output_col: str
) -> DataFrame:
    """Add the article type for ``index_col`` as ``output_col``, or null for an unknown index."""
    lookup = dictionary.view(
        col("label_idx").alias(index_col), col("article_type").alias(output_col)
    )
    return lookup.add_to(df, [index_col])


def compare_dictionaries(split_rows: DataFrame) -> DataFrame:
    """Report the label index mismatches that encoding each split independently would cause."""
    counts = split_rows.groupBy("split_name", "article_type").agg(count("*").alias("n"))
    indexed = with_positions(counts, ["split_name"], ["article_type"])
    in_train, in_val = (col("split_name") == name for name in (TRAIN, VAL))
    index = col("position").cast("int")
    types = indexed.groupBy("article_type").agg(
        F.max(when(in_train, index)).alias("train_idx"),
        F.max(when(in_val, index)).alias("val_idx"),
        sum_if(in_val, "n").alias("val_rows"),
    )
    finding = (
        when(col("train_idx").isNull(), "val_only")
        .when(col("val_idx").isNull(), "train_only")
        .when(col("train_idx") != col("val_idx"), "shifted")
        .otherwise("same")
    )
    return types.withColumn("finding", finding)


def _assign_label_indexes(types: DataFrame) -> DataFrame:
    return with_positions(types, [], ["article_type"]).select(
        "article_type",
        col("position").cast("int").alias("label_idx"),
        col("group_rows").cast("int").alias("num_classes"),
    )
