"""Convert raw documents to token ids: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` that consumes the full output of the
previous stage. All but the last preserve the ``documents`` schema. Every stage processes texts
without truncation, passes extra columns through regardless of name, and returns an empty DataFrame
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from trinket.llm.columns import sanitize_text, unique_column_name
from trinket.llm.mixing import SourceMix
from trinket.llm.near_duplicates import drop_near_duplicates
from trinket.llm.pii import mask_personal_data
from trinket.llm.quality import drop_repetitive
from trinket.llm.queries import build_cyclic_weights, load_default_codec, read_documents
from trinket.storage.scratch import checkpoint, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short or too repetitive. Only ``text`` is checked."""
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Duplicate rows collapse to one. Rows with a null id or no words never match and are retained.
    """
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    All rows are retained, including duplicates. A null text yields null ``text`` and ``n_chars``.
    """
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target size.

    Output follows the schedule order, which preserves the source weights over any contiguous range.
    Null is treated as a separate source. Duplicate input rows count once, and texts with no words
    are dropped.
    """
    return SourceMix(docs, build_cyclic_weights(docs)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``round_trips`` flags whether they decode to the text.

    All rows are retained, and a null or empty text yields no ids. Output columns overwrite existing
    columns of the same name.
    """
    temp_col_name = unique_column_name(docs, "_trip")
    round_trip = col(temp_col_name)
    output_columns = {
        "token_ids": round_trip["ids"],
        "n_tokens": size(round_trip["ids"]).cast("bigint"),
        "round_trips": round_trip["text"] == sanitize_text("text"),
    }
    encoded = docs.withColumn(
        temp_col_name, load_default_codec(spark).round_trip("text")
    )
    return encoded.withColumns(output_columns).drop(temp_col_name, "text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage.

    Stages from source mixing onward use checkpoints, since Parquet reads do not preserve row order.
    """
    docs = read_documents(spark, sf_dir)
    is_ordered = False
    for name, stage in STAGES:
        is_ordered |= stage is mix_sources
        docs = stage(spark, docs, sf_dir)
        docs = checkpoint(docs) if is_ordered else materialize(docs, name)
    return docs
