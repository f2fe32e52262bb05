"""Queries that run each operator on a full table, as ``(spark, data_dir) -> DataFrame``.

Where present, the accompanying ``*_SQL`` constant is the equivalent DuckDB query.
"""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from trinket.llm import batches
from trinket.llm.chat import build_perspective_examples
from trinket.llm.columns import WORD_PATTERN
from trinket.llm.language import identify_language, fit_language_identifier
from trinket.llm.mixing import SourceMix
from trinket.llm.near_duplicates import find_near_duplicate_groups
from trinket.llm.pii import BASE_KINDS, find_personal_data
from trinket.llm.quality import evaluate_quality
from trinket.llm.search import quantize, top_inner_products
from trinket.llm.sharding import assign_shards, content_key, record_size
from trinket.llm.tokens import BytePairCodec
from trinket.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, evaluate_urls
from trinket.scaling.ordering import with_positions
from trinket.sources.tables import create_small_df, table_path
from trinket.storage.location import Location
from trinket.storage.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 24
NEIGHBOURS = 20
QUERY_SPACING = 20
VECTOR_SCALE = 64
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# A file up to this size usually has one row group, which only one task can read.
SMALL_FILE_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    location = Location(spark, table_path(data_dir, "documents"))
    if (
        location.file_system.isFile(location.hadoop_path)
        and location.size() <= SMALL_FILE_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def load_default_codec(spark: SparkSession) -> BytePairCodec:
    """Load the byte-level BPE tokenizer from ``$TOKENIZER_DIR``."""
    return BytePairCodec(spark, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")


def build_cyclic_weights(
    docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    sources = with_positions(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight_index = (col("position") % len(weights)).cast("int")
    return sources.select("source", lit(list(weights))[weight_index].alias("weight"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII detected in each document.

    Returns base span counts by kind, a hash of the base spans, and all spans as ``kind:start:end``.
    """

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        span_strings = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    return find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(serialize_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a mix sized at 150% of the corpus, capped at two epochs.

    ``slots`` holds the positions of those words in the schedule.
    """
    mix = SourceMix(
        read_documents(spark, data_dir),
        build_cyclic_weights(read_table(spark, data_dir, "documents")),
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "slots"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with a loss mask."""
    return build_perspective_examples(read_table(spark, data_dir, "conversations"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    digest_udf = arrow_udf(
        _hash_round_trips, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    round_trip = load_default_codec(spark).round_trip("text")
    digests = read_documents(spark, data_dir).select(
        "doc_id", digest_udf(round_trip).alias("digest")
    )
    return digests.select("doc_id", "digest.*")


def _hash_round_trips(trips: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in trips:
        token_ids, texts = batch.field("ids"), batch.field("text")
        token_counts = token_ids.value_lengths().to_numpy().astype("int64")
        id_bytes = token_ids.flatten().to_numpy().astype("<i4", copy=False).view("u1")
        digests = [
            [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]
            for values in (
                batches.from_flat_bytes(
                    id_bytes, 4 * batches.sizes_to_offsets(token_counts)
                ),
                texts,
            )
        ]
        field_names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        yield pa.StructArray.from_arrays([token_counts, *digests], field_names)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th quantized embedding.

    Self-matches are excluded.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(col("id") % QUERY_SPACING == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS).withColumnRenamed(
        "id", "vec_id"
    )


NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({VECTOR_SCALE} * x::DOUBLE)) AS v
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.v, d.v)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id WHERE q.vec_id % {QUERY_SPACING} = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= {NEIGHBOURS}
"""


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, with its pass/fail flags."""
    metrics_df = evaluate_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return metrics_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "covered_words", "longest_repeat"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by byte size."""
    records = read_table(spark, data_dir, "documents").select(
        content_key().alias("key"),
        record_size().alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        materialize(records, "records"), SHARDS, col("key"), col("size")
    )
    return sharded_df.select(
        col("key.id").alias("doc_id"),
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return evaluate_urls(pages, create_small_df(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, '{ALLOW}') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and ``kept`` flag."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 2)), lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted on an 80% training split."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_identifier(docs.filter(~col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id",
        "held_out",
        col("best_language").alias("lang_pred"),
        "score",
        "cross_entropy",
        (col("language") != col("best_language")).alias("rejected"),
    )
