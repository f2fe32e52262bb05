"""Test the built-in queries on the sample tables against SQL or Python reference results."""

import hashlib
import os
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tests.llm.corpus import words
from tests.llm.test_chat import learned
from tests.llm.test_mixing import assert_targets_met
from tests.llm.test_pii import reference_base_spans
from tests.llm.test_quality import find_repeated_positions
from tests.llm.test_sharding import group_by_shard
from tests.support.compare import assert_same_rows, collect_dicts
from trinket.llm import queries
from trinket.sources.tables import table_path


@pytest.fixture(scope="module")
def beside_documents(spark, sample_dir):
    """Return a function that runs a query and pairs each result row with its source document."""
    docs = (
        pq.read_table(table_path(sample_dir, "documents")).sort_by("doc_id").to_pylist()
    )

    def run_query(query):
        rows = sorted(
            collect_dicts(query(spark, sample_dir)), key=lambda row: row["doc_id"]
        )
        assert [row["doc_id"] for row in rows] == [doc["doc_id"] for doc in docs]
        return [
            (row, doc | {"text": doc["text"] or ""}) for row, doc in zip(rows, docs)
        ]

    return run_query


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "url_verdicts", "near_duplicate_components"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = conn.sql(getattr(queries, f"{name.upper()}_SQL")).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected.to_pylist())


def test_personal_data_spans(beside_documents):
    extra_pii_types = set()
    for row, doc in beside_documents(queries.personal_data_spans):
        base_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(doc["text"])
        ]
        assert row["base_sha256"] == sha256(",".join(base_spans).encode())
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(
                span.startswith(pii_type) for span in base_spans
            )
        spans = row["spans"].split(",") if row["spans"] else []
        assert [span for span in spans if span in base_spans] == base_spans
        extra_pii_types |= {
            span.split(":")[0] for span in spans if span not in base_spans
        }
        assert not spans or any(map(str.isdigit, doc["text"]))
    assert "secret" in extra_pii_types


def test_source_mix(beside_documents):
    pairs = beside_documents(queries.source_mix)
    assert all(row["size"] == len(words(doc["text"])) for row, doc in pairs)
    assert_targets_met([row for row, _ in pairs])


def test_chat_perspectives(spark, sample_dir):
    turns = pq.read_table(table_path(sample_dir, "conversations")).to_pylist()
    normalized_turns = [
        (t["conv_id"], t["role"] or "unknown", t["text"] or "") for t in turns
    ]
    examples = collect_dicts(queries.chat_perspectives(spark, sample_dir))
    assert_same_rows(
        [
            (e["conv_id"], e["perspective"], message)
            for e in examples
            for message in learned(e)
        ],
        [turn for turn in normalized_turns if turn[1] != "system"],
    )


def test_token_round_trip(beside_documents):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    for row, doc in beside_documents(queries.token_round_trip):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(struct.pack(f"<{len(ids)}I", *ids))
        assert row["decoded_sha256"] == sha256(doc["text"].encode())


def test_repetition_quality(beside_documents):
    pairs = beside_documents(queries.repetition_quality)
    for row, doc in pairs:
        assert row["n_repeat_words"] == len(
            find_repeated_positions(words(doc["text"]), 3)
        )
        assert not (row["kept"] and row["base_failed"])
    kept_flags = [row["kept"] for row, _ in pairs if not row["base_failed"]]
    assert sum(kept_flags) > 0.99 * len(kept_flags)


def test_balanced_shards(beside_documents):
    pairs = beside_documents(queries.balanced_shards)
    for row, doc in pairs:
        content = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 8,
            zlib.crc32(content),
        )
    shards = group_by_shard([row for row, _ in pairs])
    sizes = [
        sum(row["size"] for row in shards[shard]) for shard in range(queries.SHARDS)
    ]
    max_row_size = max(row["size"] for row, _ in pairs)
    assert sizes == pytest.approx(
        [sum(sizes) / len(sizes)] * len(sizes), rel=0.01, abs=max_row_size
    )


def test_language_predictions(beside_documents):
    pairs = beside_documents(queries.language_predictions)
    for row, doc in pairs:
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0)
    labelled = [
        (row, doc)
        for row, doc in pairs
        if row["held_out"] and doc["lang"] and doc["text"]
    ]
    assert sum(row["lang_pred"] == doc["lang"] for row, doc in labelled) > 0.97 * len(
        labelled
    )
