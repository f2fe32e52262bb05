"""All PII in this file is synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts
from trinket.llm.mixing import SourceMix
from trinket.llm.queries import build_cyclic_weights, load_default_codec
from trinket.llm.tokens import decode_tokens
from trinket.storage.scratch import materialize


def test_each_stage_produces_expected_output(spark):
    clean_texts = [generate_text(seed, 100) for seed in range(20)]
    pii_text = f"{generate_text(50, 99)} jo@mail.example.org"
    texts = [
        *clean_texts,
        pii_text,
        clean_texts[0],
        clean_texts[1] + " more",
        clean_texts[2],
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(23), 2, *range(100, 100 + len(EDGE_CASE_TEXTS))]
    docs = documents(spark, texts, ("a", None, "b"), (None,), ids)
    docs = with_conflicting_columns(docs, "kept", "spans", "size", "row", "id", "_trip")
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""), name)
        results.append(collect_dicts(docs))
    filtered, deduplicated, masked, mixed, encoded = results

    assert sorted(row["doc_id"] for row in filtered) == sorted(ids[:24])
    assert sorted(row["doc_id"] for row in deduplicated) == list(range(21))
    expected = dict(enumerate([*clean_texts, f"{generate_text(50, 99)} [EMAIL]"]))
    assert {row["doc_id"]: row["text"] for row in masked} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in masked)
    # The first source is capped at 1400 of the 3150-word budget; the others split the rest 1:2.
    assert Counter(row["source"] for row in mixed) == {"a": 14, "b": 6, None: 12}
    assert len(encoded) == len(mixed) and all(row["round_trips"] for row in encoded)
    for row in collect_dicts(decode_tokens(docs, load_default_codec(spark))):
        assert row["text"] == expected[row["doc_id"]]


def test_output_preserves_mix_order(spark, tmp_path, like_a_cluster):
    docs = documents(
        spark, [generate_text(seed, 512) for seed in range(48)], ("a", "b", "c")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    segments = (
        SourceMix(docs, build_cyclic_weights(docs))
        .pieces.orderBy("slot", "offset")
        .collect()
    )
    expected = [segment.doc_id for segment in segments if segment.words >= 256]
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == expected


@pytest.mark.parametrize(
    ("texts", "rows"), [([], 0), ([None, generate_text(0, 150_000)], 2)]
)
def test_run_handles_empty_input_and_very_long_text(spark, tmp_path, texts, rows):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).filter("round_trips").count() == rows
    )
