import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts
from trinket.llm import bpe
from trinket.llm.queries import TOKENIZER_FILE, load_default_codec
from trinket.llm.tokens import BytePairCodec, decode_tokens, encode_texts
from trinket.sources.tables import create_small_df


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def assert_encoding_matches(tokenizer, texts):
    encoder = bpe.Encoder(bpe.parse_vocabulary(tokenizer.to_str().encode()))
    for batch in (texts[::2], texts[1::2]):
        for text, ids in zip(
            batch, encoder.encode(pa.array(batch)).to_pylist(), strict=True
        ):
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids, ascii(
                text[:200]
            )


def test_encoding_matches_reference_on_random_edge_cases(library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 10)
    rng = random.Random(0)
    parts = [
        *"'''stmdS  \n\t\r\x1c\x85\xa0\u2003\u30001²Ⅷ.!é漢😀\u0301\0",
        "re",
        "ll",
        "ve",
        "the",
    ]
    parts += ["<|endoftext|>", "<|endof", "text|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(10_000)]
    assert_encoding_matches(library, texts)


def test_handles_cached_pretokens_and_pair_cache_collisions(library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PAIRS", 3)
    cached_text = f"{generate_text(1, 500)}<|endoftext|>"
    new_text = generate_text(2, 500)
    assert_encoding_matches(
        library, [cached_text, cached_text, "", f"{new_text} {cached_text}"]
    )


def test_encodes_empty_and_fully_cached_batches(library):
    encoder = bpe.Encoder(bpe.parse_vocabulary(library.to_str().encode()))
    for text in ("", "the same again", "the same again", ""):
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_pretokenization_matches_reference_across_unicode_planes(library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    data, offsets = bpe.batches.to_flat_bytes(pa.array([text]))
    sizes = [
        len(pretoken) for pretoken, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert (
        bpe.find_pretoken_bounds(data, offsets, []).tolist()
        == bpe.batches.sizes_to_offsets(sizes).tolist()
    )


def test_encodes_long_pretokens(library):
    unspaced_text = generate_text(1, 20_000).replace(" ", "")
    repetitive_texts = ["a" * 50_001, " " * 9_999 + "x", "=-" * 9_000, "0" * 777]
    assert_encoding_matches(library, [unspaced_text, *repetitive_texts])


def test_does_not_emit_tokens_unreachable_by_merges(library):
    config = json.loads(library.to_str())
    vocab = {
        token: idx for token, idx in config["model"]["vocab"].items() if len(token) == 1
    }
    merges = [["b", "c"], ["a", "b"], ["ab", "c"], ["a", "a"], ["aa", "a"], ["c", "a"]]
    vocab |= {"".join(pair): 256 + rank for rank, pair in enumerate(merges)}
    config["model"] |= {"vocab": vocab, "merges": merges}
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc", k=9)) for _ in range(500)]
    assert_encoding_matches(
        Tokenizer.from_str(json.dumps(config | {"added_tokens": []})), texts
    )


def test_dataframe_encode_decode_round_trip(spark, library, like_a_cluster):
    codec = load_default_codec(spark)
    docs_df = documents(
        spark, EDGE_CASE_TEXTS * 2 + [generate_text(1, 100_000), "a <|endoftext|> b"]
    )
    encoded_df = encode_texts(
        with_conflicting_columns(docs_df, "token_ids", "n_tokens"), codec
    )
    rows = collect_dicts(
        decode_tokens(encoded_df.withColumnRenamed("text", "original"), codec)
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        assert row["text"] == (row["original"] or "")
        assert (
            row["token_ids"]
            == library.encode(row["text"], add_special_tokens=False).ids
        )
        assert (row["n_tokens"], row["odd.name"]) == (len(row["token_ids"]), "mine")
    assert encode_texts(documents(spark, []), codec).isEmpty()


def test_decodes_invalid_token_sequences(spark, library, path):
    sequences = [[], [127], [64, 99_999, 50_256], [172, 253, 64]]
    df = create_small_df(
        spark,
        [(ids,) for ids in [*sequences, None, [None, -1]]],
        "token_ids array<int>",
    )
    codec = BytePairCodec(spark, f"file://{path}")
    texts = [row.text for row in decode_tokens(df, codec).collect()]
    assert texts == [
        library.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + ["", ""]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
