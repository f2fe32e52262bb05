import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import collect_dicts
from trinket.llm.quality import drop_repetitive, evaluate_quality, build_suffix_array


def find_repeated_positions(tokens, ngram_size):
    ngrams = [
        tuple(tokens[i : i + ngram_size]) for i in range(len(tokens) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        i + k
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(ngram_size)
    }


@given(st.lists(st.integers(0, 2), max_size=70))
@hypothesis_settings(deadline=None, database=None)
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, -1]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    for previous, current, length in zip(suffix_array, suffix_array[1:], lcp[1:]):
        assert (
            symbols[previous : previous + length] == symbols[current : current + length]
        )
        assert symbols[previous + length] != symbols[current + length]


def test_quality_metrics_match_brute_force(spark, like_a_cluster):
    rng = random.Random(1)
    alphabet = ["a", "b", "é", "#", " ", " ", "\n", "\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(80)
    ]
    texts += [
        generate_text(1, 150_000, 300),
        generate_text(2, 60),
        generate_text(2, 60),
        "ha " * 50_000,
    ]
    metrics_df = evaluate_quality(documents(spark, texts))
    assert "Exchange" not in get_physical_plan(metrics_df)

    rows = collect_dicts(metrics_df)
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        text, tokens = row["text"] or "", words(row["text"])
        lines = [line for line in text.split("\n") if words(line)]
        n_repeat_words, covered_positions = len(
            find_repeated_positions(tokens, 3)
        ), find_repeated_positions(tokens, 5)
        assert row["n_words"] == len(tokens)
        assert row["word_chars"] == sum(map(len, tokens))
        assert row["n_symbols"] == sum(map(text.count, "#*$%&|<>"))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert (row["n_repeat_words"], row["covered_words"]) == (
            n_repeat_words,
            len(covered_positions),
        )
        assert row["base_failed"] == (
            len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
        )
        span_words = [
            w
            for span in row["repeat_spans"]
            for w in words(text[slice(*span.values())])
        ]
        assert span_words == [tokens[i] for i in sorted(covered_positions)]
        if (longest := row["longest_repeat"]) < 1000:
            assert not longest or find_repeated_positions(tokens, longest)
            assert not find_repeated_positions(tokens, longest + 1)
        else:
            assert longest == 49_999


def test_each_threshold_rejects_documents_independently(spark):
    texts = {
        "clean": generate_text(1, 50),
        "short": generate_text(1, 49),
        "one repeated line": f"{generate_text(2, 12)}\n{generate_text(3, 100)}\n{generate_text(2, 12)}",
        "two fifths copied": f"{generate_text(2, 20)} {generate_text(3, 60)} {generate_text(2, 20)}",
        "one long repeat": f"{generate_text(2, 201)} {generate_text(3, 5000)} {generate_text(2, 201)}",
    }
    filtered_df = drop_repetitive(documents(spark, list(texts.values())))
    assert {list(texts)[row.doc_id] for row in filtered_df.collect()} == {
        "clean",
        "one repeated line",
    }


def test_duplicate_rows_and_conflicting_columns_pass_through(spark):
    docs = documents(spark, [generate_text(1, 80)] * 2 + [None], ids=[None, None, 3])
    docs = with_conflicting_columns(docs, "kept", "_kept", "_record", "N_WORDS")
    assert collect_dicts(drop_repetitive(docs)) == collect_dicts(docs)[:2]
    metric_rows = collect_dicts(evaluate_quality(docs))
    assert [(row["kept"], row["n_words"], row["_record"]) for row in metric_rows] == [
        (True, 80, "mine"),
        (True, 80, "mine"),
        (False, 0, "mine"),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
    assert not evaluate_quality(documents(spark, [None])).first().kept
