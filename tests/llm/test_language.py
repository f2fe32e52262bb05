"""The languages in this file are synthetic, generated from lists of syllables."""

import math
import random
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_dicts
from trinket.functions.common import seeded_hash
from trinket.llm.kneser_ney import ALPHABET_SIZE, count_ngrams, estimate_models
from trinket.llm.language import (
    LanguageSettings,
    identify_language,
    fit_language_identifier,
)

SYLLABLES = {
    "aa": "ka ri mo ta ne shi".split(),
    "bb": "ka ri lu ton ber sch".split(),
    "cc": "жи ло ва ну ре ст".split(),
    "unseen": "qu yx wz ph gh aa".split(),
}


def generate_language_text(language, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def reference_cross_entropy(examples, text, order):
    def extract_ngrams(line):
        return [("^" * (order - 1) + line)[i : i + order] for i in range(len(line))]

    counts = {
        order: Counter(ngram for line in examples for ngram in extract_ngrams(line))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        order_counts = counts[len(ngram)]
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        n1, n2 = (list(order_counts.values()).count(frequency) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        backoff_mass = discount * len(successor_counts) * probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        text
    )


def count_shuffle_records(spark, action):
    """Run the action and return the total number of shuffle records written by its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.fixture(scope="module")
def identifier(spark):
    labels = ("aa", "bb", "cc", None)
    texts = [
        generate_language_text(labels[i % 4] or "unseen", i, 20 + i % 30)
        for i in range(1200)
    ]
    return fit_language_identifier(
        documents(spark, [*texts, None, "", "123"], langs=labels)
    )


@pytest.mark.parametrize("limit", [0, 150, 10**6])
def test_ngram_counts_are_independent_of_flush_threshold(spark, like_a_cluster, limit):
    labels = ("aa", "bb", "cc")
    texts = [generate_language_text(labels[i % 3], i, i % 5) for i in range(120)]
    expected = Counter(
        (labels[i % 3], f"^^{text}"[start : start + 3])
        for i, text in enumerate(texts)
        for start in range(len(text))
    )
    examples = documents(spark, texts, langs=labels).union(
        documents(spark, ["1"], langs=(None,))
    )
    counts = count_ngrams(examples.select("lang", "text"), 3, limit).collect()
    assert {(lang, ngram): count for lang, ngram, count in counts} == expected


def test_flags_add_count_column_without_adding_rows(spark):
    examples = documents(spark, ["aab", "ac", "ac", ""]).selectExpr(
        "text", "doc_id > 0 AS later"
    )
    counts = count_ngrams(examples, 1, flags=["later"])
    assert_same_rows(counts, [("a", 4, 2), ("b", 1, 0), ("c", 2, 2)])


def test_thresholds_use_models_trained_without_calibration_fold(spark):
    texts = [generate_language_text("aa", i, 4) for i in range(20)]
    examples = documents(spark, [*texts, *texts[:5]], langs=("aa",))
    assignments = examples.select(
        "text", (seeded_hash(0, "text") % 2 == 0).alias("calibrates")
    ).collect()
    train_texts, calibration_texts = (
        [text for text, flag in assignments if flag == held_out]
        for held_out in (False, True)
    )
    max_entropy = max(
        reference_cross_entropy(train_texts, text, 3) for text in calibration_texts
    )

    invalid_docs = documents(
        spark, [None, "", "12", "kari"], langs=("aa", "aa", "aa", None)
    )
    settings = LanguageSettings(order=3, calibration_folds=2)
    fitted_identifier = fit_language_identifier(examples.union(invalid_docs), settings)
    assert fitted_identifier.limits == [math.ceil(max_entropy * 64) / 64]


def test_cross_entropies_match_reference_implementation(spark, like_a_cluster):
    texts = [generate_language_text(("aa", "bb")[i % 2], i, 3) for i in range(30)]
    counts = count_ngrams(
        documents(spark, texts, langs=("aa", "bb")).select("lang", "text"), 4
    )
    raw_to_normalized = {"KARI,  12 mo!": "kari mo ", "k": "k", " tonжx": "tonжx"}
    actual, lengths = estimate_models(counts, 4, 10**6).cross_entropies(
        pa.array([*raw_to_normalized, ""])
    )
    corpora = texts[::2], texts[1::2]
    expected = [
        [reference_cross_entropy(corpus, text, 4) for corpus in corpora]
        for text in raw_to_normalized.values()
    ]
    assert actual[:-1] == pytest.approx(np.array(expected), rel=1e-5)
    assert lengths.tolist() == [8, 1, 5, 0]


@pytest.mark.parametrize("order", [1, 2, 5])
def test_duplicate_counts_are_summed_for_any_ngram_order(spark, order):
    texts = ["kari mo", "жи\U00020000e\u0301 жи", "k", ""]
    counts = count_ngrams(
        documents(spark, texts, langs=("aa",)).select("lang", "text"), order
    )
    models = estimate_models(counts.union(counts), order, 10**6)
    actual, _ = models.cross_entropies(pa.array(texts[:3]))
    expected = [reference_cross_entropy(texts * 2, text, order) for text in texts[:3]]
    assert actual[:, 0] == pytest.approx(expected, rel=1e-5)


def test_estimation_bounds_shuffle_records_per_ngram(spark):
    text = "".join(random.Random(0).choices("abcdef", k=50_000))
    counts = count_ngrams(
        documents(spark, [text]).select("lang", "text"), 5
    ).localCheckpoint()
    assert (
        0
        < count_shuffle_records(spark, lambda: estimate_models(counts, 5, 10**6))
        < 3 * counts.count()
    )


def test_retains_all_ngrams_with_many_skewed_labels(spark):
    rng = random.Random(0)
    long_text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3000))
    texts = [long_text, *(generate_language_text("aa", i, 2) for i in range(99))]
    labels = tuple(f"l{i:02}" for i in range(100))
    counts = count_ngrams(
        documents(spark, texts, langs=labels).select("lang", "text"), 5
    )
    models = estimate_models(counts, 5, LanguageSettings().max_values)
    actual, _ = models.cross_entropies(pa.array([long_text[:40]]))
    expected = [reference_cross_entropy([text], long_text[:40], 5) for text in texts]
    assert actual[0] == pytest.approx(expected, rel=1e-5)


def test_join_fallback_matches_broadcast_results(spark, like_a_cluster):
    labels = ("hot",) * 200 + tuple(f"l{i}" for i in range(99))
    texts = [
        generate_language_text("bb" if label == "hot" else "aa", i, 12)
        for i, label in enumerate(labels)
    ]
    examples = documents(spark, texts, langs=labels)
    broadcast = fit_language_identifier(examples)
    join_based = fit_language_identifier(examples, LanguageSettings(max_values=60))
    assert (join_based.sharpness, join_based.limits) == (
        broadcast.sharpness,
        broadcast.limits,
    )
    assert join_based.models.entries.count() == len(broadcast.models.values)

    docs = documents(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_language_text("cc", 0, 5)]
    )
    docs = with_conflicting_columns(docs.union(docs), "_digest", "_fit", "bundle")
    actual, expected = (
        identify_language(docs, model) for model in (join_based, broadcast)
    )
    assert actual.columns == expected.columns
    assert Counter(map(repr, actual.collect())) == Counter(
        map(repr, expected.collect())
    )
    assert_same_rows(identify_language(documents(spark, []), join_based), [])


def test_model_probabilities_sum_to_one(spark):
    examples = documents(spark, [generate_language_text("bb", 0, 500)]).select(
        "lang", "text"
    )
    models = estimate_models(
        count_ngrams(examples, 3), 3, LanguageSettings().max_values
    )

    letters = sorted(set("".join(SYLLABLES["bb"]) + " "))
    texts = pa.array(["ka" + suffix for suffix in ("", "ж", *letters)])
    entropies, lengths = models.cross_entropies(texts)
    p_context, p_unseen, *p_seen = 2 ** -(entropies[:, 0] * lengths)
    assert (
        sum(p_seen) + p_unseen * (ALPHABET_SIZE - len(letters))
    ) / p_context == pytest.approx(1, 1e-4)


def test_classifies_held_out_texts_and_rejects_unseen_language(spark, identifier):
    labels = tuple(SYLLABLES)
    texts = [
        generate_language_text(labels[i % 4], 5000 + i, 100_000 if i == 0 else 35)
        for i in range(400)
    ]
    rows = collect_dicts(
        identify_language(documents(spark, texts, langs=labels), identifier)
    )
    known_rows = [row for row in rows if row["lang"] != "unseen"]
    assert all(
        row["best_language"] == row["lang"] and 0.9 < row["score"] <= 1
        for row in known_rows
    )
    assert sum(row["language"] == row["lang"] for row in known_rows) > 0.9 * len(
        known_rows
    )
    assert {row["language"] for row in rows if row["lang"] == "unseen"} == {"und"}


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "\u0301"] * 2
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "_fit", "language"
    )
    rows = collect_dicts(identify_language(docs, identifier).drop("doc_id"))
    assert rows[: len(rows) // 2] == rows[len(rows) // 2 :]
    for row in rows:
        assert row["_fit"] == "mine"
        if any(map(str.isalpha, row["text"] or "")):
            assert row["best_language"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["best_language"], row["language"], row["score"]) == (
                "und",
                "und",
                0,
            )


def test_handles_empty_input_and_empty_training_set(spark, identifier):
    assert identify_language(documents(spark, []), identifier).isEmpty()
    untrained_identifier = fit_language_identifier(documents(spark, []))
    row = identify_language(documents(spark, ["kari"]), untrained_identifier).first()
    assert (row.best_language, row.score) == ("und", 0)
