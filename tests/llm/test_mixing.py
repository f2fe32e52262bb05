import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows, collect_dicts
from trinket.llm.mixing import SourceMix, MixSettings, find_golden_stride
from trinket.llm.queries import build_cyclic_weights
from trinket.sources.tables import create_small_df

SOURCES = ("hot", "a", "hot", None, "hot", "", "Z", "hot", "é")
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 20_000),
    *(generate_text(seed, seed * 7 % 90) for seed in range(200)),
]
SETTINGS = MixSettings(block_tokens=64)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_targets_met(usage):
    sizes, sampled_tokens = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    targets = reference_targets(sizes)
    for row in usage:
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(sampled_tokens[row["source"]] - row["target"]) <= 0.5


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(spark, TEXTS, SOURCES)
    return SourceMix(docs, build_cyclic_weights(docs), SETTINGS)


@pytest.fixture(scope="module")
def usage(mix):
    return collect_dicts(mix.usage().drop("document"))


def test_every_source_meets_its_target(usage):
    assert {row["doc_id"]: row["size"] for row in usage} == dict(
        enumerate(len(words(text)) for text in TEXTS)
    )
    assert_targets_met(usage)


def test_blocks_are_full_match_usage_and_preserve_source_proportions(mix, usage):
    blocks = sorted(collect_dicts(mix.blocks()), key=lambda block: block["slot"])
    assert [block["slot"] for block in blocks] == list(range(len(blocks)))
    partial_block_counts = Counter(
        block["source"] for block in blocks if len(block["words"]) != 64
    )
    assert max(partial_block_counts.values()) == 1

    expected = (
        w for row in usage for w in (words(TEXTS[row["doc_id"]]) * 2)[: row["taken"]]
    )
    assert Counter(word for block in blocks for word in block["words"]) == Counter(
        expected
    )

    totals = Counter(block["source"] for block in blocks)
    running_counts = Counter()
    for n_seen, block in enumerate(blocks, 1):
        running_counts[block["source"]] += 1
        assert all(
            abs(running_counts[s] - n * n_seen / len(blocks)) < 4
            for s, n in totals.items()
        )


def test_usage_lists_slots_for_each_document(mix, usage):
    segments = mix.pieces.collect()
    for row in usage:
        assert row["slots"] == sorted(
            {s.slot for s in segments if s.doc_id == row["doc_id"]}
        )


@pytest.mark.parametrize("cluster", ["like_a_cluster", "beyond_the_limits"])
def test_sampled_documents_follow_schedule_order(spark, request, cluster):
    request.getfixturevalue(cluster)
    docs = documents(
        spark, [generate_text(seed, 32) for seed in range(120)], ("a", "b", "c")
    )
    mix = SourceMix(docs, build_cyclic_weights(docs), SETTINGS)
    segments = mix.pieces.orderBy("slot", "offset").collect()
    expected = [segment.doc_id for segment in segments if segment.words >= 16]
    assert [row.doc_id for row in mix.documents().collect()] == expected


def test_mix_is_unaffected_by_duplicates_conflicting_columns_and_partitioning(
    spark, usage, beyond_the_limits
):
    docs = documents(spark, TEXTS, SOURCES)
    docs = with_conflicting_columns(
        docs.union(docs).repartition(5), "size", "row", "document", "rank"
    )
    mixed = SourceMix(docs, build_cyclic_weights(docs), SETTINGS).documents()
    assert mixed.columns == docs.columns
    copy_counts = {
        row["doc_id"]: int(row["taken"] / max(row["size"], 1) + 0.5) for row in usage
    }
    expected = [(doc_id, TEXTS[doc_id]) for doc_id in Counter(copy_counts).elements()]
    assert_same_rows(mixed.select("doc_id", "text"), expected)


def test_full_rows_are_shuffled_once(spark, like_a_cluster, capsys):
    docs = documents(spark, TEXTS, SOURCES)
    SourceMix(docs, build_cyclic_weights(docs), SETTINGS).documents().explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("row#" in columns for columns in exchange_inputs) == 1


def test_handles_missing_weights_and_unreachable_budget(spark):
    docs = documents(spark, ["a b c", "d e", "f"], ("x", "y", "z"), ids=[None, 1, 2])
    weights = create_small_df(
        spark, [("x", 1.0), ("y", math.nan)], "source string, weight double"
    )
    usage = SourceMix(docs, weights).usage().select("doc_id", "target", "taken")
    assert_same_rows(usage, [(None, 6.0, 6), (1, 0.0, 0), (2, 0.0, 0)])


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    docs = documents(spark, texts)
    usage = (
        SourceMix(docs, build_cyclic_weights(docs)).usage().select("target", "taken")
    )
    assert_same_rows(usage, [(0.0, 0)] * len(texts))


def test_golden_stride_is_coprime_with_length():
    assert all(
        math.gcd(find_golden_stride(n), n) == 1
        for n in [*range(1, 300), 30030**3, 2**40]
    )
