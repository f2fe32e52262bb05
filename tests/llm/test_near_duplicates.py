import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows, collect_dicts
from trinket.llm import components, hamming
from trinket.llm.components import connected_components
from trinket.llm.near_duplicates import (
    drop_near_duplicates,
    minhash,
    find_near_duplicate_groups,
    build_shingle_sets,
)
from trinket.sources.tables import create_small_df


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def brute_force_duplicate_groups(texts):
    shingles = []
    for text in texts:
        tokens = words((text or "").encode().lower().decode())
        starts = range(max(len(tokens) - 4, bool(tokens)))
        shingles.append({tuple(tokens[i : i + 5]) for i in starts})
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    roots = reference_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def test_duplicate_groups_match_brute_force(spark):
    long_text = generate_text(1, 30_000)
    chain_tokens = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(3, 60)] * 40,
        *(
            apply_random_edits(generate_text(4, 150), seed % 8, seed)
            for seed in range(80)
        ),
        *(" ".join(chain_tokens[i : i + 100]) for i in range(0, 300, 10)),
        *(
            f"{generate_text(5, 60)} {generate_text(100 + seed, 25)}"
            for seed in range(40)
        ),
        # Jaccard similarity exactly at the 0.75 threshold, and just below it.
        *(
            generate_text(6, 79),
            generate_text(6, 104),
            generate_text(7, 78),
            generate_text(7, 104),
        ),
        *(long_text, apply_random_edits(long_text, 100, 0).upper(), "Ä b c", "ä b c"),
    ]
    random.Random(0).shuffle(texts)
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)),
        brute_force_duplicate_groups(texts),
    )


@pytest.mark.parametrize("is_hot", [False, True])
def test_hamming_join_finds_all_pairs_within_radius(
    spark, request, monkeypatch, is_hot
):
    if is_hot:
        request.getfixturevalue("beyond_the_limits")
        monkeypatch.setattr(hamming, "TILE_ROWS", 4)
        monkeypatch.setattr(hamming, "PARCEL_ROWS", 500)
        monkeypatch.setattr(hamming, "PARTY_ROWS", 3)
    index = hamming.MultiIndex(chunks=2, chunk_symbols=4, chunk_errors=1)
    symbols = np.random.default_rng(0).integers(5, size=(120, 8)).astype(hamming.SYMBOL)
    symbols[:20, :6] = symbols[0, :6]
    signatures_df = create_small_df(
        spark, list(enumerate(map(bytes, symbols))), "id bigint, signature binary"
    )

    def is_match(a, b):
        return (a + b) % 3 > 0 and a % 2 == b % 2

    groups = hamming.find_linked_components(
        signatures_df.selectExpr("*", "1 AS weight"),
        index,
        lambda ids: ids.distinct().selectExpr("id", "string(id) AS content"),
        lambda contents: lambda a, b: is_match(
            int(contents[a].as_py()), int(contents[b].as_py())
        ),
    )
    pairs = combinations(range(120), 2)
    matching_pairs = [
        (a, b)
        for a, b in pairs
        if (symbols[a] != symbols[b]).sum() <= 3 and is_match(a, b)
    ]
    roots = reference_components(range(120), matching_pairs)
    assert len(set(roots.values())) > 20
    assert_same_rows(
        groups, [(node, root) for node, root in roots.items() if node != root]
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [generate_text(seed, size) for seed in range(300) for size in (79, 104)]
    signatures = minhash(build_shingle_sets(pa.array(texts), 5), 160, seed=0)
    distances = (signatures[::2] != signatures[1::2]).sum(1)
    assert distances.mean() == pytest.approx(40, abs=1)
    assert distances.std() == pytest.approx(30**0.5, rel=0.15)
    assert distances.max() <= hamming.MultiIndex().radius


def test_connected_components_on_long_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    path = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    actual = connected_components(
        create_small_df(spark, edges * 2, "a bigint, b bigint").repartition(5)
    )
    expected = [(n, -100) for n in range(-99, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_same_rows(actual, expected)


def test_deduplication_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    first = generate_text(1, 90)
    second = generate_text(2, 90)
    rows = [
        (1, first),
        (1, first),
        (2, apply_random_edits(first, 1, 0)),
        (None, first),
        (3, None),
        (4, None),
    ]
    ids, texts = zip(*rows, (5, second), (5, "another text"), (6, second))
    docs = with_conflicting_columns(
        documents(spark, texts, ids=ids), "id", "_id", "row", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in collect_dicts(deduplicated_df)],
        [
            (1, first),
            (None, first),
            (3, None),
            (4, None),
            (5, min(second, "another text")),
        ],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
