"""Near-duplicate detection using b-bit MinHash, a Hamming join and exact Jaccard verification.

Two documents with Jaccard similarity J differ in each symbol of their signatures with probability
1 - J. The join finds every pair within its radius. With the default 160 symbols and radius 63, the
false negative rate is about 1 in 50,000 at a similarity of 0.75, and 1 in 100 million at 0.8.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    struct,
)

from trinket.llm import batches
from trinket.llm.columns import sanitize_text
from trinket.llm.components import connected_components
from trinket.llm.hamming import SYMBOL, MultiIndex, find_linked_components
from trinket.scaling.joins import SmallTable
from trinket.storage.scratch import materialize

_SKETCH_SCHEMA = "id bigint, n_shingles bigint, fingerprint binary, signature binary"


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate match criteria. A lower ``min_percent`` needs an index with a larger radius."""

    shingle_words: int = 5
    min_percent: int = 75
    index: MultiIndex = MultiIndex()
    seed: int = 0


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer ``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    A document's shingle set holds the 64-bit hashes of its distinct ``shingle_words``-word sequences
    after ASCII lowercasing; a shorter text is a single shingle. Documents are linked if their
    Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the smallest id in
    the connected component, and the document with that id is ``kept``.

    A null or blank text has an empty set and is never linked. A row with a null id is also never
    linked, and is kept with a null component. Rows that share an id count as one document, with the
    links of all its texts. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    sketches = materialize(
        texts.mapInArrow(_make_sketcher(similarity), _SKETCH_SCHEMA), "sketches"
    )
    valid_sketches = sketches.filter(isnotnull("id") & (col("n_shingles") > 0))

    # Deduplicate identical shingle sets, so only the smallest id of each group enters the join.
    duplicate_sets = (
        valid_sketches.groupBy("fingerprint")
        .agg(F.min("id").alias("first"), count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    annotated = SmallTable(duplicate_sets).add_to(valid_sketches, ["fingerprint"])
    exact_edges = annotated.filter("id != first").select("id", "first")
    representatives = (
        annotated.filter("id = first")
        .select("id", "signature", "n_shingles")
        .distinct()
    )
    singletons = annotated.filter("first is null").select(representatives.columns)
    signatures = materialize(
        singletons.union(representatives).toDF("id", "signature", "weight"),
        "signatures",
    )

    def fetch_texts(ids: DataFrame) -> DataFrame:
        matched = SmallTable(ids.distinct()).match(texts, "id")
        return matched.select("id", col("text").alias("content"))

    near_edges = find_linked_components(
        signatures,
        similarity.index,
        fetch_texts,
        partial(_make_pair_verifier, similarity),
    )
    groups = connected_components(near_edges.union(exact_edges)).withColumnRenamed(
        "node", "id"
    )
    component = coalesce("component", "id")
    return sketches.join(groups, "id", "left").select(
        col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, unchanged.

    If several rows share that id, keep the one whose text sorts first. All null-id rows are kept.
    """
    groups = find_near_duplicate_groups(
        docs.select(id_col, text_col).toDF("doc_id", "text"), similarity
    )
    duplicate_ids = SmallTable(
        groups.dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
        .filter("not kept or count > 1")
        .drop("count")
    )
    annotated = duplicate_ids.add_to(
        docs.select(id_col, struct("*")).toDF("doc_id", "row"), ["doc_id"]
    )
    deduplicated = annotated.filter(isnull("kept")).select("row")
    if not duplicate_ids.rows.filter("kept").isEmpty():
        first_row = min_by("row", sanitize_text(col("row")[text_col])).alias("row")
        deduplicated = deduplicated.union(
            annotated.filter("kept").groupBy("doc_id").agg(first_row).select("row")
        )
    return deduplicated.select("row.*")


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles."""
    words = batches.split_words(*batches.to_flat_bytes(pc.ascii_lower(texts)))
    vocabulary = words.values.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.values.indices.to_numpy()]
    num_windows = max(len(hashes) - shingle_size + 1, 0)
    shingles = batches.polynomial_hash(
        [hashes[offset : offset + num_windows] for offset in range(shingle_size)]
    )
    shingles = batches.mix64(shingles)

    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= shingle_size:
            doc_shingles = np.sort(shingles[start : stop - shingle_size + 1])
            is_duplicate = doc_shingles[1:] == doc_shingles[:-1]
            shingle_sets.append(
                np.delete(doc_shingles, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else doc_shingles
            )
        elif stop > start:
            shingle_sets.append(
                batches.mix64(batches.polynomial_hash(list(hashes[start:stop, None])))
            )
        else:
            shingle_sets.append(hashes[:0])
    return shingle_sets


def minhash(shingle_sets: list[np.ndarray], num_symbols: int, seed: int) -> np.ndarray:
    """Return each set's signature: 16 bits of its minimum under each of ``num_symbols`` permutations."""
    factors = (
        np.random.default_rng(seed).integers(1 << 32, size=num_symbols, dtype=np.uint32)
        | 1
    )
    offsets = batches.sizes_to_offsets(
        np.array([len(shingles) for shingles in shingle_sets])
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    # Odd factors permute the odd 32-bit integers, and the shingle hashes are already well mixed.
    shingles = np.concatenate(shingle_sets).astype(np.uint32) | 1
    min_hashes = np.zeros((num_symbols, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(shingles)
    for row, factor in zip(min_hashes, factors):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(shingles, factor, permuted), offsets[non_empty]
        )
    return (min_hashes.T >> 1).astype(SYMBOL, order="C")


def _make_sketcher(similarity: SimilaritySettings):
    def compute_sketches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            sizes, fingerprints, signatures = [], [], []
            for texts in batches.iter_slices(batch["text"]):
                shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
                sizes += map(len, shingle_sets)
                fingerprints += map(xxhash.xxh3_128_digest, shingle_sets)
                signatures += map(
                    bytes,
                    minhash(shingle_sets, similarity.index.symbols, similarity.seed),
                )
            yield pa.record_batch(
                [batch["id"], sizes, fingerprints, signatures],
                ["id", "n_shingles", "fingerprint", "signature"],
            )

    return compute_sketches


def _make_pair_verifier(
    similarity: SimilaritySettings, texts: pa.Array
) -> Callable[[int, int], bool]:
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)

    def is_near_duplicate(left: int, right: int) -> bool:
        intersection_size = len(
            np.intersect1d(shingle_sets[left], shingle_sets[right], assume_unique=True)
        )
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        return (
            intersection_size > 0
            and 100 * intersection_size >= similarity.min_percent * union_size
        )

    return is_near_duplicate
