"""Interpolated Kneser-Ney character models, estimated by Spark and stored in sorted hash arrays.

The probability of a character given a context is its discounted count divided by the context's
total, plus the context's backoff weight times the probability given the next shorter context.
Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    lit,
    substring,
    when,
)

from trinket.llm import batches
from trinket.sources.tables import create_small_df
from trinket.storage.scratch import materialize

START_SYMBOL = "^"
DEFAULT_DISCOUNT = 0.75
# Characters unseen in a language back off to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 1 << 16
SLICE_BYTES = 2 << 20
# A task flushes its partial counts to Spark whenever it buffers more n-grams than this.
MAX_BUFFERED_NGRAMS = 1 << 20


class NGrams(NamedTuple):
    """The dictionary-encoded n-grams ending at each character of a batch of texts."""

    # One row of code points per distinct n-gram; ``occurrences`` maps each character to its row.
    distinct: np.ndarray
    occurrences: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes needed for scoring and each n-gram's indices into them.

        The indices have two rows per length: one for the n-gram's suffix and one for its context.
        """
        columns = list(self.distinct.T)
        hashes = np.array(
            [_hash_ngrams(columns[start:]) for start in reversed(range(len(columns)))]
        )
        encoded = pa.array(hashes.ravel()).dictionary_encode()
        lookup_hashes, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        return lookup_hashes, ranks.astype(np.int32)[
            encoded.indices.to_numpy()
        ].reshape(hashes.shape)


class HashArray(NamedTuple):
    """A lookup table backed by sorted hashes and a parallel array of values."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, defaults: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return defaults
        indices = np.searchsorted(self.hashes[:-1], keys)
        return np.where(self.hashes[indices] == keys, self.values[indices], defaults)


class CharacterModels(NamedTuple):
    """One model per language: discounted n-gram probabilities and context backoff weights.

    The models are concatenated, with ``bounds`` as offsets. Each stores only the n-grams and
    contexts observed in its language.
    """

    order: int
    languages: list[str]
    hashes: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, order: int, languages: list[str], entries: pa.Table) -> CharacterModels:
        """Build models from a table of ``hash``, ``value`` and ``language`` index."""
        language_ids = entries["language"].to_numpy()
        hashes = entries["hash"].to_numpy().view(np.uint64)
        sort_indices = np.lexsort((hashes, language_ids))
        offsets = batches.sizes_to_offsets(
            np.bincount(language_ids, minlength=len(languages))
        )
        return cls(
            order,
            languages,
            hashes[sort_indices],
            entries["value"].to_numpy()[sort_indices],
            offsets,
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and language, and each text's character count."""
        ngrams = extract_ngrams(texts, self.order)
        lookup_hashes, hash_indices = ngrams.hashes()
        # Unseen n-grams have a discounted probability of 0; unseen contexts a backoff weight of 1.
        defaults = np.zeros(len(lookup_hashes), np.float32)
        defaults[hash_indices[:, 1]] = 1

        lengths = np.diff(ngrams.bounds)
        non_empty = np.flatnonzero(lengths)
        totals = np.zeros((len(self.languages), len(texts)))
        for total, (start, stop) in zip(totals, pairwise(self.bounds)):
            values = HashArray(self.hashes[start:stop], self.values[start:stop]).get(
                lookup_hashes, defaults
            )
            probability = np.float32(1 / ALPHABET_SIZE)
            for ngram_indices, context_indices in hash_indices:
                probability = (
                    values.take(ngram_indices)
                    + values.take(context_indices) * probability
                )
            bits = -np.log2(np.maximum(probability, np.finfo(np.float32).tiny)).astype(
                float
            )
            total[non_empty] = np.add.reduceat(
                bits.take(ngrams.occurrences), ngrams.bounds[non_empty]
            )
        return totals.T / np.maximum(lengths, 1)[:, None], lengths


class StoredModels(NamedTuple):
    """Models too large for one process, stored as a DataFrame of ``CharacterModels.of`` entries."""

    order: int
    languages: list[str]
    entries: DataFrame


class _NGramCounter:
    """Accumulates a task's partial n-gram counts for one label, given as a single-row batch."""

    def __init__(self, label: pa.RecordBatch, order: int):
        self.label = label
        self.grams = np.empty((0, order), np.uint32)
        self.counts = np.empty(0, np.int64)

    def add(self, new_ngrams: NGrams) -> None:
        ngrams = np.concatenate([self.grams, new_ngrams.distinct])
        counts = np.concatenate([self.counts, np.bincount(new_ngrams.occurrences)])
        self.grams, inverse_indices = _deduplicate_ngrams(
            ngrams, np.arange(len(ngrams))
        )
        self.counts = np.bincount(inverse_indices, counts).astype(np.int64)

    def as_batch(self) -> pa.RecordBatch:
        ngram_strings = pa.array(
            self.grams.ravel().view(f"U{self.grams.shape[1]}"), pa.string()
        )
        labels = self.label.take(np.zeros(len(ngram_strings), np.int64))
        return labels.append_column("gram", ngram_strings).append_column(
            "count", pa.array(self.counts)
        )


def extract_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract character n-grams from normalized texts.

    Texts are lowercased, and each run of characters other than letters and marks becomes one space.
    """
    code_points, offsets = _to_code_points(pc.utf8_lower(texts))
    translation_table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = code_point
    code_points = translation_table[code_points]
    is_space = code_points == ord(" ")
    follows_space = np.r_[True, is_space]
    follows_space[offsets] = True
    is_extra = is_space & follows_space[:-1]
    code_points = code_points[~is_extra]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra), offsets)

    padded = np.insert(code_points, np.repeat(offsets, order), ord(START_SYMBOL))
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    positions = np.flatnonzero(windows[:, -1] != ord(START_SYMBOL))
    return NGrams(*_deduplicate_ngrams(windows, positions), offsets)


def count_ngrams(
    examples: DataFrame,
    order: int,
    max_buffered: int = MAX_BUFFERED_NGRAMS,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Return the ``count`` of each highest-order ``gram`` in ``text``, grouped by the other columns.

    ``flags`` names non-null boolean columns that are excluded from the grouping key. Each becomes
    the count over the texts where it is true.
    ``max_buffered`` caps the n-grams that a task pre-aggregates and does not affect the result.
    """
    label_cols = [name for name in examples.columns if name != "text"]

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters: dict[tuple, _NGramCounter] = {}
        for batch in record_batches:
            indexed = pa.table(batch.select(label_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            groups = indexed.group_by(label_cols, use_threads=False).aggregate(
                [("row", "list")]
            )
            for row_indices in groups["row_list"]:
                group = batch.take(row_indices.values)
                label = group.select(label_cols).take([0])
                key = tuple(values[0].as_py() for values in label.columns)
                for texts in batches.iter_slices(group["text"], SLICE_BYTES):
                    counters.setdefault(key, _NGramCounter(label, order)).add(
                        extract_ngrams(texts, order)
                    )
                    if (
                        sum(len(counter.counts) for counter in counters.values())
                        > max_buffered
                    ):
                        yield from map(_NGramCounter.as_batch, counters.values())
                        counters.clear()
        yield from map(_NGramCounter.as_batch, counters.values())

    batches.limit_arrow_batch_size(examples.sparkSession)
    schema = examples.select(*label_cols, col("text").alias("gram")).schema.add(
        "count", "long"
    )
    group_cols = [name for name in label_cols if name not in flags]
    flag_counts = (
        F.sum(col("count") * col(flag).cast("int")).alias(flag) for flag in flags
    )
    return (
        examples.mapInArrow(count_partition, schema)
        .groupBy("gram", *group_cols)
        .agg(F.sum("count").alias("count"), *flag_counts)
        .select(*group_cols, "gram", "count", *flags)
    )


def estimate_models(
    counts: DataFrame, order: int, max_values: int, distinct: bool = False
) -> CharacterModels | StoredModels:
    """Estimate unpruned models from the ``count`` of each ``lang`` and highest-order ``gram``.

    Return in-memory arrays if the models hold at most ``max_values`` values in total, and a stored
    table otherwise. Set ``distinct`` to skip a shuffle if rows are unique by language and n-gram.
    """
    if not distinct:
        counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ngrams = reduce(DataFrame.unionByName, _count_ngrams_by_length(counts, order))
    counts_of_counts = (count_if(col("count") == frequency) for frequency in (1, 2))
    size = (count("*") + count_if("is_first")).alias("size")
    count_stats = (
        ngrams.groupBy("lang", "length").agg(*counts_of_counts, size).collect()
    )
    languages = sorted({row.lang for row in count_stats})
    discounts = create_small_df(
        counts.sparkSession,
        list(_estimate_discounts(count_stats, languages)),
        "lang string, length int, language int, discount double",
    )
    discounted_prob = (col("count") - col("discount")) / col("total")
    backoff_weight = when(
        col("is_first"), col("discount") * col("followers") / col("total")
    )
    entries = (
        ngrams.join(broadcast(discounts), ["lang", "length"])
        .select(
            "gram",
            "language",
            discounted_prob.alias("share"),
            backoff_weight.alias("leftover"),
        )
        .mapInArrow(_to_hash_entries, "hash bigint, language int, value float")
    )
    if sum(row.size for row in count_stats) > max_values:
        return StoredModels(order, languages, materialize(entries, "models"))
    return CharacterModels.of(order, languages, entries.toArrow())


def _count_ngrams_by_length(counts: DataFrame, order: int) -> Iterator[DataFrame]:
    """Yield a DataFrame of n-gram counts and context aggregates for each length, longest first.

    Each is computed from the distinct n-grams of the previous one, so the shuffles shrink quickly.
    """
    context_window = Window.partitionBy("lang", "context")
    context_stats = {
        "total": F.sum("count").over(context_window),
        "followers": count("*").over(context_window),
        "is_first": col("follower") == F.min("follower").over(context_window),
    }
    ngram = concat("context", "follower").alias("gram")
    for length in range(order, 0, -1):
        split_df = counts.select(
            "lang",
            substring("gram", 1, length - 1).alias("context"),
            substring("gram", length, 1).alias("follower"),
            "count",
        )
        ngrams = materialize(
            split_df.withColumns(context_stats).select(
                "lang", ngram, "count", *context_stats
            ),
            "grams",
        )
        yield ngrams.withColumn("length", lit(length))
        counts = ngrams.groupBy(
            "lang", substring("gram", 2, length - 1).alias("gram")
        ).count()


def _deduplicate_ngrams(
    ngrams: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams at ``positions`` and each position's index into them."""
    encoded = pa.array(
        batches.polynomial_hash(list(ngrams.T))[positions]
    ).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy().astype(np.int64)
    unique_positions = np.empty(len(encoded.dictionary), np.int64)
    unique_positions[inverse_indices] = positions
    return ngrams[unique_positions], inverse_indices


def _estimate_discounts(count_stats: list, languages: list[str]) -> Iterator[tuple]:
    for language, length, n1, n2, _ in count_stats:
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else DEFAULT_DISCOUNT
        yield language, length, languages.index(language), discount


def _to_hash_entries(estimates: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key probabilities (``share``) by n-gram hash and backoffs (``leftover``) by context hash."""
    for batch in estimates:
        code_points, offsets = _to_code_points(batch["gram"])
        lengths = np.diff(offsets)
        hashes = np.zeros((2, len(batch)), np.uint64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            hashes[:, rows] = _hash_ngrams(
                [code_points[offsets[rows] + i] for i in range(length)]
            )
        for keys, values in zip(
            hashes.view(np.int64), (batch["share"], batch["leftover"])
        ):
            columns = {
                "hash": keys,
                "language": batch["language"],
                "value": values.cast("float32"),
            }
            yield pa.record_batch(columns).drop_null()


def _hash_ngrams(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram and context hashes. A context is its n-gram with the last code point zeroed."""
    ngram_hashes = batches.polynomial_hash(columns)
    return ngram_hashes, ngram_hashes - columns[-1]


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, _ = batches.to_flat_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return code_points, batches.sizes_to_offsets(pc.utf8_length(texts).to_numpy())
