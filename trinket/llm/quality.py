"""Repetition-based quality filters, computed with a word-level suffix array.

Suffixes with a common prefix are adjacent in a suffix array and form an interval of its
longest-common-prefix (LCP) array. The depth of the innermost interval containing a suffix is
therefore the length of the longest repeat starting there. Each document is evaluated independently
in the task that reads it, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from trinket.llm import batches
from trinket.llm.columns import sanitize_text, unique_column_name, with_struct_fields

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    covered_words bigint, longest_repeat bigint,
    repeat_spans array<struct<start: bigint, end: bigint>>, base_failed boolean, kept boolean"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Lengths are in words; percentages are relative to the word count."""

    min_words: int = 50
    max_short_repeat_percent: int = 50
    # Minimum length for a repeat to count as a duplicated passage rather than a common phrase.
    passage_words: int = 5
    max_covered_percent: int = 35
    max_longest_repeat: int = 200


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document.

    Words are delimited by ASCII whitespace. A repeat is a word sequence that occurs at least twice
    in the text; all occurrences count, including overlapping ones.

    - ``n_words``, ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``: number of characters that belong to ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in repeats of at least three words.
    - ``covered_words``: number of words in repeats of at least ``passage_words`` words.
    - ``repeat_spans``: the union of those repeats, as end-exclusive code point offsets.
    - ``longest_repeat``: length of the longest repeat, in words.
    - ``base_failed``: true if the text has too few words, or too many in short repeats.
    - ``kept``: true if the text passes the base checks and the coverage and longest-repeat limits.

    Null or empty text has all-zero metrics and fails the length check. Duplicate rows get identical
    results. Each text is processed in full, using O(n log n) memory for n words. Input columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    return with_struct_fields(docs, _make_quality_evaluator(rules)(sanitize_text(text)))


def drop_repetitive(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, without adding its columns."""
    keep_col = unique_column_name(docs, "_kept")
    flagged_df = with_struct_fields(
        docs,
        struct(
            _make_quality_evaluator(rules)(sanitize_text(text))["kept"].alias(keep_col)
        ),
    )
    return flagged_df.filter(col(keep_col)).drop(keep_col)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor.

    The last symbol must be unique. Uses prefix doubling, re-sorting only the suffixes that are
    still tied. Adjacent suffixes that diverge in a pass share the first half of the current prefix;
    ranks from earlier passes determine the rest of their LCP.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    lcp = np.zeros(size, np.int64)
    ranks: list[np.ndarray] = []
    while len(tied):
        suffixes = suffix_array[tied]
        half_length = (1 << len(ranks)) // 2
        if ranks:
            keys = (
                ranks[-1][suffixes].astype(np.int64) * size
                + ranks[-1][suffixes + half_length]
            )
        else:
            keys = symbols
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_run_start = batches.run_starts(keys[sort_order])

        if ranks:
            split_indices = np.flatnonzero(
                is_run_start & ~batches.run_starts(ranks[-1][suffixes])
            )
            left = suffixes[split_indices - 1]
            right = suffixes[split_indices]
            length = np.full(len(split_indices), half_length)
            for power, rank in reversed(list(enumerate(ranks[:-1]))):
                length += (rank[left + length] == rank[right + length]) * (1 << power)
            lcp[tied[split_indices]] = length

        ranks.append(ranks[-1].copy() if ranks else np.empty(size, np.int32))
        ranks[-1][suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.r_[is_run_start[1:], True])]
    return suffix_array, lcp


def _make_quality_evaluator(rules: QualityRules):
    @arrow_udf(_METRICS_SCHEMA)
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(chunk, rules) for chunk in batches.iter_slices(texts)]
        )

    return evaluate_batch


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    data, offsets = batches.to_flat_bytes(texts)
    words = batches.split_words(data, offsets)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    n_words = np.diff(words.bounds)
    word_bytes = np.diff(
        batches.sizes_to_offsets(words.ends - words.starts)[words.bounds]
    )

    repeat_lengths = _compute_repeat_lengths(words)
    n_repeat_words = batches.count_per_segment(
        _build_repeat_mask(repeat_lengths, SHORT_REPEAT_WORDS), words.bounds
    )
    passage_mask = _build_repeat_mask(repeat_lengths, rules.passage_words)
    covered_words = batches.count_per_segment(passage_mask, words.bounds)
    longest_repeat = np.maximum.reduceat(
        np.r_[repeat_lengths, 0], words.bounds[:-1]
    ) * (n_words > 0)

    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_short_repeat_percent * n_words
    )
    within_limits = (100 * covered_words <= rules.max_covered_percent * n_words) & (
        longest_repeat <= rules.max_longest_repeat
    )
    metrics = {
        "n_words": n_words,
        "word_chars": word_bytes
        - np.diff(np.searchsorted(continuation_offsets, offsets)),
        "n_symbols": batches.count_per_segment(
            np.isin(range(256), list(SYMBOLS))[data], offsets
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "covered_words": covered_words,
        "longest_repeat": longest_repeat,
        "repeat_spans": _mask_to_spans(
            passage_mask, words, offsets, continuation_offsets
        ),
        "base_failed": base_failed,
        "kept": within_limits & ~base_failed,
    }
    return pa.StructArray.from_arrays(metrics.values(), list(metrics))


def _compute_repeat_lengths(words: batches.Words) -> np.ndarray:
    """Return the length of the longest within-document repeat starting at each word."""
    # Give each document a disjoint alphabet and a unique sentinel so they can share a suffix array.
    vocab_size = len(words.values.dictionary)
    symbols = (
        batches.offsets_to_segment_ids(words.bounds) * vocab_size
        + words.values.indices.to_numpy()
    )
    symbols = np.insert(symbols, words.bounds[1:], -np.arange(1, len(words.bounds)))
    suffix_array, lcp = build_suffix_array(symbols)
    lengths = np.empty_like(lcp)
    lengths[suffix_array] = np.maximum(lcp, np.r_[lcp[1:], 0])
    return lengths[symbols >= 0]


def _build_repeat_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a boolean mask of the words covered by repeats of at least ``min_length`` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )


def _mask_to_spans(
    mask: np.ndarray,
    words: batches.Words,
    offsets: np.ndarray,
    continuation_offsets: np.ndarray,
) -> pa.ListArray:
    """Convert runs in a word mask to per-document spans with code point offsets."""
    word_indices = np.flatnonzero(mask)
    doc_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
    is_run_start = batches.run_starts(
        doc_indices, word_indices - np.arange(len(word_indices))
    )
    doc_indices = doc_indices[is_run_start]

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    doc_starts = to_char_offsets(offsets[doc_indices])
    starts = to_char_offsets(words.starts[word_indices[is_run_start]]) - doc_starts
    ends = (
        to_char_offsets(words.ends[word_indices[np.roll(is_run_start, -1)]])
        - doc_starts
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(len(offsets))), spans
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten()
    is_non_blank = pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines))
    doc_indices = lines_per_doc.value_parent_indices().filter(is_non_blank).to_numpy()
    line_ids = lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    keys = np.sort(doc_indices * len(lines) + line_ids)
    return np.bincount(
        keys[~batches.run_starts(keys)] // len(lines), minlength=len(texts)
    )
