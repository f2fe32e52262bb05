"""Detect and mask PII using weak supervision. All text processing runs in the JVM.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each. The first pass counts vote and feature combinations across the corpus, which ``label_model``
uses to fit a span classifier. The second pass applies it as a column expression. Spans are stored
in a per-row array, so no text is shuffled.
"""

from collections.abc import Callable
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exp,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from trinket.llm import pii_kinds
from trinket.llm.columns import (
    nested_literal,
    let,
    prefix_scan,
    sanitize_text,
    with_struct_fields,
)
from trinket.llm.label_model import BASE_LOG_ODDS, SpanClassifier, fit_span_classifier
from trinket.llm.pii_kinds import KINDS, PiiKind, build_keyword_pattern

BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
LABELERS = (
    "form",
    "checksum",
    "gazetteer",
    "gazetteer_ending",
    "context_before",
    "context_after",
)
CONTEXT_CHARS = 24

_LENGTH_CLASSES, _NEIGHBOUR_CLASSES = 4, 3
_TRAITS = len(KINDS) * (1 + _LENGTH_CLASSES + 2 * _NEIGHBOUR_CLASSES)


def fit_pii_classifier(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Fit the span classifier on all candidate spans, or return the prior if there are none."""
    candidates = docs.select(inline(_extract_candidates(sanitize_text(text)))).filter(
        ~col("base")
    )
    count_rows = sorted(candidates.groupBy("traits", "votes").count().collect())
    features = np.zeros((len(count_rows), _TRAITS))
    for feature_vector, row in zip(features, count_rows):
        feature_vector[row.traits] = 1
    votes = np.array([row.votes for row in count_rows]).reshape(-1, len(LABELERS))
    return fit_span_classifier(
        features, votes, np.array([row["count"] for row in count_rows])
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` array of ``kind``, ``start``, ``end``, ``base`` and ``probability`` structs.

    Offsets are end-exclusive and in code points. Spans are sorted by start, then ``KINDS`` order.
    Base spans are the valid leftmost matches of ``BASE_KINDS``; they are always included, and
    different kinds may overlap. Other candidates are included if they are not contained in a base
    span, receive at least one positive vote, and are accepted by the classifier. If ``classifier``
    is omitted, one is fitted on ``docs``.

    Null or empty text yields no spans. Duplicate rows are preserved and each counts in training.
    Runtime is O(n + k log k) for a text with n characters and k candidates. An existing ``spans``
    column is replaced and other columns are preserved. Empty input produces empty output.
    """
    spans = _detect_spans(
        sanitize_text(text), classifier or fit_pii_classifier(docs, text)
    )
    return with_struct_fields(docs, struct(spans.alias("spans")))


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, text: str = "text"
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. Nulls and texts with no spans are
    returned unchanged.
    """
    spans = _detect_spans(
        sanitize_text(text), classifier or fit_pii_classifier(docs, text)
    )
    masked = let(
        spans,
        lambda detected: when(
            size(detected) > 0, _mask_spans(sanitize_text(text), detected)
        ),
    )
    return with_struct_fields(docs, struct(coalesce(masked, text).alias(text)))


def _detect_spans(text: Column, classifier: SpanClassifier) -> Column:
    feature_weights, vote_weights = (
        nested_literal(weights.tolist(), ArrayType(DoubleType()))
        for weights in (classifier.trait_weights, classifier.vote_weights)
    )

    def score_candidate(candidate: Column) -> Column:
        terms = concat(
            transform(candidate["traits"], lambda feature: feature_weights[feature]),
            zip_with(
                candidate["votes"], vote_weights, lambda vote, weight: vote * weight
            ),
        )
        log_odds = aggregate(terms, lit(BASE_LOG_ODDS), lambda acc, term: acc + term)
        probability = when(candidate["base"], 1.0).when(
            array_contains(candidate["votes"], 1), 1 / (1 + exp(-log_odds))
        )
        return struct(
            lit([kind.name for kind in KINDS])[candidate["kind"]].alias("kind"),
            *(candidate[name].alias(name) for name in ("start", "end", "base")),
            probability.alias("probability"),
        )

    return F.filter(
        transform(_extract_candidates(text), score_candidate),
        lambda span: span["probability"] > 0.5,
    )


def _extract_candidates(text: Column) -> Column:
    """Extract base spans, plus other candidates with their ``votes`` and ``traits`` (features)."""

    def find_all_matches(full_text: Column) -> Column:
        match_arrays = []
        for hint, kinds in groupby(
            sorted(KINDS, key=lambda kind: kind.hint), lambda k: k.hint
        ):
            matches = concat(*(_find_matches(full_text, kind) for kind in kinds))
            match_arrays.append(when(full_text.rlike(hint), matches).otherwise(array()))
        return sort_array(concat(*match_arrays))

    def is_base(match: Column) -> Column:
        return match["kind"].isin(
            [kind_id for kind_id, kind in enumerate(KINDS) if kind.base]
        )

    def drop_contained_candidates(matches: Column) -> Column:
        base_ends = transform(
            matches, lambda match: when(is_base(match), match["end"]).otherwise(0)
        )
        return let(
            prefix_scan(base_ends, greatest),
            lambda max_ends: F.filter(
                matches, lambda m, i: is_base(m) | (m["end"] > max_ends[i])
            ),
        )

    def build_candidate(match: Column) -> Column:
        return struct(
            *(match[name].alias(name) for name in ("start", "end", "kind")),
            is_base(match).alias("base"),
            when(~is_base(match), _apply_labelers(match)).alias("votes"),
            when(~is_base(match), _extract_features(match)).alias("traits"),
        )

    return transform(
        let(let(text, find_all_matches), drop_contained_candidates), build_candidate
    )


def _find_matches(text: Column, kind: PiiKind) -> Column:
    """Find matches and their context, deriving offsets from cumulative match and gap lengths."""

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                lit(KINDS.index(kind)).alias("kind"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        match_structs = let(
            split(text, kind.pattern), lambda gaps: build_matches(values, gaps)
        )
        return when(size(values) > 0, match_structs).otherwise(array())

    matches = let(
        regexp_extract_all(text, lit(kind.pattern), 0), build_matches_or_empty
    )
    if kind.base and kind.check:
        return F.filter(matches, lambda match: kind.check(match["value"]))
    return matches


def _apply_labelers(match: Column) -> Column:
    """Return one vote per entry in ``LABELERS``: 1 for PII, -1 for non-PII, 0 to abstain."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def evaluate_rule(field: str, predicate: Callable) -> Column:
        branches = [
            when(match["kind"] == kind_id, predicate(rule))
            for kind_id, kind in enumerate(KINDS)
            if not kind.base and (rule := getattr(kind, field))
        ]
        return coalesce(*branches)

    def is_full_match(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    def vote(positive: Column, negative: Column) -> Column:
        return when(negative, -1).when(positive, 1).otherwise(0)

    return array(
        vote(
            evaluate_rule("usual_form", is_full_match),
            evaluate_rule("harmless_form", is_full_match),
        ),
        let(
            evaluate_rule("check", lambda check: check(value)),
            lambda is_valid: vote(is_valid, ~is_valid),
        ),
        vote(
            evaluate_rule("listed", value.rlike),
            evaluate_rule("listed_harmless", value.rlike),
        ),
        let(
            evaluate_rule("listed_ending", lambda pattern: value.rlike(f"{pattern}$")),
            lambda is_listed: vote(is_listed, ~is_listed),
        ),
        vote(
            evaluate_rule("cues", before.rlike),
            before.rlike(build_keyword_pattern(pii_kinds.NON_PII_CUES)),
        ),
        vote(
            after.rlike(
                rf"^\W*{build_keyword_pattern('born cvv exp expires said says wrote'.split())}"
            ),
            after.rlike(
                f"^ ?{build_keyword_pattern(pii_kinds.UNITS + pii_kinds.INSTITUTIONS)}"
            ),
        ),
    )


def _extract_features(match: Column) -> Column:
    """Return feature indices for the kind and its length bucket, left context and right context."""

    def classify_context(
        context: Column, boundary_pattern: str, word_pattern: str
    ) -> Column:
        return (
            when(context.rlike(boundary_pattern), 0)
            .when(context.rlike(word_pattern), 1)
            .otherwise(2)
        )

    length_bucket = least(floor(length(match["value"]) / 10), lit(_LENGTH_CLASSES - 1))
    left_class = classify_context(match["before"], r"(?:^|\n) *\z", r"[\p{L},] \z")
    right_class = classify_context(match["after"], r"^ *(?:\z|\r|\n)", r"^ \p{L}")
    kind_offset = match["kind"] * (_TRAITS // len(KINDS))
    return array(
        kind_offset,
        kind_offset + 1 + length_bucket.cast("int"),
        kind_offset + 1 + _LENGTH_CLASSES + left_class,
        kind_offset + 1 + _LENGTH_CLASSES + _NEIGHBOUR_CLASSES + right_class,
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, using fixed-width UTF-32 to slice without scanning the text."""

    def build_masked_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not strip one that belongs to the text.
            content = substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), content), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = when(i > 0, max_ends[i - 1]).otherwise(0)
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        trailing_text = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), trailing_text)

    max_ends = prefix_scan(spans["end"], greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            max_ends, lambda ends: build_masked_text(utf32_bytes, ends)
        ),
    )
