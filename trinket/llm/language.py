"""Language identification by selecting the character model with the lowest cross-entropy.

N-grams in the labelled texts are counted once. Models trained without a calibration fold score that
fold to calibrate the posterior's sharpness (inverse temperature) and each language's cross-entropy
threshold on held-out texts. The final models use all counts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exp,
    get,
    isnotnull,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    sha2,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from trinket.functions.common import seeded_hash
from trinket.llm import batches
from trinket.llm.columns import (
    let,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from trinket.llm.kneser_ney import (
    SLICE_BYTES,
    CharacterModels,
    StoredModels,
    count_ngrams,
    estimate_models,
    extract_ngrams,
)
from trinket.storage.scratch import materialize

UNDETERMINED = "und"

_FIT_SCHEMA = "entropies array<double>, characters bigint"
_LETTER_PATTERN = r"\p{L}"
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-10, 7)]
_STEPS_PER_BIT = 64


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings for language identification.

    Models with up to ``max_values`` values, at 12 bytes each, are broadcast. Larger ones are joined
    to the texts, which is slower but gives the same results.
    """

    order: int = 5
    max_values: int = 4_000_000
    # One in this many texts is held out for calibration. Identical texts fall in the same fold.
    calibration_folds: int = 10
    # The fraction of a language's held-out texts allowed to exceed its cross-entropy threshold.
    false_rejection: float = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted models, their posterior sharpness, and per-language thresholds in bits."""

    models: CharacterModels | StoredModels
    sharpness: float
    limits: list[float]


def fit_language_identifier(
    examples: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageIdentifier:
    """Fit an identifier on all rows with a label and at least one letter, including duplicates.

    A language without calibration texts has no cross-entropy threshold.
    """
    labelled = examples.select(
        col(label_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    labelled = labelled.filter(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    ).withColumn(
        "calibrates", pmod(seeded_hash(0, "text"), settings.calibration_folds) == 0
    )
    counts = materialize(
        count_ngrams(labelled, settings.order, flags=["calibrates"]), "counts"
    )
    train_counts = counts.withColumn("count", col("count") - col("calibrates")).filter(
        "count > 0"
    )
    calibration_models = estimate_models(
        train_counts, settings.order, settings.max_values, distinct=True
    )
    sharpness, thresholds = _calibrate(
        labelled.filter("calibrates"), calibration_models, settings.false_rejection
    )
    models = estimate_models(counts, settings.order, settings.max_values, distinct=True)
    return LanguageIdentifier(
        models, sharpness, [thresholds.get(lang, np.inf) for lang in models.languages]
    )


def identify_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add language prediction columns, based only on each document's full text.

    - ``best_language``: the language with the lowest ``cross_entropy`` in bits per character, with
      ties broken by name.
    - ``score``: its calibrated probability among the trained languages.
    - ``language``: the same as ``best_language``, or ``und`` if the score is below ``min_score`` or
      the cross-entropy exceeds the language's threshold, as it does for an unseen language.

    A text that is null or has no letters gets ``und`` in both columns, score 0 and a null
    cross-entropy, as does every text if the identifier has no languages. Duplicate rows are kept
    and get identical results. Other columns pass through unless an output column has the same name,
    and empty input gives empty output.
    """
    languages = lit(identifier.models.languages).cast("array<string>")
    thresholds = lit(identifier.limits).cast("array<double>")
    fit_col = unique_column_name(docs, "_fit")
    fit = col(fit_col)

    min_entropy = array_min(fit["entropies"])
    best_index = array_position(fit["entropies"], min_entropy).cast("int") - 1
    score = exp(-_negative_log_posterior(fit, min_entropy, lit(identifier.sharpness)))
    is_accepted = (score >= min_score) & (min_entropy <= get(thresholds, best_index))
    prediction = struct(
        coalesce(get(languages, best_index), lit(UNDETERMINED)).alias("best_language"),
        min_entropy.alias("cross_entropy"),
        coalesce(score, lit(0.0)).alias("score"),
        when(is_accepted, get(languages, best_index))
        .otherwise(UNDETERMINED)
        .alias("language"),
    )
    return with_struct_fields(
        _with_entropies(docs, identifier.models, sanitize_text(text_col), fit_col),
        prediction,
    ).drop(fit_col)


def _with_entropies(
    df: DataFrame, models: CharacterModels | StoredModels, text: Column, output_col: str
) -> DataFrame:
    """Add a struct of per-model ``entropies`` and ``characters``; null for text without letters."""
    batches.limit_arrow_batch_size(df.sparkSession)
    if isinstance(models, CharacterModels):
        fit = when(text.rlike(_LETTER_PATTERN), _score_with_broadcast(df, models, text))
        return with_struct_fields(df, struct(fit.alias(output_col)))
    join_key = unique_column_name(df, "_digest")
    digest = unhex(sha2(text, 256))
    texts = df.filter(text.rlike(_LETTER_PATTERN)).select(
        digest.alias("digest"), text.alias("text")
    )
    fits = _score_with_join(materialize(texts.distinct(), "texts"), models).toDF(
        join_key, output_col
    )
    return df.withColumn(join_key, digest).join(fits, join_key, "left").drop(join_key)


def _score_with_broadcast(
    df: DataFrame, models: CharacterModels, text: Column
) -> Column:
    broadcast_models = df.sparkSession.sparkContext.broadcast(tuple(models))

    @arrow_udf(_FIT_SCHEMA)
    def score_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches.release_memory_after(texts):
            yield _compute_entropies(CharacterModels(*broadcast_models.value), batch)

    return score_texts(text)


def _score_with_join(texts: DataFrame, models: StoredModels) -> DataFrame:
    """Return each text's ``digest`` and ``fit`` without loading the full models in any process.

    Texts are hashed into buckets, and a join on ``hash`` fetches the model entries each bucket
    needs. A hash can match one entry per language, so buckets shrink as the language count grows.
    """
    order, languages, entries = models
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    bucket_id = pmod(
        xxhash64("digest"), lit(1 + total_bytes * len(languages) // SLICE_BYTES)
    )

    def build_lookup_keys(bucket: pa.Table) -> pa.Table:
        lookup_hashes, _ = extract_ngrams(
            bucket["text"].combine_chunks(), order
        ).hashes()
        bucket_ids = pa.repeat(bucket["bundle"][0], len(lookup_hashes))
        return pa.table({"asker": bucket_ids, "hash": lookup_hashes.view(np.int64)})

    def score_bucket(bucket: pa.Table, bucket_entries: pa.Table) -> pa.Table:
        fits = _compute_entropies(
            CharacterModels.of(order, languages, bucket_entries),
            bucket["text"].combine_chunks(),
        )
        return pa.table({"digest": bucket["digest"], "fit": fits})

    buckets = texts.withColumn("bundle", bucket_id).groupBy("bundle")
    matched_entries = buckets.applyInArrow(
        build_lookup_keys, "asker bigint, hash bigint"
    ).join(entries, "hash")
    cogrouped = buckets.cogroup(matched_entries.groupBy("asker"))
    return materialize(
        cogrouped.applyInArrow(
            score_bucket, f"digest binary, fit struct<{_FIT_SCHEMA}>"
        ),
        "fits",
    )


def _compute_entropies(models: CharacterModels, texts: pa.Array) -> pa.Array:
    fits = []
    for text_slice in batches.iter_slices(texts, SLICE_BYTES):
        entropies, char_counts = models.cross_entropies(text_slice)
        offsets = np.arange(len(text_slice) + 1) * entropies.shape[1]
        columns = [pa.ListArray.from_arrays(offsets, entropies.ravel()), char_counts]
        fits.append(pa.StructArray.from_arrays(columns, ["entropies", "characters"]))
    return pa.concat_arrays(fits)


def _negative_log_posterior(fit: Column, entropy: Column, sharpness: Column) -> Column:
    """Return the negative log posterior of the language with the given cross-entropy.

    A text's characters are far from independent, so evidence scales with the square root of length.
    """

    def shifted_log_sum_exp(scale: Column, min_entropy: Column) -> Column:
        sum_exp = aggregate(
            fit["entropies"],
            lit(0.0),
            lambda acc, x: acc + exp(scale * (min_entropy - x)),
        )
        return log(sum_exp) + scale * (entropy - min_entropy)

    scale = sharpness * sqrt(fit["characters"])
    return let(
        array_min(fit["entropies"]),
        lambda min_entropy: shifted_log_sum_exp(scale, min_entropy),
    )


def _calibrate(
    holdout: DataFrame, models: CharacterModels | StoredModels, false_rejection: float
) -> tuple[float, dict[str, float]]:
    """Return the sharpness that minimizes held-out log loss, and each language's threshold."""
    lang_position = array_position(
        lit(models.languages).cast("array<string>"), col("lang")
    )
    known_lang_df = holdout.withColumn("place", lang_position.cast("int")).filter(
        "place > 0"
    )
    scored = _with_entropies(known_lang_df, models, col("text"), "fit")
    label_entropy = get("fit.entropies", col("place") - 1)
    losses = transform(
        lit(_SHARPNESS_GRID),
        lambda value: _negative_log_posterior(col("fit"), label_entropy, value),
    )
    histogram = (
        scored.select(
            "lang",
            ceil(label_entropy * _STEPS_PER_BIT).alias("step"),
            posexplode(losses),
        )
        .groupBy("lang", "step", "pos")
        .agg(count("*"), F.sum(col("col").cast("decimal(24, 9)")))
        .collect()
    )
    total_loss = defaultdict(int)
    counts_by_language = defaultdict(dict)
    for language, entropy_bin, grid_index, num_texts, loss in sorted(histogram):
        total_loss[_SHARPNESS_GRID[grid_index]] += loss
        counts_by_language[language][entropy_bin / _STEPS_PER_BIT] = num_texts

    def compute_threshold(counts: dict[float, int]) -> float:
        entropies = list(counts)
        weights = list(counts.values())
        return np.quantile(
            entropies, 1 - false_rejection, weights=weights, method="inverted_cdf"
        )

    sharpness = min(total_loss, key=total_loss.get, default=1.0)
    return sharpness, {
        language: float(compute_threshold(counts))
        for language, counts in counts_by_language.items()
    }
