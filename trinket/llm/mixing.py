"""Mix sources to target weights, in an order that preserves the weights over any contiguous range.

Each source's documents are reshuffled every epoch and concatenated until its target is reached.
That stream is split into blocks with equal numbers of tokens, which here are words. Slot i of the
schedule maps to the golden-ratio point i * stride mod n, where n is the total block count. The point
falls in one source's range of the cumulative block counts, and the slot's rank among that source's
slots selects one of its shuffled blocks. The points are a permutation, so each block gets one slot.

Planning shuffles only sizes. No source is ranked in a single task, and no table is collected.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from trinket.functions.common import seeded_hash, integer_divide, sum_if
from trinket.llm.columns import extract_words
from trinket.scaling.joins import SmallTable, get_shuffle_partitions
from trinket.scaling.ordering import (
    with_running_aggregates,
    block_from_hash,
    sum_before,
    top_per_group,
)
from trinket.storage.scratch import checkpoint, materialize

_POINTS_PER_CELL = 256
# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_SHUFFLE_PRIME = (1 << 61) - 1


@dataclass(frozen=True)
class MixSettings:
    """``budget`` is a multiple of the total word count, and ``max_epochs`` of each source's."""

    budget: float = 1.5
    max_epochs: float = 2
    block_tokens: int = 2048
    seed: int = 0


class SourceMix:
    """A mixture of ``docs`` (doc_id, source, text) sampled by ``weights`` (source, weight).

    The budget is allocated by weight. Each target is capped at ``max_epochs`` times its source's
    size and the excess is redistributed; if all are capped, the mix is smaller than the budget.
    Each source contributes its target rounded to a whole word, so one document may be truncated.

    Null is a valid source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. A null or blank text has size 0 and is never sampled. Rows equal
    in all three columns count as one document. Input with no rows or words gives an empty mix. The
    result depends only on the rows and the seed. Other columns, regardless of name, are only passed
    through by ``documents``.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ):
        self._docs, self._settings = docs, settings
        word_count = size(extract_words("text")).cast("bigint").alias("size")
        doc_sizes = docs.select(_document_key(), _source_key(), "source", word_count)
        self._sizes = materialize(doc_sizes.distinct(), "sizes")
        self._sources = SmallTable(_plan_sources(self._sizes, weights, settings))

    @cached_property
    def pieces(self) -> DataFrame:
        """The text span at each ``slot`` and ``offset``, with start ``first_word`` and length ``words``.

        ``opens_copy`` marks the first span of each document copy that includes at least half its text.
        """
        pieces = self._cut_into_blocks().join(self.schedule(), ["stream", "block"])
        span_cols = ("first_word", "words", "opens_copy")
        return pieces.select(
            "slot", "offset", "source", "document", "document.doc_id", *span_cols
        )

    def schedule(self) -> DataFrame:
        """Assign each ``slot``, numbered consecutively from 0, a ``source`` and its ``block``."""
        sources = self._sources.rows.filter("blocks > 0")
        num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
        num_partitions = get_shuffle_partitions(sources)
        point = _multiply_mod(
            col("slot"), find_golden_stride(num_slots), lit(max(num_slots, 1))
        )
        points = sources.sparkSession.range(0, num_slots, 1, num_partitions).toDF(
            "slot"
        )
        points = points.withColumn("point", point)

        first = col("first_point")
        last = col("first_point") + col("blocks") - 1
        range_bins = sequence(
            integer_divide(first, _POINTS_PER_CELL),
            integer_divide(last, _POINTS_PER_CELL),
        )
        assigned_slots = checkpoint(
            points.withColumn("cell", integer_divide("point", _POINTS_PER_CELL))
            .join(sources.withColumn("cell", explode(range_bins)), "cell")
            .filter(col("point").between(first, last))
            .select("slot", "source", "stream", "blocks")
        )
        range_bucket = integer_divide("slot", 1 + num_slots // (4 * num_partitions))
        ranked = with_running_aggregates(
            assigned_slots, ["stream"], ["slot"], range_bucket, rank=sum_before(lit(1))
        )
        shift = pmod(seeded_hash(self._settings.seed, "stream"), col("blocks"))
        block = _multiply_mod(col("rank") + shift, _SHUFFLE_PRIME, col("blocks"))
        return ranked.select("slot", "source", "stream", block.alias("block"))

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and count of words ``taken``.

        ``slots`` lists, in ascending order, the slots that contain any of those words.
        """
        slots = sort_array(collect_set("slot")).alias("slots")
        doc_usage = self.pieces.groupBy("document").agg(
            F.sum("words").alias("taken"), slots
        )
        documents = self._sources.add_to(self._sizes.drop("source"), ["stream"])
        return documents.join(doc_usage, "document", "left").select(
            "document",
            "document.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            coalesce("slots", array()).alias("slots"),
        )

    def blocks(self) -> DataFrame:
        """Return each ``slot`` with its ``source`` and ``words``. Read the result in slot order."""
        piece = struct("slot", "offset", "source", "first_word", "words")
        pieces_by_doc = self.pieces.groupBy("document").agg(
            collect_list(piece).alias("pieces")
        )
        unique_docs = _deduplicate_by_keys(self._keyed_rows(), ["document"])
        tokenized = unique_docs.select(
            "document", extract_words("row.text").alias("all")
        )
        words = F.slice(
            "all", (col("first_word") + 1).cast("int"), col("words").cast("int")
        )
        sorted_pieces = sort_array(collect_list(struct("offset", words.alias("words"))))
        return (
            tokenized.join(pieces_by_doc, "document")
            .select("all", inline("pieces"))
            .groupBy("slot", "source")
            .agg(flatten(sorted_pieces["words"]).alias("words"))
        )

    def documents(self) -> DataFrame:
        """Return the input rows in schedule order, with one copy for each time a row is sampled.

        Copies are ordered by the position of their first word. A truncated copy is included if at
        least half of it is sampled.
        """
        position_cols = ["slot", "offset"]
        first_pieces = self.pieces.filter("opens_copy").groupBy("document")
        positions = SmallTable(
            first_pieces.agg(collect_list(struct(*position_cols)).alias("places"))
        )
        joined = self._keyed_rows().join(positions.as_build_side(), "document")
        # Range-partition by position so that deduplication and sorting share a single shuffle.
        copies = joined.select("row", inline("places")).repartitionByRange(
            *position_cols
        )
        return (
            _deduplicate_by_keys(copies, position_cols)
            .orderBy(position_cols)
            .select("row.*")
        )

    def _keyed_rows(self) -> DataFrame:
        # Match the stored key's nullable fields; a cast in the join would shuffle the texts again.
        key = (
            _document_key()
            .cast(self._sizes.schema["document"].dataType)
            .alias("document")
        )
        return self._docs.select(key, struct("*").alias("row"))

    def _cut_into_blocks(self) -> DataFrame:
        seed = self._settings.seed
        block_size = self._settings.block_tokens
        last_epoch = integer_divide(col("quota") - 1, col("source_size"))
        doc_epochs = (
            self._sources.add_to(self._sizes.drop("source"), ["stream"])
            .filter("size > 0 and quota > 0")
            .select("document", "size", "stream", "source_size", "quota")
            .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
            .withColumn("lot", seeded_hash(seed, "epoch", "document"))
        )
        order_cols = ["lot", "document"]
        range_bucket = block_from_hash(doc_epochs, "lot")
        doc_offsets = with_running_aggregates(
            doc_epochs,
            ["stream", "epoch"],
            order_cols,
            range_bucket,
            before=sum_before("size"),
        )

        start = col("epoch") * col("source_size") + col("before")
        end = least(start + col("size"), col("quota"))
        overlapping_blocks = sequence(
            integer_divide(start, block_size), integer_divide(end - 1, block_size)
        )
        block_start = col("block") * block_size
        piece_start = greatest(start, block_start)
        return (
            doc_offsets.filter(start < end)
            .withColumn("block", explode(overlapping_blocks))
            .select(
                "stream",
                "block",
                "document",
                (piece_start - block_start).alias("offset"),
                (piece_start - start).alias("first_word"),
                (least(end, block_start + block_size) - piece_start).alias("words"),
                ((piece_start == start) & (2 * (end - start) >= col("size"))).alias(
                    "opens_copy"
                ),
            )
        )


def find_golden_stride(num_slots: int) -> int:
    """Find the coprime stride near ``num_slots`` / golden ratio that spreads points most evenly.

    The discrepancy is bounded by the sum of the continued fraction terms of stride / num_slots.
    """

    def discrepancy_bound(stride: int) -> float:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = (math.isqrt(5 * num_slots * num_slots) - num_slots) // 2
    return min(
        range(max(ideal - 64, 1), ideal + 65),
        key=lambda s: (discrepancy_bound(s), abs(s - ideal)),
    )


def _deduplicate_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    tiebreaker = to_json(col("row").dropFields("text"))
    return top_per_group(df, keys, [tiebreaker], 1, "rank").drop("rank")


def _document_key() -> Column:
    return struct("doc_id", xxhash64(_source_key(), "text").alias("content")).alias(
        "document"
    )


def _source_key() -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    prefixed = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed, lit("")).alias("stream")


def _multiply_mod(value: Column, factor: int, modulus: Column) -> Column:
    return (value.cast("decimal(18, 0)") * factor % modulus).cast("bigint")


def _plan_sources(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target``, word ``quota``, number of ``blocks`` and ``first_point``."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = sizes.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = checkpoint(
        source_sizes.join(source_weights, "stream", "left").fillna({"weight": 0})
    )

    max_words = col("source_size") * float(settings.max_epochs)
    words_per_weight = _solve_words_per_weight(sources, max_words, settings.budget)
    target = when(
        col("weight") > 0, least(max_words, col("weight") * words_per_weight)
    ).otherwise(0.0)
    planned = (
        sources.withColumn("target", target)
        .withColumn("quota", floor(least(col("target") + 0.5, max_words)))
        .withColumn("blocks", ceil(col("quota") / settings.block_tokens))
    )
    sort_hash = seeded_hash(settings.seed, "stream")
    return with_running_aggregates(
        planned,
        [],
        [sort_hash, "stream"],
        block_from_hash(planned, sort_hash),
        first_point=sum_before("blocks"),
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Solve for the words per unit of weight at which the targets sum to the budget."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        sums = (
            F.sum("source_size"),
            sum_if(is_capped, max_words),
            sum_if(~is_capped, "weight"),
        )
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped), *sums
        ).first()
        if not uncapped_weight:
            return math.inf
        if num_capped <= prev_num_capped:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped
