"""Build training examples from multi-speaker dialogues, one from each speaker's perspective.

Each participant in turn is rendered as the assistant and all others as named users, in the ChatML
format. The loss mask covers the assistant's messages. Everything runs inside the JVM, and a
dialogue's text is shuffled once, before it is exploded by participant.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from trinket.functions.common import evaluate_once, integer_divide
from trinket.llm.columns import let, prefix_scan, sanitize_text
from trinket.scaling.joins import SmallTable
from trinket.scaling.ordering import with_positions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
PARTS_PER_BLOCK = 16


@dataclass(frozen=True)
class ChatFormat:
    """The roles that are never rendered as the assistant, and the maximum turns per example."""

    narrators: tuple[str, ...] = ("system", "tool")
    max_turns: int = 1024


def build_perspective_examples(
    turns: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    conversation_col: str = "conv_id",
    order_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Convert a table of turns into one example per conversation, participant and part.

    The output columns are the conversation id; ``perspective``, the speaker rendered as the
    assistant; the zero-based ``part``; ``n_turns``; the rendered ``text``; ``loss_spans``, the
    half-open code point ranges of the assistant's messages, including their end tokens; and
    ``loss_chars``, the total length of those spans.

    A conversation longer than ``max_turns`` is split into parts that concatenate to the full text.
    Speakers in ``narrators`` keep their role and get no perspective, so a conversation with no
    other speakers yields no rows. Turns are sorted by number (nulls first), then by speaker and
    text; duplicates are kept. A null speaker becomes ``unknown``, a null text becomes empty, and
    rows with a null id form one conversation. To prevent special token injection, ``<|`` is escaped
    as ``< |`` and names are JSON-quoted. Other columns are ignored, and empty input yields no rows.
    """
    turn = struct(
        col(order_col).alias("number"),
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        _escape_special_tokens(sanitize_text(text_col)).alias("message"),
    )
    # Serializing to JSON gives a non-null join key for an id of any type.
    join_key = to_json(struct(conversation_col)).alias("dialogue")
    df = turns.select(col(conversation_col).alias("id"), join_key, turn.alias("turn"))
    turn_counts = df.groupBy("dialogue").count()
    long_dialogues = SmallTable(
        turn_counts.filter(col("count") > chat_format.max_turns)
    )
    if long_dialogues.rows.isEmpty():
        perspectives = _build_whole_dialogues(df)
    else:
        df = long_dialogues.add_to(df, ["dialogue"])
        perspectives = _build_whole_dialogues(df.filter(isnull("count"))).unionByName(
            _build_chunked_dialogues(
                df.filter(isnotnull("count")), chat_format.max_turns
            )
        )

    example = _render_turns(col("turns"), col("perspective"), chat_format)
    return (
        perspectives.filter(~col("perspective").isin(*chat_format.narrators))
        .withColumn("example", evaluate_once(example))
        .select(
            col("id").alias(conversation_col),
            "perspective",
            "part",
            size("turns").alias("n_turns"),
            "example.*",
        )
    )


def _build_whole_dialogues(df: DataFrame) -> DataFrame:
    dialogues = df.groupBy("id").agg(sort_array(collect_list("turn")).alias("turns"))
    perspective = explode(array_distinct("turns.speaker")).alias("perspective")
    return dialogues.select("*", lit(0).cast("bigint").alias("part"), perspective)


def _build_chunked_dialogues(df: DataFrame, max_turns: int) -> DataFrame:
    """Number turns across tasks, group them into parts and join speakers to each block of parts."""
    numbered = with_positions(df.drop("count"), ["dialogue"], ["turn"])
    parts = (
        numbered.groupBy(
            "id", "dialogue", integer_divide("position", max_turns).alias("part")
        )
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("block", integer_divide("part", PARTS_PER_BLOCK))
    )
    last_block = integer_divide(col("group_rows") - 1, max_turns * PARTS_PER_BLOCK)
    speakers = (
        numbered.select(
            "dialogue", col("turn.speaker").alias("perspective"), "group_rows"
        )
        .distinct()
        .withColumn("block", explode(sequence(lit(0), last_block)))
    )
    return parts.join(speakers, ["dialogue", "block"]).drop(
        "dialogue", "block", "group_rows"
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))


def _render_turns(
    turns: Column, perspective: Column, chat_format: ChatFormat
) -> Column:
    def render_segment(turn: Column) -> Column:
        speaker = turn["speaker"]
        name = _escape_special_tokens(to_json(struct(speaker.alias("name"))))
        role = (
            when(speaker == perspective, "assistant")
            .when(speaker.isin(*chat_format.narrators), speaker)
            .otherwise(concat(lit("user "), name))
        )
        rendered = concat(
            lit(TURN_START), role, lit("\n"), turn["message"], lit(TURN_END)
        )
        loss_length = when(
            speaker == perspective, length(turn["message"]) + len(TURN_END)
        )
        return struct(
            concat(rendered, lit("\n")).alias("text"), loss_length.alias("learned")
        )

    def build_loss_span(end: Column, loss_length: Column) -> Column:
        return struct((end - 1 - loss_length).alias("start"), (end - 1).alias("end"))

    def build_example(segments: Column) -> Column:
        end_offsets = prefix_scan(
            transform(segments, lambda segment: length(segment["text"]))
        )
        spans = zip_with(end_offsets, segments["learned"], build_loss_span)
        loss_lengths = array_compact(segments["learned"])
        return struct(
            array_join(segments["text"], "").alias("text"),
            F.filter(spans, lambda span: isnotnull(span["start"])).alias("loss_spans"),
            aggregate(loss_lengths, lit(0), lambda acc, x: acc + x).alias("loss_chars"),
        )

    return let(transform(turns, render_segment), build_example)
