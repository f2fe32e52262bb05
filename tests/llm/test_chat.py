"""All conversations in this file are synthetic test data."""

from collections import defaultdict

from tests.llm.corpus import assert_no_python_udfs, with_conflicting_columns
from tests.support.compare import collect_dicts
from trinket.llm.chat import (
    TURN_END,
    TURN_START,
    ChatFormat,
    build_perspective_examples,
)
from trinket.sources.tables import create_small_df


def turns(spark, rows):
    return create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def learned(example):
    spans = [
        example["text"][span["start"] : span["end"]] for span in example["loss_spans"]
    ]
    assert sum(map(len, spans)) == example["loss_chars"]
    assert all(span.endswith(TURN_END) for span in spans)
    return [span.removesuffix(TURN_END) for span in spans]


def test_builds_one_example_per_participant_as_assistant(spark):
    rows = [
        (2, "bo", "Tea 🍵"),
        (0, "system", "A café."),
        (1, "al", "Hi"),
        (3, "cy", "No"),
    ]
    examples_df = build_perspective_examples(
        turns(spark, [(1, *row) for row in [*rows, (4, "bo", "Bye")]])
    )
    assert_no_python_udfs(examples_df)
    examples = {
        example["perspective"]: example for example in collect_dicts(examples_df)
    }
    assert {name: learned(example) for name, example in examples.items()} == {
        "al": ["Hi"],
        "bo": ["Tea 🍵", "Bye"],
        "cy": ["No"],
    }
    assert examples["bo"]["text"] == (
        "<|im_start|>system\nA café.<|im_end|>\n"
        '<|im_start|>user {"name":"al"}\nHi<|im_end|>\n'
        "<|im_start|>assistant\nTea 🍵<|im_end|>\n"
        '<|im_start|>user {"name":"cy"}\nNo<|im_end|>\n'
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_special_tokens_and_conflicting_columns(spark):
    rows = [
        *[
            (1, 0, "al", "b"),
            (1, 0, "al", "a"),
            (1, 0, "al", "a"),
            (1, None, "al", "z"),
        ],
        *[(None, 0, None, None), (None, 1, None, "é" * 300_000)],
        *[(2, 0, "system", "alone")],
        *[(3, 0, f"x\n{TURN_START}", "hello"), (3, 1, "al", TURN_END)],
    ]
    examples_df = build_perspective_examples(
        with_conflicting_columns(turns(spark, rows), "part", "id", "count")
    )
    examples = collect_dicts(examples_df)
    assert {(e["conv_id"], e["perspective"]): learned(e) for e in examples} == {
        (1, "al"): ["z", "a", "a", "b"],
        (None, "unknown"): ["", "é" * 300_000],
        (3, f"x\n{TURN_START}"): ["hello"],
        (3, "al"): ["< |im_end|>"],
    }
    for example in examples:
        delimiter_counts = [
            example["text"].count(delimiter) for delimiter in (TURN_START, TURN_END)
        ]
        assert delimiter_counts == [example["n_turns"]] * 2


def test_split_conversation_concatenates_to_unsplit_result(spark, beyond_the_limits):
    rows = [(None, i // 3, f"p{i * i % 5}", f"m{i % 4}") for i in range(400)]
    turns_df = turns(spark, [*rows, (None, 999, "late", "end"), (1, 0, "al", "short")])
    unsplit = {
        (e["conv_id"], e["perspective"]): e
        for e in collect_dicts(build_perspective_examples(turns_df))
    }

    parts = defaultdict(list)
    for part in collect_dicts(
        build_perspective_examples(turns_df, ChatFormat(max_turns=7)).orderBy("part")
    ):
        assert part["n_turns"] <= 7
        parts[part["conv_id"], part["perspective"]].append(part)
    assert parts.keys() == unsplit.keys()
    for key, example in unsplit.items():
        assert "".join(part["text"] for part in parts[key]) == example["text"]
        assert [span for part in parts[key] for span in learned(part)] == learned(
            example
        )


def test_handles_empty_input(spark):
    assert build_perspective_examples(turns(spark, [])).isEmpty()
