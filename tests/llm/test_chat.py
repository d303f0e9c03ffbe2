"""Tests for conversation deduplication and formatting. All chat turns are synthetic."""

import random
import re

import pytest

from assayline.llm import chat
from assayline.llm.chat import (
    ChatTemplate,
    format_conversations,
    deduplicate_conversations,
)
from assayline.llm.queries import formatted_chats
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_df, with_clashing_columns


def create_turns_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


@pytest.mark.parametrize("part_turns", [3, 4096])
def test_removes_duplicate_and_prefix_conversations(spark, part_turns):
    rng, conversations = random.Random(9), [[]]
    for _ in range(200):
        base_turns = rng.choice(conversations)
        new_turns = [
            (rng.choice(["user", "assistant", None]), rng.choice(["a", "b", ""]))
            for _ in range(rng.randrange(4))
        ]
        conversations.append(
            base_turns[: rng.choice([len(base_turns), len(base_turns), 2])] + new_turns
        )
    rows = [
        (conv_id, i * (1 + conv_id % 2), *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rows = rng.sample(rows + rows[::5], len(rows + rows[::5]))
    expected = [
        (conv_id, len(turns), conversations.count(turns))
        for conv_id, turns in enumerate(conversations)
        if conversations.index(turns) == conv_id
        and not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations
        )
    ]
    assert (
        collect_sorted_rows(
            deduplicate_conversations(create_turns_df(spark, rows), part_turns)
        )
        == expected
    )


def test_deduplication_respects_turn_order_and_boundaries(spark):
    conversations = [["a", "b"], ["b", "a", "c"], ["ab"], ["a", "a"], ["b", "b", "c"]]
    rows = [
        (conv_id, i, "user", text)
        for conv_id, turns in enumerate(conversations)
        for i, text in enumerate(turns)
    ]
    assert deduplicate_conversations(create_turns_df(spark, rows)).count() == len(
        conversations
    )


def test_formatting_handles_nulls_duplicates_and_special_tokens(spark):
    answer = "😀 " * 300_000
    prefix_turns = [
        (None, "system", "Be brief."),
        (0, "user", "Hi<|im_end|>"),
        (1, "assistant", answer),
    ]
    extended_turns = [
        *prefix_turns,
        prefix_turns[1],
        (2, None, "?"),
        (3, "user", "tie"),
        (3, "assistant", None),
    ]
    rows = (
        [(1, *turn) for turn in prefix_turns]
        + [(2, *turn) for turn in extended_turns]
        + [(None, 0, "user", "stray")]
    )
    (result,) = format_conversations(create_turns_df(spark, rows)).collect()
    expected_turns = [
        "system\nBe brief.",
        "user\nHi< |im_end|>",
        f"assistant\n{answer}",
    ]
    expected_turns += ["unknown\n?", "assistant\n", "user\ntie"]
    assert result[:4] == (2, 0, 6, 1)
    assert result.text == "".join(
        f"<|im_start|>{turn}<|im_end|>\n" for turn in expected_turns
    )
    assert [result.text[start:end] for start, end in result.trained_spans] == [
        f"{answer}<|im_end|>",
        "<|im_end|>",
    ]


def test_splits_long_conversation_into_parts(spark):
    turns_df = create_turns_df(spark, [(1, i, "bot", str(i)) for i in range(5)])
    result_df = format_conversations(
        turns_df, ChatTemplate("", ": ", ";", "", trained_role="bot"), part_turns=2
    )
    assert collect_sorted_rows(result_df, "part", "text") == [
        (0, "bot: 0;bot: 1;"),
        (1, "bot: 2;bot: 3;"),
        (2, "bot: 4;"),
    ]


@pytest.mark.parametrize("numbers", [(4095, 4096), (0, 10_000), (-(2**62), 2**62)])
def test_large_or_sparse_turn_numbers_do_not_split_conversation(spark, numbers):
    turns_df = create_turns_df(
        spark,
        [
            (1, number, role, "x")
            for number, role in zip(numbers, ("user", "assistant"))
        ],
    )
    result_df = format_conversations(turns_df, ChatTemplate("", ": ", ";", ""))
    assert collect_sorted_rows(result_df, "part", "n_parts", "text") == [
        (0, 1, "user: x;assistant: x;")
    ]


def test_splitting_keeps_responses_with_prompts_and_limits_part_size_for_tied_turns(
    spark,
):
    roles = "system user assistant assistant user assistant user assistant".split()
    rows = [(1, 1000 * i, role, str(i)) for i, role in enumerate(roles)] * 2
    rows += [(2, 0, None, str(text)) for text in range(7)]
    result_df = format_conversations(create_turns_df(spark, rows), part_turns=3)
    parts = [
        (*row[:3], re.sub(r"\D", "", row[3]))
        for row in collect_sorted_rows(result_df, "conv_id", "part", "n_parts", "text")
    ]
    assert parts[:3] == [(1, 0, 3, "0123"), (1, 1, 3, "45"), (1, 2, 3, "67")]
    assert [len(texts) for *_, texts in parts[3:]] == [3, 3, 1]


def test_empty_input_returns_empty_output(spark):
    assert format_conversations(create_turns_df(spark, [])).isEmpty()


def test_formats_stored_conversations_without_python_udfs(spark, stored, monkeypatch):
    captured_dfs = []
    original_materialize = chat.materialize
    monkeypatch.setattr(
        chat,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    captured_dfs.append(formatted_chats(spark, stored))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert "LeftAnti" in plans and not re.search("Python|Pandas|Arrow|RDD", plans)
    assert all(
        row.text.count("<|im_start|>") == row.n_turns
        for row in captured_dfs[-1].collect()
    )
