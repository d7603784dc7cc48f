"""Tests for preference formatting against a turn-by-turn reference. All chat turns are synthetic."""

from itertools import takewhile
from random import Random

import pytest

from groundswell.llm.preferences import (
    ChatTemplate,
    format_preference_rows,
    format_preferences,
)
from tests.llm.corpus import LONG_TEXT, add_conflicting_columns
from tests.plans import get_executed_plan
from tests.support import frame

SHORT_TEMPLATE = ChatTemplate("[", ":", "]", " ")


def make_turns_df(spark, turns):
    return add_conflicting_columns(
        frame(spark, "conv_id bigint, turn int, role string, text string", turns)
    )


def extract_masked_spans(row, column):
    return [row[column][span.start : span.end] for span in row[f"{column}_mask"]]


def test_common_prefix_is_rendered_once_in_chatml(spark):
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello 🙂")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "No"), (1, 2, "user", "Oh")]
    row = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected)
    ).first()
    assert row.prompt == "<|im_start|>user\nHi<|im_end|>\n"
    assert row.chosen == "<|im_start|>assistant\nHello 🙂<|im_end|>\n"
    assert (row.chosen_mask, row.rejected_mask, row.trainable) == (
        [(22, 39)],
        [(22, 34)],
        True,
    )


@pytest.mark.parametrize("turns_per_task", [1024, 3])
def test_prompts_completions_and_masks_match_reference(shuffling_spark, turns_per_task):
    rng = Random(10)

    def make_messages():
        texts = ["", "yes", "🙂 no", "] [assistant:"]
        count = rng.choice([0, 1, 2, 7])
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(count)
        ]

    def render(messages):
        return "".join(f"[{role}:{text}] " for role, text in messages)

    tables, expected = ([], []), {}
    for conv_id in range(150):
        prefix, suffix = make_messages(), make_messages()
        conversations = [prefix + make_messages() + suffix for _ in tables]
        for table, conv in zip(tables, conversations):
            turn_numbers = sorted(rng.sample(range(-99, 10**6), len(conv)))
            table += [
                (conv_id, turn, *message) for turn, message in zip(turn_numbers, conv)
            ]
        prompt_turns = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(*conversations)))
        )
        masks = [
            [f"{t}]" for role, t in conv[prompt_turns:] if role == "assistant"]
            for conv in conversations
        ]
        texts = [
            render(conversations[0][:prompt_turns]),
            *(render(conv[prompt_turns:]) for conv in conversations),
        ]
        if any(conversations):
            expected[conv_id] = [prompt_turns, *texts, *masks]

    input_dfs = (
        make_turns_df(shuffling_spark, rng.sample(table, len(table)))
        for table in tables
    )
    actual = format_preferences(*input_dfs, SHORT_TEMPLATE, turns_per_task).collect()
    assert sorted(row.conv_id for row in actual) == list(expected)
    for row in actual:
        masks = [
            extract_masked_spans(row, "chosen"),
            extract_masked_spans(row, "rejected"),
        ]
        texts = [row.prompt, row.chosen, row.rejected]
        assert [row.prompt_turns, *texts, *masks] == expected[row.conv_id]
        assert row.trainable == all(masks)


def test_long_pair_produces_one_row_regardless_of_divergence_point(spark):
    def make_conversations(response):
        return [
            (
                diverging_turn,
                n,
                "assistant" if n % 2 else "user",
                response if n == diverging_turn else f"turn {n}",
            )
            for diverging_turn in (1, 1029)
            for n in range(1030)
        ]

    input_dfs = (
        make_turns_df(spark, make_conversations(response))
        for response in ("good", "bad")
    )
    early, late = (
        format_preferences(*input_dfs, SHORT_TEMPLATE).orderBy("conv_id").collect()
    )
    assert (early.prompt, early.trainable, late.trainable) == (
        "[user:turn 0] ",
        True,
        True,
    )
    assert extract_masked_spans(early, "rejected") == [
        "bad]",
        *(f"turn {n}]" for n in range(3, 1030, 2)),
    ]
    assert late.prompt_turns == late.prompt.count("[") == 1029
    assert (late.chosen, late.rejected) == ("[assistant:good] ", "[assistant:bad] ")


@pytest.mark.parametrize("turns_per_task", [1024, 3])
def test_handles_null_duplicate_and_unmatched_turns(spark, turns_per_task):
    shared_turns = [
        (None, 0, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, "user", "z"),
    ]
    chosen = [
        *shared_turns * 3,
        (None, 1, "assistant", LONG_TEXT),
        (2, -5, "assistant", "alone"),
    ]
    result_df = format_preferences(
        make_turns_df(spark, chosen),
        make_turns_df(spark, shared_turns),
        SHORT_TEMPLATE,
        turns_per_task,
    )
    assert result_df.orderBy("conv_id").select(
        "prompt", "chosen", "rejected"
    ).collect() == [
        ("[unknown:] ", f"[assistant:{LONG_TEXT}] ", ""),
        ("[user:a] [user:b] [user:z] ", "", ""),
        ("", "[assistant:alone] ", ""),
    ]
    assert result_df.where("trainable").isEmpty()
    assert format_preferences(
        make_turns_df(spark, []), make_turns_df(spark, [])
    ).isEmpty()


def test_paired_rows_are_formatted_without_shuffle(spark):
    question = ("user", "Well?")
    chosen_reply = ("assistant", "Yes")
    rejected_reply = ("assistant", LONG_TEXT)
    input_rows = [
        *[
            (
                1,
                [question, chosen_reply, question, chosen_reply],
                [question, chosen_reply, question, rejected_reply],
            )
        ]
        * 2,
        (2, [question], None),
        (None, [None, (None, None)], [("unknown", "")] * 2),
    ]
    messages_type = "array<struct<role: string, text: string>>"
    pairs_df = spark.createDataFrame(
        input_rows, f"conv_id bigint, chosen {messages_type}, rejected {messages_type}"
    )
    result_df = format_preference_rows(
        add_conflicting_columns(pairs_df).selectExpr("*", "1 AS turn"), SHORT_TEMPLATE
    )
    expected_prompt = "[user:Well?] [assistant:Yes] [user:Well?] "
    assert [
        (
            row.conv_id,
            row.prompt,
            row.chosen,
            extract_masked_spans(row, "rejected"),
            row.trainable,
        )
        for row in result_df.collect()
    ] == [
        *[(1, expected_prompt, "[assistant:Yes] ", [f"{LONG_TEXT}]"], True)] * 2,
        (2, "", "[user:Well?] ", [], False),
        (None, "[unknown:] [unknown:] ", "", [], False),
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    assert format_preference_rows(pairs_df.limit(0)).isEmpty()
