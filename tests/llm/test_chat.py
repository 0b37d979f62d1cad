"""All conversations in this file are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.functions import col

from starloom.llm.chat import (
    CHATML,
    TURN_TAGS,
    ChatTemplate,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from tests.llm.samples import add_conflicting_columns
from tests.support import get_physical_plan

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "?": "narrator",
    "-": None,
}


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_formats_segments_with_loss_flags(spark):
    formatted_df = format_chats(
        create_turns_df(spark, [(1, 1, "assistant", r"\</turn>"), (1, 0, "user", "Hi")])
    )
    (row,) = formatted_df.collect()
    assert row.formatted == "<turn>user\nHi</turn><turn>assistant\n\\0\\2</turn>"
    assert [segment.text for segment in row.segments if segment.loss] == [r"\0\2"]
    assert (row.part, row.fault) == (0, None)
    plan = get_physical_plan(
        format_chats(create_turns_df(spark, [(1, 0, "user", "Hi")]))
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


def test_role_validation_reports_first_invalid_turn(spark, either_path):
    expected = {"ua": None, "suaua": None, "uatta": None, "au": 1, "uua": 2, "uasua": 3}
    expected |= {"uau": 4, "s": 2, "u?a": 2, "u-a": 2, "uauauauaa": 9}
    rows = [
        (conv_id, turn, ROLES[role_code], "text")
        for conv_id, role_codes in enumerate(expected)
        for turn, role_code in enumerate(role_codes)
    ]
    result_rows = (
        format_chats(create_turns_df(spark, rows)).orderBy("conv_id").collect()
    )
    assert dict(zip(expected, (row.fault for row in result_rows))) == expected


@pytest.mark.parametrize("template", [TURN_TAGS, CHATML])
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.closing]
    fragments = [
        *markers,
        *(m[:3] for m in markers),
        *(m[3:] for m in markers),
        *"\\\\0123\n🙂",
    ]

    def generate_payload():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["assistant", generate_payload()]), generate_payload())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (i, turn, *message)
        for i, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    result_df = format_chats(create_turns_df(spark, rows), template).select(
        "conv_id",
        parse_turns(col("formatted"), template),
        extract_loss_text(col("segments"), template),
    )
    for conv_id, parsed_turns, loss_text in result_df.collect():
        assert [tuple(turn) for turn in parsed_turns] == chats[conv_id]
        assert loss_text == "".join(
            text for role, text in chats[conv_id] if role == "assistant"
        )


def test_handles_nulls_duplicate_turns_and_long_text(spark, either_path):
    long_text = "x" * 2_000_000
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [
        (1, 5, None, None),
        (None, 1, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    result_df = format_chats(add_conflicting_columns(create_turns_df(spark, rows)))
    turns_by_conv_id = dict(
        result_df.select("conv_id", parse_turns(col("formatted"))).collect()
    )
    assert turns_by_conv_id == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", ""), ("assistant", long_text)],
    }


def test_splits_long_conversation_into_bounded_parts(spark, at_scale):
    rows = [
        (7, turn, ["user", "assistant"][turn % 2], str(turn)) for turn in range(500)
    ]
    parts = (
        format_chats(create_turns_df(spark, rows), max_turns=33)
        .orderBy("part")
        .collect()
    )
    assert len(parts) == 16 and all(
        len(part.segments) <= 99 and not part.fault for part in parts
    )
    expected_text = "".join(f"<turn>{role}\n{text}</turn>" for _, _, role, text in rows)
    assert "".join(part.formatted for part in parts) == expected_text


@pytest.mark.parametrize(
    "change", [{"closing": "##"}, {"escape": "<"}, {"opening": "1>"}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


def test_handles_empty_input(spark):
    assert format_chats(create_turns_df(spark, [])).isEmpty()
