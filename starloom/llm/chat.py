"""Conversation formatting for fine-tuning, using only built-in DataFrame functions.

A template defines a finite-state machine whose state is the role of the latest turn. The state
machine validates turn order and emits header, text and footer segments for each turn, each with
a loss mask flag.
"""

import functools
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    instr,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from starloom.llm.rows import text_or_empty
from starloom.operators.ordering import add_lead_value, add_running_totals

MAX_TURNS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``.

    Within roles and texts, the escape character and the markers are replaced by the escape
    character followed by a digit. This prevents turn injection and is fully reversible.
    """

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>"
    escape: str = "\\"
    first_roles: Collection[str] = ("system", "user")
    next_roles: Mapping[str, Collection[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    last_roles: Collection[str] = ("assistant",)
    trained_roles: Collection[str] = ("assistant",)

    def __post_init__(self):
        markers = (self.opening, self.closing, self.separator)
        if len(self.escape) != 1 or self.escape.isdigit():
            raise ValueError("The escape must be one character, and not a digit")
        if any(
            not marker or marker[0].isdigit() or self.escape in marker
            for marker in markers
        ):
            raise ValueError(
                "A marker must not be empty, start with a digit or hold the escape"
            )
        if _markers_can_overlap(markers):
            raise ValueError(
                "Markers must not be able to overlap themselves or each other"
            )

    def escaped(self, text: Column, in_header: bool = False) -> Column:
        """Escape the markers in ``text``. The separator is escaped only in the role header."""
        for marker, escape_sequence in self._codes if in_header else self._codes[:-1]:
            text = replace(text, lit(marker), lit(escape_sequence))
        return text

    def unescaped(self, text: Column) -> Column:
        for marker, escape_sequence in reversed(self._codes):
            text = replace(text, lit(escape_sequence), lit(marker))
        return text

    @functools.cached_property
    def _codes(self) -> list[tuple[str, str]]:
        reserved = (self.escape, self.opening, self.closing, self.separator)
        return [
            (marker, f"{self.escape}{digit}") for digit, marker in enumerate(reserved)
        ]


def _markers_can_overlap(markers: tuple[str, ...]) -> bool:
    return any(
        (i != j and left in right)
        or any(right.startswith(left[k:]) for k in range(1, len(left)))
        for i, left in enumerate(markers)
        for j, right in enumerate(markers)
    )


TURN_TAGS = ChatTemplate()
CHATML = ChatTemplate(opening="<|im_start|>", closing="<|im_end|>")


def format_chats(
    turns: DataFrame, template: ChatTemplate = TURN_TAGS, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``part``, ``segments`` (``text`` and ``loss``), ``formatted`` (the
    concatenated segments) and ``fault``. Each conversation produces one row, part 0. Those longer
    than ``max_turns`` are split into multiple parts so that no task has to hold one in full.

    ``fault`` is null if the turn order is valid. Otherwise it is the 1-based position of the first
    invalid turn, or one past the last turn if the conversation ends prematurely. Invalid
    conversations are still formatted, and the caller is responsible for filtering them.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. An empty input returns an empty result.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    order_by = [asc_nulls_last("turn"), "role", "text"]
    df = turns.select("conv_id", "turn", role, text)
    df = add_running_totals(df, order_by, ["conv_id"], place=lit(1))
    df = add_lead_value(df, ["conv_id"], ["place"], "role", "next_role")
    turn_segments = df.select(
        "conv_id",
        expr(f"(place - 1) div {max_turns}").alias("part"),
        struct("place", _build_segments(template).alias("segments")).alias("step"),
        _transition_error(template).alias("fault"),
    )
    parts = turn_segments.groupBy("conv_id", "part").agg(
        flatten(sort_array(collect_list("step")).segments).alias("segments"),
        F.min("fault").alias("fault"),
    )
    return parts.withColumn("formatted", array_join("segments.text", ""))


def parse_turns(formatted: Column, template: ChatTemplate = TURN_TAGS) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        sep_pos = instr(turn, template.separator)
        role = template.unescaped(
            substr(F.left(turn, sep_pos - 1), lit(len(template.opening) + 1))
        )
        text = template.unescaped(substr(turn, sep_pos + len(template.separator)))
        return struct(role.alias("role"), text.alias("text"))

    closing_regex = "".join(f"\\x{{{ord(char):x}}}" for char in template.closing)
    return transform(
        F.filter(split(formatted, closing_regex), lambda turn: turn != ""), parse_turn
    )


def extract_loss_text(segments: Column, template: ChatTemplate = TURN_TAGS) -> Column:
    """Concatenate the segments that contribute to the loss, with no separator, and unescape them."""
    return template.unescaped(
        array_join(F.filter(segments, lambda segment: segment.loss).text, "")
    )


def _build_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    role = col("role")
    escaped_role = template.escaped(role, in_header=True)
    return array(
        make_segment(
            concat(lit(template.opening), escaped_role, lit(template.separator)),
            lit(False),
        ),
        make_segment(template.escaped(col("text")), role.isin(*template.trained_roles)),
        make_segment(lit(template.closing), lit(False)),
    )


def _transition_error(template: ChatTemplate) -> Column:
    """Return the position of a role order violation at this turn, or null if there is none.

    An invalid first role is reported at this position, and an invalid transition or final role
    at the next.
    """
    role = col("role")
    next_role = col("next_role")
    position = col("place")
    valid_transition = lit(False)
    for state, successors in template.next_roles.items():
        valid_transition |= (role == state) & next_role.isin(*successors)
    valid_exit = when(next_role.isNull(), role.isin(*template.last_roles)).otherwise(
        valid_transition
    )
    valid_entry = (position > 1) | role.isin(*template.first_roles)
    return when(~valid_entry, position).when(~valid_exit, position + 1)
