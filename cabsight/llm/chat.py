"""Formats conversations for training by a declarative template.

A template gives every role its marks, says whether its text is learned from, and which role may
follow which. Read as a finite-state machine whose state is the last role, it checks the order
of turns and emits text segments, each with a flag that says whether it counts in the loss.

Texts may hold the template's own marks, by accident or to forge a turn. A backslash after the
first character of each such mark takes its effect away, and backslashes of the text are doubled,
so that reading gives every text back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How turns of one role are written. ``follows`` names the roles that may come right before,
    an empty string the start of the conversation."""

    opening: str
    closing: str
    follows: tuple[str, ...]
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Turns by role. Other roles, a missing one too, are out of order wherever they stand; their
    text stands between the marks ``other``, after the role and the second mark."""

    turns: Mapping[str, Turn]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    marks: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        marks = [*self.other, *(m for t in self.turns.values() for m in (t.opening, t.closing))]
        for mark in marks:
            # A mark that could begin inside another, or across its end, would be read in two ways.
            if "\\" in mark or len(mark) < 2 or marks.count(mark) > 1 or any(
                    mark[k:].startswith(m[:len(mark) - k]) for m in marks for k in range(1, len(mark))):
                raise ValueError(f"the template's mark {mark!r} is not unique, too short or overlaps another")
        object.__setattr__(self, "marks", tuple(marks))


INSTRUCTIONS = Template({
    "system": Turn("<<SYS>>", "<</SYS>>", ("",)),
    "user": Turn("[INST]", "[/INST]", ("", "system", "assistant")),
    "assistant": Turn("<s>", "</s>", ("user",), loss=True),
})


def escape(text: Column, template: Template) -> Column:
    """``text`` without any of the template's marks, so that :func:`unescape` gives it back."""
    starts = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in template.marks)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), starts, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``out_of_order``.

    ``segments`` are structs of ``text`` and ``loss`` that make up the formatted conversation.
    ``out_of_order`` is the place, from 1, of the first turn that the template does not allow
    there, or null; such a conversation is formatted all the same. Turns are sorted by number,
    then role and text, nulls first, so repeated rows stand side by side, as turns out of order.
    A null text is empty, a null role is the role of an empty name. Turns without a conversation
    id form one conversation. Texts are escaped before they are brought together.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    first, middle, last = template.other
    opening = F.concat(F.lit(first), escape(role, template), F.lit(middle))
    closing, loss = F.lit(last), F.lit(False)
    for name, turn in template.turns.items():
        here = role == name
        opening = F.when(here, turn.opening).otherwise(opening)
        closing = F.when(here, turn.closing).otherwise(closing)
        loss = F.when(here, turn.loss).otherwise(loss)
    rows = turns.select(F.col(id_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), escape(text, template).alias("text"),
        opening.alias("opening"), closing.alias("closing"), loss.alias("loss")).alias("t"))
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(t.opening, F.lit(False)), segment(t.text, t.loss), segment(t.closing, F.lit(False)))))
    moves = F.array(*[F.struct(F.lit(before).alias("state"), F.lit(name).alias("role"))
                      for name, turn in template.turns.items() for before in turn.follows])
    roles = F.col("turns.role")
    states = F.concat(F.array(F.lit("")), roles)
    wrong = F.array_position(F.transform(roles, lambda r, i: F.array_contains(
        moves, F.struct(F.get(states, i).alias("state"), r.alias("role")))), F.lit(False))
    return whole.select(F.col("id").alias(id_col), segments.alias("segments"),
                        F.nullif(wrong, F.lit(0).cast("long")).alias("out_of_order"))


def formatted_text(segments: Column) -> Column:
    """The whole text of a conversation's segments."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """The text that counts in the loss, as it was before formatting."""
    return unescape(F.array_join(F.filter(segments, lambda s: s.loss)["text"], ""))


def read_turns(text: Column, template: Template = INSTRUCTIONS) -> Column:
    """Array of ``role`` and ``text`` read back from a formatted conversation."""
    first, middle, last = map(re.escape, template.other)
    openings = "|".join(re.escape(t.opening) for t in template.turns.values())
    closings = "|".join(re.escape(t.closing) for t in template.turns.values())
    pattern = F.lit(f"(?s)({openings}|{first}(?:.*?){middle})(.*?)(?:{closings}|{last})")
    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(1)).alias("opening"),
                         F.regexp_extract_all(text, pattern, F.lit(2)).alias("text"))

    def role(opening: Column) -> Column:
        named = F.substring(opening, len(template.other[0]) + 1,
                            F.length(opening) - len(template.other[0]) - len(template.other[1]))
        out = unescape(named)
        for name, turn in template.turns.items():
            out = F.when(opening == turn.opening, name).otherwise(out)
        return out

    return F.transform(found, lambda t: F.struct(role(t.opening).alias("role"), unescape(t.text).alias("text")))
