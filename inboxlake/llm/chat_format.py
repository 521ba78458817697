"""One chat template for records of many layouts.

The field paths of a record, nested ones included, make up its fingerprint. It picks a
declared mapping that turns the record into canonical turns of role and text; fields that
the mapping does not use are left out of it. The turns
are written in one template, with a mask of the text that a model should learn from.
Control strings inside texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates treat as control; all begin with < or [ and hold no other.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(c.lstrip("<[")) for c in CONTROL)
_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """A mapping for records that have these field paths, whatever else they hold.

    ``turns`` names the array that holds the turns, with ``role`` and ``text`` inside
    it. Without it, ``fields`` lists (field, role) in order of the conversation.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> tuple[str, ...]:
        if self.turns:
            return f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"
        return tuple(name for name, _ in self.fields)

    def read(self, record: Column) -> Column:
        if not self.turns:
            return F.array(*[F.struct(
                F.lit(role).alias("role"),
                F.coalesce(F.try_variant_get(record, f"$.{name}", "string"), F.lit("")).alias("text"))
                for name, role in self.fields])
        turns = F.try_variant_get(record, f"$.{self.turns}",
                                  f"array<struct<{self.role}: string, {self.text}: string>>")
        return F.transform(turns, lambda t: F.struct(
            _canonical_role(t[self.role]).alias("role"), F.coalesce(t[self.text], F.lit("")).alias("text")))


#: Where several layouts fit a record, the last of them is used.
LAYOUTS = (
    Layout(fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("question", "user"), ("answer", "assistant"))),
    Layout(fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("completion", "assistant"))),
    Layout(fields=(("instruction", "system"), ("input", "user"), ("output", "assistant"))),
    Layout(turns="conversations", role="from", text="value"),
    Layout(turns="messages", role="role", text="content"),
)


def _canonical_role(role: Column) -> Column:
    out = F.coalesce(role, F.lit(""))
    for name, canonical in _ROLES.items():
        out = F.when(role == name, canonical).otherwise(out)
    return out


def _has_path(record: Column, path: str) -> Column:
    """Whether a record has a field, or any element of its list has it."""
    outer, _, inner = path.partition("[].")
    if not inner:
        return F.try_variant_get(record, f"$.{path}", "variant").isNotNull()
    elements = F.try_variant_get(record, f"$.{outer}", "array<variant>")
    return F.coalesce(F.exists(elements, lambda e: F.try_variant_get(e, f"$.{inner}", "variant").isNotNull()),
                      F.lit(False))


def fingerprint(record: Column, paths: tuple[str, ...]) -> Column:
    """Hash of those of the nested field ``paths`` that a variant has; values and their types do not matter."""
    return F.xxhash64(F.concat_ws("\n", *[F.when(_has_path(record, p), F.lit(p)) for p in paths]))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns ``array<struct<role, text>>`` of a variant record.

    Null and missing texts and roles are empty strings. A record that no layout fits
    gives null, as does a null record; an empty list of turns has no paths inside and
    gives null too.
    """
    out = F.lit(None)
    for layout in layouts:
        paths = layout.paths()
        fits = fingerprint(record, paths) == F.xxhash64(F.lit("\n".join(paths)))
        out = F.when(fits, layout.read(record)).otherwise(out)
    return out


def escape(text: Column) -> Column:
    """Put a + behind the first character of each control string, escaped ones included."""
    return F.regexp_replace(text, rf"(<<|<|\[)(\+*)({_REST})", "$1+$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(<<|<|\[)\+(\+*)({_REST})", "$1$2$3")


def format_turns(turns: Column) -> Column:
    """``struct<formatted, loss>`` of canonical turns.

    ``loss`` lists (start, length) in characters of each assistant text within
    ``formatted``; starts count from 0.
    """
    def head(turn: Column) -> Column:
        role = F.replace(F.replace(turn["role"], F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
        return F.concat(F.lit(START), escape(role), F.lit("\n"))

    parts = F.transform(turns, lambda t: F.struct(
        head(t).alias("head"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))

    def add(acc: Column, part: Column) -> Column:
        start, size = acc["at"] + F.length(part["head"]), F.length(part["text"])
        span = F.struct(start.alias("start"), size.alias("length"))
        return F.struct((start + size + len(END) + 1).alias("at"),
                        F.when(part["learn"], F.array_append(acc["spans"], span)).otherwise(acc["spans"])
                        .alias("spans"))

    none = F.array().cast("array<struct<start: int, length: int>>")
    return F.struct(
        F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["text"], F.lit(f"{END}\n"))), "")
        .alias("formatted"),
        F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda a: a["spans"])
        .alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The canonical turns behind a formatted text."""
    pieces = F.filter(F.split(formatted, re.escape(START), -1), lambda p, i: i > 0)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(head) + 2, F.length(piece) - F.length(head) - len(END) - 2)
        role = F.regexp_replace(unescape(head), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        return F.struct(F.replace(role, F.lit("\\\\"), F.lit("\\")).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def learned_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
