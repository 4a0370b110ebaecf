"""Chat formatting: conversations as one training text with a loss mask, from a declarative template."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """Marks around a role's text, and whether a model learns to write that text."""

    opens: str
    closes: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """How each role is written, and which role may follow which state.

    A state is the role of the last turn, or 'start'. `other` writes roles without
    an entry of their own; the role's name then stands on the text's first line
    (line feeds in it become spaces).
    """

    roles: dict[str, Turn] = field(
        default_factory=lambda: {
            "system": Turn("<<SYS>>", "<</SYS>>"),
            "user": Turn("[INST]", "[/INST]"),
            "assistant": Turn("<s>", "</s>", loss=True),
        }
    )
    other: Turn = Turn("[TURN]", "[/TURN]")
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)

    @property
    def turns(self) -> list[Turn]:
        return [*self.roles.values(), self.other]

    @property
    def marks(self) -> str:
        """A pattern of all control strings."""
        return "|".join(re.escape(m) for t in self.turns for m in (t.opens, t.closes))


TEMPLATE = Template()


def escaped(text: Column, template: Template = TEMPLATE) -> Column:
    """Text with one more backslash before each control string, so none of them reads as a mark."""
    return F.regexp_replace(text, rf"(\\*)({template.marks})", r"\\$1$2")


def unescaped(text: Column, template: Template = TEMPLATE) -> Column:
    return F.regexp_replace(text, rf"\\(\\*)({template.marks})", "$1$2")


def _by_role(role: Column, values: dict[str, Column], other: Column) -> Column:
    out = other
    for name, value in values.items():
        out = F.when(role == name, value).otherwise(out)
    return out


def format_conversations(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """conv_id, n_turns, segments (text, loss), formatted and valid for each conversation.

    Takes conv_id, turn, role and text; other columns are ignored. Turns stand by
    turn number, ties by role and text; repeated rows are repeated turns. A null
    text or role is empty. `segments` are the pieces of `formatted` in order, with
    loss set on exactly the texts a model learns to write. `valid` tells whether a
    finite-state machine over the roles accepts their order; conversations it
    rejects are formatted all the same. Each row without a conv_id is a
    conversation of its own. An empty table gives no rows.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    grouped = grouped.unionByName(turns.where("conv_id is null").select("conv_id", F.array(row).alias("turns")))

    def pieces(t: Column) -> Column:
        def segment(text: Column, loss: bool) -> Column:
            return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

        def written(kind: Turn, text: Column) -> Column:
            return F.array(segment(F.lit(kind.opens + " "), False), segment(escaped(text, template), kind.loss), segment(F.lit(f" {kind.closes}\n"), False))

        known = {name: written(kind, t["text"]) for name, kind in template.roles.items()}
        return _by_role(t["role"], known, written(template.other, F.concat(F.translate(t["role"], "\n", " "), F.lit("\n"), t["text"])))

    def next_state(state: Column, t: Column) -> Column:
        after = F.lit("refused")
        for name, roles in template.follows.items():
            after = F.when((state == name) & t["role"].isin(*roles), t["role"]).otherwise(after)
        return after

    segments = F.flatten(F.transform("turns", pieces))
    return grouped.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        segments.alias("segments"),
        F.aggregate("turns", F.lit("start"), next_state).isin(*template.last).alias("valid"),
    ).withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column | str, template: Template = TEMPLATE) -> Column:
    """The turns (role, text) that a formatted conversation holds: the inverse of formatting."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    opens = "|".join(re.escape(t.opens) for t in template.turns)
    closes = "|".join(re.escape(t.closes) for t in template.turns)
    pattern = rf"(?s)({opens}) (.*?) (?:{closes})\n"

    def turn(mark: Column, body: Column) -> Column:
        text = unescaped(body, template)
        head = F.substring_index(text, "\n", 1)
        named = {kind.opens: F.lit(name) for name, kind in template.roles.items()}
        texts = {kind.opens: text for kind in template.roles.values()}
        rest = F.substring(text, F.char_length(head) + 2, F.char_length(text))
        return F.struct(_by_role(mark, named, head).alias("role"), _by_role(mark, texts, rest).alias("text"))

    marks, bodies = (F.regexp_extract_all(formatted, F.lit(pattern), F.lit(group)) for group in (1, 2))
    return F.zip_with(marks, bodies, turn)


def learned_text(segments: Column | str, template: Template = TEMPLATE) -> Column:
    """All text under the loss mask, as it stood before escaping."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"], template)), "")
