"""Chat transcripts as training text, with a mask of what the model should learn.

A template declares the marks around a turn, which roles may follow which, and whose text
counts for the loss.  A finite-state machine walks over each conversation's roles and tells
whether their order is allowed; the template emits the conversation as segments of text,
each with its loss flag.  Control strings inside a turn's text are escaped, so a text can
never open or close a turn, and :func:`read_turns` gets back exactly what went in.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``moves`` maps a state to the roles that may come next; each role is the next state."""

    open: str = "<|im_start|>"
    close: str = "<|im_end|>"
    moves: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)
    #: Other strings that a tokenizer may read as control tokens.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def _controls(self) -> str:
        """A pattern of the places after the first character of a control string, also where
        any number of backslashes follows there before the string goes on."""
        strings = {self.open, self.close, *self.reserved}
        return "|".join(f"(?<={re.escape(s[0])})(?=\\\\*{re.escape(s[1:])})" for s in sorted(strings))

    def escape(self, text: Column) -> Column:
        """Put one more backslash after the first character of every control string."""
        return F.regexp_replace(text, self._controls(), r"\\")

    def unescape(self, text: Column) -> Column:
        """Take one backslash away again."""
        return F.regexp_replace(text, f"(?:{self._controls()})\\\\", "")


def format_conversations(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: ``conv_id, order_ok, segments``.

    ``rows`` holds ``conv_id, turn, role, text``.  Turns are put in the order of ``turn``
    (ties by role, then text; nulls first) and none is left out: a null text is an empty
    turn, a null role an empty name, a repeated row a turn of its own.  ``order_ok`` is
    false when roles follow each other in a way the template does not allow.
    """
    template = template or ChatTemplate()
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    allowed = [F.lit(f"{state}\n{role}") for state, roles in template.moves.items() for role in roles]
    # Role names never hold a line end in the output: it would end the turn's heading.
    name = lambda role: F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    walked = F.aggregate(  # the state is the last role, or null after a forbidden move
        "turns", F.lit(""), lambda state, turn: F.when(
            F.array_contains(F.array(*allowed), F.concat(state, F.lit("\n"), turn["role"])),
            turn["role"]))
    return turns.select(
        "conv_id", walked.isNotNull().alias("order_ok"),
        F.flatten(F.transform("turns", lambda t: F.array(
            part(F.concat(F.lit(template.open), template.escape(name(t["role"])), F.lit("\n")),
                 F.lit(False)),
            part(template.escape(t["text"]), t["role"].isin(*template.learned)),
            part(F.lit(template.close + "\n"), F.lit(False))))).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """All text under the loss mask, unescaped."""
    template = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: template.unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    template = template or ChatTemplate()
    pieces = F.filter(F.split(formatted, re.escape(template.open), -1), lambda _, i: i > 0)
    end = len(template.close) + 1
    # "\\n" is a line end unless its backslash is itself escaped; the first step keeps those apart.
    plain_role = lambda r: F.array_join(F.transform(F.split(r, r"\\\\", -1), lambda s: F.replace(
        s, F.lit("\\n"), F.lit("\n"))), "\\")
    return F.transform(pieces, lambda p: F.struct(
        plain_role(template.unescape(F.substring_index(p, "\n", 1))).alias("role"),
        template.unescape(p.substr(F.locate("\n", p) + 1,
                                   F.char_length(p) - F.locate("\n", p) - end)).alias("text")))


def conversation_digests(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format all conversations, read the output back and return its sizes and digests."""
    made = format_conversations(rows, template) \
        .withColumn("formatted", formatted_text(F.col("segments")))
    turns = read_turns(F.col("formatted"), template)
    told = F.array_join(F.transform("read", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", "order_ok", "formatted", turns.alias("read"),
        learned_text(F.col("segments"), template).alias("learned")).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "order_ok")
