"""Formatting conversations for training, from a declarative template.

A finite-state machine over the roles checks the order of turns.  The output
is a list of text segments with a loss flag each; joined, they are the text to
train on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the roles whose texts are learned, and the allowed order of roles.

    Every mark begins with ``<|``.  ``order`` gives the next state for a state
    and a role; ``final`` are the states in which a conversation may end.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed", ("start", "user"): "asked", ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})
    final: tuple[str, ...] = ("answered",)


TEMPLATE = ChatTemplate()


def escaped(text: Column) -> Column:
    """The text with a backslash inside everything that looks like the beginning of a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row for each ``conv_id`` of rows (conv_id, turn, role, text).

    ``segments`` is an array of (text, loss); only texts of learned roles are
    under the loss.  ``formatted`` is all of them joined.  ``valid`` says
    whether the roles follow the template's order; ``invalid_turn`` is the
    first place (from 0) that breaks it, or null.  Turns are sorted by
    ``turn``, then role and text, with a missing turn first; repeated rows are
    kept.  A missing role or text counts as empty.  Rows without ``conv_id``
    form one conversation.  Conversations in a wrong order are formatted too.
    """
    clean = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    held = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", clean("role"), clean("text")))).alias("turns"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(template.turn), escaped(t["role"]), F.lit(template.text)), F.lit(False)),
        part(escaped(t["text"]), t["role"].isin(*template.learned)),
        part(F.lit(template.end), F.lit(False)))))
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.order.items() for x in (f"{state} {role}", to)])
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("place"))
    # The state stays empty after the first wrong turn, and so does the place.
    def step(at: Column, turn: Column) -> Column:
        state = F.try_element_at(moves, F.concat_ws(" ", at["state"], turn["role"]))
        return F.struct(F.coalesce(state, F.lit("")).alias("state"),
                        F.when(state.isNull(), at["place"]).otherwise(at["place"] + 1).alias("place"))

    held = held.select("conv_id", segments.alias("segments"), F.size("turns").alias("_turns"),
                       F.aggregate("turns", start, step).alias("_at"))
    return held.select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments",
        F.col("_at.state").isin(*template.final).alias("valid"),
        F.when(F.col("_at.place") < F.col("_turns"), F.col("_at.place")).alias("invalid_turn"))


def turns_of(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The turns (role, text) read back from a formatted conversation."""
    literal = lambda mark: rf"\Q{mark}\E"
    parts = F.split(F.regexp_replace(formatted, literal(template.end) + r"\z", ""), literal(template.end))
    pair = lambda p: F.split(F.substr(p, F.lit(len(template.turn) + 1)), literal(template.text))
    return F.transform(F.transform(parts, pair), lambda p: F.struct(
        unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read turns and learned texts back from the output, as digests."""
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    back = formatted_conversations(turns).select(
        "conv_id", "formatted", "valid", "invalid_turn", turns_of(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(told).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid", "invalid_turn")
