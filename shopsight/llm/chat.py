"""Chat formatting: turns become text segments, each with a flag for the training loss.

A template states the marks around a turn, the roles whose text is trained on,
and the moves of a finite-state machine over roles.  Everything runs as
built-in column functions.  Marks inside a text are escaped: every ``<``,
backslashes, ``|`` gets one more backslash, which reading back takes away.

Defined cases: a null text or role is empty; turns with equal numbers keep all
rows, ordered by role and text; a conversation that breaks the turn order is
still formatted and marked invalid; null conversation ids form one
conversation; other columns are dropped.  One conversation is one training
record, so its turns meet in one row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ChatTemplate(NamedTuple):
    """Marks, trained roles and permitted moves: for each role, the roles that may follow it."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    first: tuple[str, ...] = ("system", "user")
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user",)))
    last: tuple[str, ...] = ("assistant", "user")

    def moves(self) -> dict[str, str]:
        """The machine: ``state>role`` to the next state; "" is the start, anything absent is an error."""
        steps = {f">{role}": role for role in self.first}
        return steps | {f"{role}>{after}": after for role, nexts in self.follows for after in nexts}


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """conv_id, valid (the turn order is permitted) and segments (text, loss) for each conversation.

    ``turns`` has conv_id, turn, role and text.  The segments' texts joined
    give the formatted conversation.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"))
    moves = F.create_map(*[F.lit(x) for pair in template.moves().items() for x in pair])
    state = F.aggregate("turns", F.lit(""), lambda state, t: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit(">"), t.role)), F.lit("error")))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                part(F.concat(F.lit(template.start), F.url_encode(t.role), F.lit("\n")), F.lit(False)),
                part(escape(t.text), t.role.isin(*template.trained)),
                part(F.lit(template.end), F.lit(False)),
            ),
        )
    )
    return grouped.select("conv_id", state.isin(*template.last).alias("valid"), segments.alias("segments"))


def read_conversations(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Read formatted conversations back: conv_id, valid, formatted (text), turns (role, text) and loss_text."""
    whole = formatted.select("conv_id", "valid", F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"), "segments")
    parts = F.split("formatted", r"\Q" + template.start + r"\E", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - 1 - len(template.end)
        return F.struct(F.url_decode(role).alias("role"), unescape(part.substr(F.length(role) + 2, size)).alias("text"))

    trained = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    return whole.select("conv_id", "valid", "formatted", F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn).alias("turns"), F.array_join(trained, "").alias("loss_text"))


def conversation_digests(read: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of conversations that ``read_conversations`` returned."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
