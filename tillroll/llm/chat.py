"""Chat formatting: validated turns become text segments with loss flags.

A template names the marks around a turn, the roles whose texts are trained on
and the transitions of a finite-state machine over roles. Texts can't forge a
mark: the characters that marks are made of are escaped, reversibly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read

#: Characters of the marks, and how they are written inside texts; the escape sign comes first.
ESCAPES = [("\\", "\\s"), ("<", "\\l"), (">", "\\g")]


@dataclass(frozen=True)
class Template:
    open: str = "<turn "
    body: str = ">"
    close: str = "</turn>"
    trained: tuple[str, ...] = ("assistant",)
    #: State (the last role, or start) to the roles that may follow.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, valid, segments) per conversation; a segment is (text, loss).

    Turns are ordered by ``turn``, then role and text. A NULL role or text is
    empty. Conversations in an order that the template doesn't allow are kept
    with ``valid`` false.
    """
    step = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(step)).alias("_turns"))
    moves = F.array(*[F.lit(f"{state}>{role}") for state, roles in template.order.items() for role in roles])
    end = F.aggregate(
        "_turns", F.lit("start"), lambda state, t: F.when(F.array_contains(moves, F.concat(state, F.lit(">"), t.role)), t.role).otherwise("refused")
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.open), escape(t.role), F.lit(template.body)), F.lit(False)),
            segment(escape(t.text), t.role.isin(*template.trained)),
            segment(F.lit(template.close), F.lit(False)),
        )

    return chats.select("conv_id", end.isin(*template.final).alias("valid"), F.flatten(F.transform("_turns", written)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The (role, text) turns that a formatted text holds."""
    parts = F.split(text, "\\Q" + template.close + "\\E")
    turns = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        at = F.instr(part, template.body)
        return F.struct(
            unescape(F.substring(part, F.lit(len(template.open) + 1), at - len(template.open) - 1)).alias("role"),
            unescape(F.substring(part, at + len(template.body), F.length(part))).alias("text"),
        )

    return F.transform(turns, turn)


def describe_chats(chats: DataFrame) -> DataFrame:
    """Lengths and digests of each formatted conversation, read back from its output."""
    text = chats.select("conv_id", "valid", "segments", formatted(F.col("segments")).alias("_text"))
    said = F.array_join(F.transform(read_turns(F.col("_text")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
    return text.withColumn("_loss", loss).select(
        "conv_id", F.size(read_turns(F.col("_text"))).cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("_text").cast("long").alias("formatted_chars"), "valid",
    )
