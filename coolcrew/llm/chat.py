r"""Chat conversations as training text, with a grammar that reads them back.

A conversation is rendered as::

    ### user:
    text of the turn
    </turn>

for every turn.  ``### `` and ``</turn>`` mark turns only where no backslash stands before them.  In
a text, such a string gets one more backslash than it had, so taking one away restores it.  Every
conversation is rendered plainly first and parsed; where the parser doesn't recover the source turns, or
finds more marks than those of the turns themselves, the texts are escaped.  So no text can pass for
a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
MARK = r"(?<!\\)(?:### |</turn>)"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*)(### |</turn>)", r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*)(### |</turn>)", "$1$2")


def escape_role(role: Column) -> Column:
    """A role fills one line, so its line breaks are marked as well."""
    return F.regexp_replace(role, r"(\\*)(### |</turn>|\n)", r"\\$1$2")


def unescape_role(role: Column) -> Column:
    return F.regexp_replace(role, r"\\(\\*)(### |</turn>|\n)", "$1$2")


def render(turns: Column) -> Column:
    """One string from an array of (role, text)."""
    parts = F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(":\n"), t["text"], F.lit(f"\n{CLOSE}\n")))
    return F.array_join(parts, "")


def parse(rendered: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text, raw).

    ``raw`` is the text as it stands in the rendering.
    """
    # A mark is real if no backslash stands before it.
    blocks = F.filter(F.split(rendered, r"(?<!\\)</turn>\n"), lambda b: b != "")
    header = r"(?s)\A### ((?:[^\n\\]|\\+\n|\\)*):\n"

    def turn(block: Column) -> Column:
        role = F.regexp_extract(block, header, 1)
        start = F.length(F.regexp_extract(block, header, 0))
        raw = F.substring(block, start + 1, F.greatest(F.length(block) - start - 1, F.lit(0)))
        return F.struct(unescape_role(role).alias("role"), unescape(raw).alias("text"), raw.alias("raw"))

    return F.transform(blocks, turn)


def _plain(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.struct(t["role"], t["text"]))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, loss_spans, round_trip.

    Turns stand in order of turn, role and text; null turns come first.  Null roles and texts count as
    empty, null conv_ids form one conversation, and repeated rows are repeated turns.  ``loss_spans``
    lists where the assistant's texts stand, as (start, length) in code points from 0, and
    ``round_trip`` says that the parser recovers exactly the source turns.  A conversation is one
    string, so its rows have to fit in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", _plain(F.col("turns")).alias("turns")).withColumn("plain", render(F.col("turns")))
    escaped = F.transform("turns", lambda t: F.struct(escape_role(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    only_own = F.regexp_count("plain", F.lit(MARK)) == 2 * F.size("turns")
    safe = only_own & (_plain(parse(F.col("plain"))) == F.col("turns"))
    done = whole.withColumn("formatted", F.when(safe, F.col("plain")).otherwise(render(escaped)))
    done = done.withColumn("parsed", parse(F.col("formatted")))
    return done.select(
        "conv_id", F.size("turns").alias("n_turns"), "formatted", _loss_spans(F.col("parsed")).alias("loss_spans"),
        (_plain(F.col("parsed")) == F.col("turns")).alias("round_trip"))


def _loss_spans(parsed: Column) -> Column:
    """(start, length) of each assistant text in the rendering that ``parsed`` was read from."""
    def step(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(escape_role(t["role"])) + len(OPEN) + 2
        size = F.length(t["raw"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        mine = F.when(t["role"] == ASSISTANT, span).otherwise(F.slice(span, 1, 0))
        return F.struct((start + size + len(CLOSE) + 2).alias("at"), F.concat(state["spans"], mine).alias("spans"))

    empty = F.expr("struct(0 AS at, CAST(array() AS array<struct<start:int,length:int>>) AS spans)")
    return F.aggregate(parsed, empty, step, lambda s: s["spans"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break for every turn),
    loss_chars and loss_sha256 (of all text under the loss mask, unescaped) and formatted_chars.
    """
    turns = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    under = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = formatted.withColumn("parsed", parse(F.col("formatted"))).withColumn("loss", F.array_join(under, ""))
    return read.select(
        "conv_id", F.size("parsed").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "round_trip")
