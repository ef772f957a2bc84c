"""Render conversations for training so that the rendered text parses back to the same turns.

Grammar: a conversation is its turns in order, each ``<s>`` body ``</s>``. The body of an assistant
turn is its text; that of a user turn is ``[INST]`` text ``[/INST]``; any other role is
``[ROLE]`` role ``[/ROLE]`` text. The parser cuts the rendered text at ``</s>`` and reads each body
by its leading mark. A turn that would not parse back to itself is escaped until it does: the
characters that start a mark, and the escape character, are written as two-letter codes. The
parser undoes these codes in every turn, so it needs no record of which turns were escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODES = {"\\": "\\e", "<": "\\l", "[": "\\b"}


def escape(text: Column) -> Column:
    """Write every character that could begin a mark as a code."""
    for mark, code in CODES.items():
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for mark, code in reversed(CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def _render(role: Column, text: Column) -> Column:
    return F.concat(
        F.lit("<s>"),
        F.when(role == "assistant", text).when(role == "user", F.concat(F.lit("[INST]"), text, F.lit("[/INST]")))
        .otherwise(F.concat(F.lit("[ROLE]"), role, F.lit("[/ROLE]"), text)),
        F.lit("</s>"))


def parse(formatted: Column) -> Column:
    """Turns of a rendered conversation, as an array of (role, text)."""

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(4), F.length(piece))
        other = F.locate("[/ROLE]", body)
        user = body.startswith("[INST]") & body.endswith("[/INST]") & (F.length(body) >= 13)
        named = body.startswith("[ROLE]") & (other > 0)
        role = F.when(user, F.lit("user")).when(named, F.substring(body, F.lit(7), other - 7)).otherwise(F.lit("assistant"))
        text = (F.when(user, F.substring(body, F.lit(7), F.length(body) - 13))
                .when(named, F.substring(body, other + 7, F.length(body))).otherwise(body))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, F.lit("</s>"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every conversation: (conv_id, formatted, n_turns, escaped_turns).

    ``turns`` has conv_id, turn, role and text, in any order. Turns are ordered by number, then role
    and text, a null number comes first, and repeated rows are repeated turns. A null text or role is
    empty, a null conv_id is a conversation of its own. Each turn is rendered, parsed and compared with its source; where
    they differ its role and text are escaped. Only the turns of one conversation are gathered.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    source = F.array(F.struct("role", "text"))
    plain = _render(F.col("role"), F.col("text"))
    known = F.col("role").isin("assistant", "user")
    safe = _render(F.when(known, F.col("role")).otherwise(escape(F.col("role"))), escape(F.col("text")))
    rendered = turns.withColumn("escaped", parse(plain) != source).select(
        "conv_id", "turn", "role", "text", F.when(F.col("escaped"), safe).otherwise(plain).alias("rendered"), "escaped")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "rendered")))
    return rendered.groupBy("conv_id").agg(
        F.array_join(F.transform(ordered, lambda t: t["rendered"]), "").alias("formatted"),
        F.count("*").alias("n_turns"), F.count_if("escaped").alias("escaped_turns"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the rendered text holds, with the assistant's text as the part trained on.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline for each turn), loss_chars,
    loss_sha256 and formatted_chars, all taken from the parsed text.
    """
    turns = F.col("turns")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return formatted.withColumn("turns", parse(F.col("formatted"))).withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
