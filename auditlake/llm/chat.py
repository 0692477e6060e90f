"""Chat training examples: one for each assistant reply, with everything before it as context.

A turn is written as ``<turn:ROLE>TEXT</turn>``.  Inside roles and texts the
characters ``\\``, ``<`` and ``>`` are escaped, so a control string in a message cannot
end or fake a turn, and the formatted text reads back to the same turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NAMED, CLOSE = "<turn:", ">", "</turn>"
#: Character and its escape.  The backslash comes first when escaping and last when reading back.
ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]


def escaped(text: Column) -> Column:
    for char, code in ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for char, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def reply_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Explode every reply of ``trained_role`` into an example of its own.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns ``conv_id``, ``example`` (from 1), ``context`` (all earlier turns and the
    opening of this one) and ``target`` (the escaped reply, the only trainable part;
    ``CLOSE`` follows it).  A conversation that does not end with such a reply has
    one more row with its whole text as ``context`` and a NULL ``target``: nothing to
    train on, but no turn is lost.

    Turns are ordered by ``turn``, then role and text.  NULL roles and texts count as
    empty.  Repeated rows are repeated turns.  An empty table gives no rows.  The
    contexts of one conversation together grow with the square of its length, but a
    task holds only one of them at a time.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    parts = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(NAMED)).alias("head"),
        escaped(t["text"]).alias("body"), (t["role"] == trained_role).alias("trained"))).alias("parts"))
    parts = parts.select("conv_id", "parts", F.transform(
        "parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))).alias("written"))
    # Only heads and replies are exploded; each context is put together in its own row, so a task holds one at a time.
    replies = F.filter(F.transform("parts", lambda p, i: F.struct(
        i.alias("before"), F.when(p["trained"], p["head"]).alias("head"),
        F.when(p["trained"], p["body"]).alias("target"))), lambda e: e["target"].isNotNull())
    rest = F.array(F.struct(F.size("parts").alias("before"), F.lit("").alias("head"), F.lit(None).cast("string").alias("target")))
    rows = F.when(F.element_at("parts", -1)["trained"], replies).otherwise(F.concat(replies, rest))
    exploded = parts.select("conv_id", "written", F.posexplode(rows).alias("at", "row"))
    context = F.concat(F.array_join(F.slice("written", F.lit(1), F.col("row.before")), ""), "row.head")
    return exploded.select("conv_id", (F.col("at") + 1).alias("example"), context.alias("context"), "row.target")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    written = F.filter(F.split(formatted, CLOSE), lambda x: x != "")
    return F.transform(written, lambda x: F.struct(
        unescaped(F.substring_index(F.substring(x, len(OPEN) + 1, 2**31 - 1), NAMED, 1)).alias("role"),
        unescaped(F.substring_index(x, NAMED, -1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its examples read back to: all turns, and all text under the loss."""
    examples = reply_examples(conversations)
    whole = F.concat("context", F.when(F.col("target").isNull(), "").otherwise(F.concat("target", F.lit(CLOSE))))
    read = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("formatted"),
        F.array_sort(F.collect_list(F.struct("example", "target"))).alias("targets"))
    turns = read_turns(F.col("formatted"))
    read = read.select(
        "conv_id", "formatted", turns.alias("turns"),
        F.array_join(F.transform("targets", lambda t: unescaped(t["target"])), "").alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
