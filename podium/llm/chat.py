"""Chat formatting: conversations as one training text with a loss mask, and back.

A formatted conversation is a row of blocks, one for each run of turns by the
same role:

    <s>role[INST]first text[/INST][INST]next text[/INST]</s>

The four marks are control strings. Where a role or a text contains one itself,
a backslash goes in after its first character (and one more where backslashes
stand there already), so marks in texts never read as marks and `parse_chats`
restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, BLOCK_END, TURN, TURN_END = "<s>", "</s>", "[INST]", "[/INST]"
_MARK = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """text with its own control strings made harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, r"$1$2$3")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, segments.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by turn, then role, then text; repeated rows all count. NULL
    text, role and turn read as empty, empty and first; a NULL conv_id is a
    conversation of its own. An empty table gives an empty result.

    `segments` cuts `formatted` into pieces, in order, each with a flag: true
    for the texts of `trained_role`, on which the loss is taken, and false for
    everything else, marks included.
    """
    row = F.struct(F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("t"))

    # Where a run of turns with the same role begins, and the turns of each run.
    begins = F.filter(F.sequence(F.lit(0), F.size("t") - 1), lambda i: (i == 0) | (
        F.get("t", i)["role"] != F.get("t", F.greatest(i - 1, F.lit(0)))["role"]))
    chats = chats.withColumn("b", begins)
    chats = chats.withColumn("runs", F.transform("b", lambda begin, k: F.slice(
        "t", begin + 1, F.coalesce(F.get("b", k + 1), F.size("t")) - begin)))

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def block(run: Column) -> Column:
        role = F.get(run, F.lit(0))["role"]
        texts = F.flatten(F.transform(run, lambda t: F.array(
            piece(F.lit(TURN), F.lit(False)),
            piece(escape(t["text"]), role == trained_role),
            piece(F.lit(TURN_END), F.lit(False)))))
        return F.concat(F.array(piece(F.concat(F.lit(BLOCK), escape(role)), F.lit(False))), texts,
                        F.array(piece(F.lit(BLOCK_END), F.lit(False))))

    chats = chats.select("conv_id", F.flatten(F.transform("runs", block)).alias("segments"))
    return chats.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                        "segments")


def parse_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds turns, an array of role and text."""
    blocks = F.split("formatted", BLOCK)

    def turns(block: Column) -> Column:
        pieces = F.split(block, r"\[INST\]")
        return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda text: F.struct(
            unescape(F.get(pieces, F.lit(0))).alias("role"),
            unescape(F.regexp_extract(text, r"(?s)^(.*?)\[/INST\]", 1)).alias("text")))

    return chats.withColumn("turns", F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns)))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what came back.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line
    feed of every turn), loss_chars and loss_sha256 (over the unescaped text
    under the loss mask) and formatted_chars, so that two corpora, or two
    versions of the template, can be compared without moving their texts.
    """
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"]))
    return parse_chats(format_chats(turns)).withColumn("loss", F.array_join(trained, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
