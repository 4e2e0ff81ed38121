"""Formatting conversations as training text, with SQL expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that common chat templates give a meaning: this one's own marks, end of
# text, sentence marks, and instruction and system brackets.
CONTROL = r"(<|\[)(\\*)(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPED = CONTROL.replace(r"(\\*)", r"\\(\\*)")


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets a backslash after its bracket.

    One that already has backslashes there gets one more, so ``unescape`` gives
    back every text exactly.
    """
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_chats(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are put in
    order (equal or null numbers by role and text), and neighbours of one role
    form a single turn whose parts keep a mark between them.  Null texts and roles
    are empty; a null ``conv_id`` is a conversation like any other.

    Returns ``conv_id``, ``formatted``, and ``segments``: the same text in parts,
    of which those with ``learn`` set are the texts under the loss mask.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice(F.col("turns.role"), 1, F.size("turns") - 1))

    def parts(turn: Column, last: Column) -> Column:
        head = F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))
        lead = F.when(last.isNull(), head).when(last == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(CLOSE + "\n"), head))
        return F.array(F.struct(lead.alias("text"), F.lit(False).alias("learn")),
                       F.struct(turn["text"].alias("text"), (turn["role"] == learn).alias("learn")))

    end = F.array(F.struct(F.lit(CLOSE + "\n").alias("text"), F.lit(False).alias("learn")))
    segments = F.concat(F.flatten(F.zip_with("turns", before, parts)), end)
    return chats.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.url_decode(F.substring_index(F.substring(block, len(OPEN) + 1, 2**31 - 1), "\n", 1))
        texts = F.split(F.regexp_replace(block, r"\A[^\n]*\n", ""), r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, read back from their text.

    ``turns_sha256`` covers role, newline, text and newline of every turn,
    ``loss_sha256`` the unescaped text under the loss mask.
    """
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       "formatted_chars")
