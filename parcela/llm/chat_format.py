r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it
are context, and only its text is trained on.  Turns after the last assistant
turn form a last example without a target, so that no turn is lost.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``.  A text that holds
a control string gets a backslash after its ``<|``, and a text's own
``<|\\`` sequences get one more, so unescaping gives back the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Put one more backslash after ``<|`` and any backslashes that follow it, so no control string remains."""
    return F.regexp_replace(text, r"(<\|\\*)", r"$1\\")


def unescape(text: Column) -> Column:
    r"""Undo ``escape``: every ``<|`` of an escaped text is followed by at least one backslash, and loses one."""
    return F.regexp_replace(text, r"(<\|\\*)\\", "$1")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """conv_id, target, formatted, loss_start, loss_end: one row per assistant turn.

    ``target`` counts the turns from 0 in the order of ``turn``, ties by role
    and text, NULL first.  ``formatted`` holds all turns up to the target, and
    the loss covers its code points from ``loss_start`` up to ``loss_end``, not
    included: the escaped reply without marks.  Both are NULL in the example
    that closes a conversation on other turns.  A NULL text counts as empty, a
    NULL role as an empty role, a NULL ``conv_id`` as one conversation;
    repeated rows are turns of their own.  Other columns are ignored.  As every
    example repeats its context, the output grows with the square of a
    conversation's length.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), "\n", " ")
    body = escape(F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", F.struct(F.col("turn"), F.col("role"), F.col("text").alias("raw"),
                                            (F.coalesce("role", F.lit("")) == "assistant").alias("reply"),
                                            F.concat(F.lit(START), escape(role), F.lit("\n")).alias("head"),
                                            body.alias("body")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("all"))
    last = F.size("all") - 1
    targets = F.filter(F.sequence(F.lit(0), last), lambda k: F.get("all", k)["reply"] | (k == last))
    examples = talks.select("conv_id", "all", F.explode(targets).alias("target"))
    piece = lambda t: F.concat(t["head"], t["body"], F.lit(f"{END}\n"))
    shown = examples.select(
        "conv_id",
        "target",
        F.get("all", F.col("target")).alias("goal"),
        F.array_join(F.transform(F.slice("all", F.lit(1), F.col("target") + 1), piece), "").alias("formatted"),
    )
    end = F.length("formatted") - len(END) - 1
    reply = F.col("goal")["reply"]
    return shown.select(
        "conv_id",
        "target",
        "formatted",
        F.when(reply, end - F.length(F.col("goal")["body"])).alias("loss_start"),
        F.when(reply, end).alias("loss_end"),
    )


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), unescaped."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        cut = F.locate("\n", piece)
        return F.struct(
            unescape(F.substring(piece, F.lit(len(START) + 1), cut - len(START) - 1)).alias("role"),
            unescape(F.substring(piece, cut + 1, F.length(piece))).alias("text"),
        )

    return F.transform(pieces, turn)


def chat_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, loss text and size.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of every
    turn), loss_chars and loss_sha256 (all text under the loss mask,
    unescaped, in order), formatted_chars (all examples), n_examples.
    """
    loss = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    seen = examples.select("conv_id", "target", "formatted", F.coalesce(loss, F.lit("")).alias("loss"))
    talks = seen.groupBy("conv_id").agg(
        F.max_by("formatted", "target").alias("longest"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("target", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    talks = talks.withColumn("turns", read_back(F.col("longest")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
