"""Exact duplicates by progressive refinement: length, then beginning, then the whole text.

Rows are grouped by the length of their text and, within a length, by a hash of
its beginning.  Only texts of groups with several rows are hashed in full.
Texts never move: shuffles carry lengths, hashes and keys.  A group's rows are
counted in every task before they meet, and Spark splits a large group where
its rows learn which one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.store import stored

#: Characters of a text that are hashed before the whole is.
HEAD_CHARS = 256
#: 2^23 bits tell which groups go on: at most 131,072 rows to every task, whatever the input.
FILTER_BITS = 23


def one_spaced(text: Column | str) -> Column:
    """The text with every run of ASCII white space as one space; NULL is empty.

    Single spaces, which are most of the matches otherwise, are left as they are.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _shared_groups(beginnings: DataFrame) -> DataFrame:
    """word and bits: a bitmap of the hashes (column __group) that several rows have, in words of 64 bits."""
    shared = beginnings.groupBy("__group").agg(F.count("*").alias("n")).where("n > 1")
    place = F.shiftrightunsigned("__group", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    return shared.groupBy(F.shiftright(place, 6).alias("__word")).agg(F.bit_or(bit).alias("__bits"))


def _refined(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with __keep, the smallest key among equal texts, and __count, the number of their rows."""
    body = one_spaced(F.col(f"`{text}`"))
    group = F.xxhash64(F.octet_length(body), F.substring(body, 1, HEAD_CHARS))
    several = F.broadcast(stored(_shared_groups(docs.select(group.alias("__group")))))

    place = F.shiftrightunsigned("__group", 64 - FILTER_BITS)
    rows = docs.withColumn("__group", group).withColumn("__word", F.shiftright(place, 6)).join(several, "__word", "left")
    marked = F.call_function("shiftrightunsigned", "__bits", place.bitwiseAND(F.lit(63)).cast("int")).bitwiseAND(F.lit(1)) == 1
    rows = rows.withColumn("__whole", F.when(marked, F.sha2(body, 256))).drop("__word", "__bits")

    copies = (
        rows.where(F.col("__whole").isNotNull())
        .groupBy("__group", "__whole")
        .agg(F.min(f"`{key}`").alias("__keep"), F.count("*").alias("__count"))
        .where("__count > 1")
    )
    # The group's hash is part of the join, so rows without a hash of the whole text are spread out too.
    found = rows.join(stored(copies), ["__group", "__whole"], "left").drop("__group", "__whole")
    alone = F.col("__count").isNull()
    return found.withColumns({
        "__keep": F.when(alone, F.col(f"`{key}`")).otherwise(F.col("__keep")),
        "__count": F.coalesce("__count", F.lit(1)).cast("long"),
    })


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with keep_id, group_size and kept; columns that have these names already are replaced.

    Texts are equal if they are identical once every run of ASCII white space
    is one space; NULL is an empty text.  The row with the smallest key stays.
    Rows that share this key all stay, as nothing tells them apart; a NULL key
    is larger than any other.  An empty table stays empty.
    """
    out = {"keep_id": F.col("__keep"), "group_size": F.col("__count"), "kept": F.col(f"`{key}`").eqNullSafe(F.col("__keep"))}
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in out]
    return _refined(docs, key, text).select(*others, *(column.alias(name) for name, column in out.items()))


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, with the columns of ``docs``."""
    stay = _refined(docs, key, text).where(F.col(f"`{key}`").eqNullSafe(F.col("__keep")))
    return stay.select(*(F.col(f"`{c}`") for c in docs.columns))
