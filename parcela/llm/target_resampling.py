"""Importance resampling towards a target: draw the documents that look most like a set of target texts.

A document's features are its runs of consecutive words, hashed into buckets.
A bucket gains by how much more often the target has it than the corpus.  A
document weighs the mean gain of its features; Gumbel noise hashed from its key
turns the highest sums of weight and noise into a draw without replacement.

Texts are cut and counted by Arrow kernels: words become indices into the
batch's dictionary, shifted indices form longer runs, and only distinct runs are
hashed.  Tasks send counts of buckets, never texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcela.llm.store import stored
from parcela.llm.words import slices

#: Everything but digits, letters and characters beyond ASCII parts words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to ``longest`` words, and the number of words of each text."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BREAKS)
    words, owners = pc.list_flatten(parts), pc.list_parent_indices(parts)
    full = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(full).dictionary_encode()
    owners = owners.filter(full).to_numpy()
    names = words_of = [w.encode() for w in coded.dictionary.to_pylist()]
    runs = first = np.asarray(coded.indices, np.int64)
    inside = np.arange(len(first))
    found, of = [], []
    for width in range(1, longest + 1):
        if width > 1:
            # A run is the one that is a word shorter and the word after it; each distinct pair is named once.
            inside = np.flatnonzero(owners[: max(len(first) - width + 1, 0)] == owners[width - 1 :])
            pairs, place = np.unique(runs[inside] * len(words_of) + first[inside + width - 1], return_inverse=True)
            names = [names[p // len(words_of)] + b" " + words_of[p % len(words_of)] for p in pairs.tolist()]
            runs = np.full(len(first), -1)
            runs[inside] = place
        hashed = np.fromiter((zlib.crc32(n) % buckets for n in names), np.int64, len(names))
        found.append(hashed[runs[inside]])
        of.append(owners[inside])
    return np.concatenate(found), np.concatenate(of), np.bincount(owners, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000, text: str = "text") -> DataFrame:
    """bucket and n: how many features of all texts fall into each bucket that has any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(_features(batch["text"], longest, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counted = texts.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down.

    Both tables are results of ``bucket_counts``; one number per bucket comes to the driver.
    """
    counts = []
    for table in (corpus, target):
        counts.append(np.zeros(buckets))
        for row in table.collect():
            counts[-1][row["bucket"]] = row["n"]
    s, t = counts
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray, longest: int, key: str, text: str) -> DataFrame:
    """id, n_features, n_words and weight of each row."""
    kind = docs.schema[key].dataType
    names = ["id", "n_features", "n_words", "weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, of, words = _features(batch["text"], longest, len(gains))
            n = np.bincount(of, minlength=batch.num_rows)
            if longest > 1:
                found = found[np.argsort(of, kind="stable")]
            total = np.zeros(batch.num_rows, np.int64)
            some = n > 0
            if some.any():
                total[some] = np.add.reduceat(gains[found], (np.cumsum(n) - n)[some])
            columns = [batch["id"], pa.array(n), pa.array(words), pa.array(total // np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(weigh, f"id {kind.simpleString()}, n_features long, n_words long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """key, n_features, weight, score and rank of every row; ``rank`` counts the drawn rows from 1, others have NULL.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, those with the highest scores; ties go to the smaller key.  NULL and
    empty texts have no features and weigh 0.  A NULL key is hashed like an
    empty one and comes first among equal scores; rows with equal keys and
    texts tie, and either may be drawn.  Without target texts every feature
    gains by its rarity alone.  Other columns are ignored; an empty table stays
    empty.
    """
    corpus = bucket_counts(docs, longest, buckets, text)
    gains = bucket_gains(corpus, bucket_counts(target, longest, buckets, text), buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(_weighed(docs, gains, longest, key, text).withColumn("score", F.col("weight") + noise))

    able = F.col("n_words") >= min_words
    # Scores are whole numbers between limits that the logarithms set: some 100,000 rows at most, however many documents.
    steps = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    steps = steps.select(F.col("score").alias("__score"), higher.alias("__higher"), drawn.alias("__drawn")).where("__higher < __drawn")
    near = scored.join(F.broadcast(stored(steps)), able & (F.col("score") == F.col("__score")), "left")
    # Only rows whose score is high enough are put in order, those of one score at a time.
    place = F.col("__higher") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = near.where(F.col("__higher").isNotNull()).withColumn("rank", place)
    rest = near.where(F.col("__higher").isNull()).withColumn("rank", F.lit(None).cast("long"))
    rank = F.when(F.col("rank") <= F.col("__drawn"), F.col("rank")).cast("long")
    return ranked.unionByName(rest).select(F.col("id").alias(key), "n_features", "weight", "score", rank.alias("rank"))
