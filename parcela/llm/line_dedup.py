"""Removal of lines that repeat an earlier line, up to one changed, missing or added word.

Equal lines meet by their hash.  Two long lines one word apart share their
first or their second half, which tells the lines that may have a near copy.
For these, every variant with one word deleted becomes a hashed key; near
copies meet at a common variant, their distance is verified, and the earliest
line is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.bitmap import hash_bitmap, in_bitmap, rows_in_bitmap
from parcela.llm.store import stored
from parcela.llm.words import Texts, mix, powers, slices

#: Shorter lines only count as repeated when they are equal.
MIN_NEAR_WORDS = 8
_BASE = 0xD6E8FEB86659FD93


class _Lines:
    """Lines with a word, and hashes of their word sequences in which any word can be left out."""

    def __init__(self, column: pa.Array):
        texts = Texts(column)
        words, word_ends = texts.words()
        self.starts, self.ends = texts.runs(texts.data != 10)
        self.first, self.last = np.searchsorted(words, self.starts), np.searchsorted(words, self.ends)
        wordy = self.last > self.first
        self.starts, self.ends, self.first, self.last = (x[wordy] for x in (self.starts, self.ends, self.first, self.last))
        self.owners = texts.owners(self.starts)
        breaks = np.concatenate(([0], np.cumsum(texts.data == 10)))
        self.numbers = breaks[self.starts] - breaks[texts.offsets[self.owners]]
        self.texts = texts
        values = texts.hashes(texts.sums(), words, word_ends)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(len(values), _BASE), dtype=np.uint64)))

    def part(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words from first up to last, wherever they stand."""
        return (self.sums[last] - self.sums[first]) * powers(len(self.sums), pow(_BASE, -1, 1 << 64))[first]

    def hashes(self) -> np.ndarray:
        return mix(self.part(self.first, self.last), 1)

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Line index and hash of each line's halves, cut so that a line with one word more or less has equal ones."""
        long = np.flatnonzero(self.last - self.first >= MIN_NEAR_WORDS)
        lines, keys = [], []
        for less in (0, 1):
            n = (self.last - self.first)[long] - less
            front, back = n // 2, n - n // 2
            lines += [long, long]
            keys += [mix(self.part(self.first[long], self.first[long] + front), 2) + front.astype(np.uint64),
                     mix(self.part(self.last[long] - back, self.last[long]), 3) + back.astype(np.uint64)]
        return np.concatenate(lines), np.concatenate(keys)

    def variants(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each line and each of its words: the line, the word's index, and the hash of the line without it."""
        n = (self.last - self.first)[lines]
        line = np.repeat(lines, n)
        word = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
        at = self.first[line] + word
        front = self.part(self.first[line], at)
        back = self.part(at + 1, self.last[line]) * powers(int(n.max(initial=0)) + 1, _BASE)[word]
        return line, word, front + back


def _read_lines(docs: DataFrame) -> DataFrame:
    """doc, line, hash, halves of every line with a word."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _Lines(batch["text"])
            of, keys = lines.halves()
            order = np.argsort(of, kind="stable")
            cuts = np.searchsorted(of[order], np.arange(len(lines.starts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc"].take(pa.array(lines.owners)),
                    pa.array(lines.numbers.astype(np.int32)),
                    pa.array(lines.hashes().view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys[order].view(np.int64))),
                ],
                names=["doc", "line", "hash", "halves"],
            )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(read, f"doc {kind}, line int, hash long, halves array<long>")


def _variants(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """hash, key, whole, text: variants of the lines in a bitmap.

    A changed word leaves equal variants at the same word, so one kind of key
    holds its index.  An added word leaves the other line as it is: the other
    kind of key is the plain sequence, and ``whole`` marks undeleted lines.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _Lines(batch["text"])
            hashes = lines.hashes()
            _, once = np.unique(hashes, return_index=True)
            long = (lines.last - lines.first)[once] >= MIN_NEAR_WORDS
            once = once[long & in_bitmap(wanted, hashes[once])]
            line, word, rest = lines.variants(once)
            own = np.concatenate((once, line, line))
            keys = np.concatenate((mix(lines.part(lines.first[once], lines.last[once]), 4), mix(rest, 4), mix(mix(rest, 5) + word.astype(np.uint64), 6)))
            whole = np.arange(len(own)) < len(once)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[own].view(np.int64)), pa.array(keys.view(np.int64)), pa.array(whole)], names=["hash", "key", "whole"]
            )

    return docs.select("text").mapInArrow(emit, "hash long, key long, whole boolean")


def within_one_word(a: list[str], b: list[str]) -> bool:
    """Whether one changed, missing or added word turns one line into the other."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    rest_a, rest_b = a[same + (len(a) >= len(b)) :], b[same + (len(b) >= len(a)) :]
    return rest_a == rest_b


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc and line of every line of ``docs`` (doc, text as binary) that repeats an earlier one."""
    lines = _read_lines(docs)
    place = F.struct("doc", "line")
    distinct = stored(lines.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.max("halves").alias("halves")))
    halves = distinct.select("hash", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    likely = stored(halves.join(shared, "half", "left_semi").select("hash").distinct())

    known = stored(likely.join(distinct.select("hash", "first"), "hash"))
    variants = stored(_variants(docs, hash_bitmap(likely, "hash")))
    # Most variants stand for one line only. These go before the others learn where their lines stand.
    lines_of = variants.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
    variants = variants.join(lines_of.where("low < high").select("key"), "key", "left_semi")
    variants = stored(variants.distinct().join(known, "hash"))
    entry = F.struct("first", "hash")
    earliest = variants.groupBy("key").agg(
        F.min(F.when(F.col("whole"), entry)).alias("whole_line"), F.min(F.when(~F.col("whole"), entry)).alias("cut_line"), F.count("*").alias("n")
    ).where("n > 1")
    # A cut line matches whole ones at plain keys and cut ones at keys with the word's index; two cut
    # lines at a plain key may be two words apart, which the check below finds.
    met = variants.join(earliest, "key").select("hash", "first", F.explode(F.array("whole_line", "cut_line")).alias("other"))
    pairs = met.where(F.col("other.first") < F.col("first")).select("hash", F.col("other.hash").alias("earlier"), F.col("other.first").alias("first")).distinct()
    near = stored(_verified(stored(pairs), docs, known))
    cutoff = distinct.join(near.groupBy("hash").agg(F.min("first").alias("near")), "hash", "left").where("copies > 1 or near is not null")
    cutoff = cutoff.select("hash", F.least("first", "near").alias("kept"))
    return lines.select("doc", "line", "hash").join(cutoff, "hash").where(F.col("kept") < place).select("doc", "line")


def _verified(pairs: DataFrame, docs: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs whose lines are one word apart, checked on the lines' texts."""
    hashes = pairs.select("hash").union(pairs.select("earlier")).distinct()
    places = known.join(hashes, "hash", "left_semi").select("hash", "first.*")
    wanted = stored(places.groupBy("doc").agg(F.collect_list(F.struct("line", "hash")).alias("wanted")).withColumn("at", F.xxhash64("doc")))
    sources = rows_in_bitmap(docs.withColumn("at", F.xxhash64("doc")), "at", hash_bitmap(wanted, "at")).drop("at")
    texts = sources.join(wanted, "doc")
    rows = F.split(F.col("text").cast("string"), "\n", -1)
    cut = texts.select(F.inline(F.transform("wanted", lambda w: F.struct(w["hash"].alias("hash"), F.get(rows, w["line"]).alias("words")))))
    cut = cut.dropDuplicates(["hash"])
    both = pairs.join(cut, "hash").join(cut.withColumnsRenamed({"hash": "earlier", "words": "others"}), "earlier")

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            split = lambda line: line.encode().split()
            good = [within_one_word(split(a), split(b)) for a, b in zip(frame["words"], frame["others"])]
            yield frame.loc[good, ["hash", "first"]]

    kind = pairs.schema["first"].dataType.simpleString()
    return both.select("hash", "words", "others", F.to_json("first").alias("first")).mapInPandas(check, "hash long, first string").select(
        "hash", F.from_json("first", kind).alias("first")
    )


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, text without repeated lines, n_lines and n_dropped for every row.

    Lines are cut at line breaks and compared by their words; lines without a
    word always stay.  The earliest line by key (NULL first) and place is
    kept.  Rows with equal key and text count as one document.  A NULL text
    stays NULL with 0 lines.  Other columns are ignored.
    """
    read = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("doc"), F.col(text).alias("text"))
    found = repeated_lines(read.select("doc", F.col("text").cast("binary").alias("text")))
    gone = found.groupBy("doc").agg(F.collect_set("line").alias("gone"))
    rows = F.split("text", "\n", -1)
    none = F.expr("cast(array() as array<int>)")
    cleaned = read.join(gone, "doc", "left").withColumn("gone", F.coalesce("gone", none))
    left = F.filter(rows, lambda _, i: ~F.array_contains("gone", i))
    return cleaned.select(
        F.col("doc.key").alias(key),
        F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size(rows), F.lit(0)).cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_dropped"),
    )
