"""Removal of long repeated passages by blockwise suffix sorting.

Every 200-byte string of a text is assigned to a suffix bucket by the smallest
hash among its short substrings, so equal strings share a bucket wherever they
stand.  Strings that start side by side mostly share one too and travel as one
segment.  Segments that occur twice are repeated throughout and settle by
counting.  Only buckets with differing segments need their suffixes sorted, one
block of buckets at a time: by their first bytes, long ties by the ranks of a
difference-cover sample that was sorted beforehand.  A bucket too large for one
block, such as that of a line which many texts hold in different surroundings,
is not sorted: each of its strings is a segment of its own and settles by
counting, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.bitmap import hash_bitmap, in_bitmap, rows_in_bitmap
from parcela.llm.store import stored
from parcela.llm.words import Texts, mix, slices

MIN_BYTES = 200
GRAM = 48
#: Text bytes sorted at once.
BLOCK_BYTES = 2 << 20
#: Differing text of one bucket that is still sorted; with a block's other buckets, its ranks must fit into 24 bits.
BUCKET_BYTES = 8 << 20
RANKS = 1 << 24

#: Any two residues modulo 6 reach this cover by one common step of at most 5.
PERIOD, COVER = 6, (0, 1, 3)
_STEP = [[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER) for b in range(PERIOD)] for a in range(PERIOD)]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest 32-bit value in each window."""
    n = len(values) - width + 1
    keyed = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    keyed[: len(values)] = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    blocks = keyed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _segments(docs: DataFrame, size: int, wanted: np.ndarray | None = None, single: bool = False) -> DataFrame:
    """doc, bucket, body, at, n: runs of ``n`` strings from byte ``at`` on that share a bucket, and their text's hash.

    With a bitmap of buckets, only those.  ``single`` gives every string by itself.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch["text"])
            total = len(texts.data)
            if total < size:
                continue
            sums = texts.sums()
            grams = np.arange(total - GRAM + 1)
            hashes = texts.hashes(sums, grams, grams + GRAM)
            anchor = _sliding_argmin(hashes, size - GRAM + 1)
            at = np.arange(len(anchor))
            owner = np.repeat(np.arange(texts.count), np.diff(texts.offsets))[: len(anchor)]
            inside = at + size <= texts.offsets[1:][owner]
            at, anchor, owner = at[inside], anchor[inside], owner[inside]
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            if not single:
                new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(at)))
            # The smallest hashes are alike in their first bits; mixed again, they spread.
            bucket = mix(hashes[anchor[first]])
            if wanted is not None:
                some = in_bitmap(wanted, bucket)
                first, n, bucket = first[some], n[some], bucket[some]
            start, owner = at[first], owner[first]
            body = texts.hashes(sums, start, start + n + size - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc"].take(pa.array(owner)),
                    pa.array(bucket.view(np.int64)),
                    pa.array(body.view(np.int64)),
                    pa.array((start - texts.offsets[owner]).astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                ],
                names=["doc", "bucket", "body", "at", "n"],
            )

    return docs.mapInArrow(cut, "doc long, bucket long, body long, at int, n int")


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)


def repeated_starts(data: np.ndarray, starts: np.ndarray, size: int = MIN_BYTES) -> np.ndarray:
    """Whether the ``size``-byte string at each start also stands at another of the starts.

    The suffixes are put in order by difference-cover merging: those of one
    residue are sorted by a few bytes and a sample rank, and each finds its
    place among the others by the common step into the cover.  Equal strings
    are then neighbours.
    """
    n = len(data)
    padded = np.zeros(n + 2 * PERIOD, np.uint64)
    padded[:n] = data
    lead = np.zeros(n + PERIOD, np.uint64)
    for k in range(PERIOD):
        lead = (lead << np.uint64(8)) | padded[k : k + n + PERIOD]

    sample = np.arange(n)
    sample = sample[np.isin(sample % PERIOD, COVER)]
    if len(sample) >= RANKS:
        raise ValueError(f"{n} bytes are too many to sort at once")
    rank = np.zeros(n + PERIOD, np.uint64)
    rank[sample] = _dense(lead[sample])
    length = PERIOD
    while length < size:
        later = np.where(sample + length < n, rank[np.minimum(sample + length, n)], np.uint64(0))
        rank[sample] = _dense((rank[sample] << np.uint64(32)) | later)
        length *= 2

    classes = [np.flatnonzero(starts % PERIOD == r) for r in range(PERIOD)]

    def keys(r: int, step: int) -> np.ndarray:
        at = starts[classes[r]]
        return ((lead[at] >> np.uint64(8 * (PERIOD - step))) << np.uint64(24)) | rank[at + step]

    place = np.zeros(len(starts), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            step = _STEP[a][b]
            place[classes[a]] += np.searchsorted(np.sort(keys(b, step)), keys(a, step))
    order = np.argsort(place, kind="stable")
    left, right = starts[order[:-1]], starts[order[1:]]
    same = np.arange(len(left))
    for k in [*range(0, size - PERIOD, PERIOD), size - PERIOD]:
        same = same[lead[left[same] + k] == lead[right[same] + k]]
    found = np.zeros(len(starts), bool)
    found[order[same]] = found[order[same + 1]] = True
    return found


def _sort_blocks(segments: DataFrame, size: int) -> DataFrame:
    """doc, start, end: repeated bytes of segments (bucket, doc, at, n, text), one block of whole buckets at a time."""

    def ranges(block: pa.Table) -> pa.RecordBatch:
        texts = Texts(block["text"].combine_chunks())
        n = block["n"].to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(n)), n)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        hit = repeated_starts(texts.data, texts.offsets[owner] + inner, size)
        before = np.concatenate(([False], hit[:-1] & (owner[1:] == owner[:-1])))
        after = np.concatenate((hit[1:] & (owner[1:] == owner[:-1]), [False]))
        first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
        at = block["at"].to_numpy().astype(np.int64)
        doc = block["doc"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[owner[first]]), pa.array(at[owner[first]] + inner[first]), pa.array(at[owner[last]] + inner[last] + size)],
            names=["doc", "start", "end"],
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in slices(batches, BLOCK_BYTES // 4):
            held.append(batch)
            if sum(b["text"].nbytes for b in held) < BLOCK_BYTES:
                continue
            table = pa.Table.from_batches(held)
            buckets = table["bucket"].to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1]))
            if whole:
                yield ranges(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
        if held:
            yield ranges(pa.Table.from_batches(held))

    dealt = segments.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(sort, "doc long, start long, end long")


def _settled(segments: DataFrame, twice: DataFrame, size: int) -> DataFrame:
    """doc, start, end: the bytes of those segments whose bucket and body are in ``twice``."""
    return segments.join(twice, ["bucket", "body"], "left_semi").select(
        "doc", F.col("at").cast("long").alias("start"), (F.col("at") + F.col("n") + F.lit(size - 1)).cast("long").alias("end")
    )


def repeated_ranges(docs: DataFrame, size: int = MIN_BYTES) -> DataFrame:
    """doc, start, end: byte ranges of ``docs`` (doc, text as binary) covered by strings that also start elsewhere.

    Ranges may overlap.
    """
    often = stored(_segments(docs, size).groupBy("bucket").count().where("count > 1").select("bucket"))
    segments = stored(_segments(docs, size, hash_bitmap(often, "bucket")))
    bodies = stored(
        segments.groupBy("bucket", "body").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "at", "n")).alias("one"))
    )
    found = _settled(segments, bodies.where("copies > 1").select("bucket", "body"), size)
    length = F.col("one.n") + F.lit(size - 1)
    mixed = bodies.groupBy("bucket").agg(F.count("*").alias("kinds"), F.sum(length).alias("bytes")).where("kinds > 1")
    mixed = mixed.select("bucket", (F.col("bytes") > BUCKET_BYTES).alias("large"))
    open_ = stored(bodies.join(mixed, "bucket").select("bucket", "large", "one.*"))
    large, sortable = open_.where("large"), open_.where("not large")
    if not large.isEmpty():
        holders = rows_in_bitmap(docs, "doc", hash_bitmap(large, "doc"))
        strings = stored(_segments(holders, size, hash_bitmap(large, "bucket"), single=True))
        twice = strings.groupBy("bucket", "body").count().where("count > 1").select("bucket", "body")
        found = found.unionByName(_settled(strings, twice, size))
    part = F.substring("text", F.col("at") + 1, F.col("n") + F.lit(size - 1))
    sources = rows_in_bitmap(docs, "doc", hash_bitmap(sortable, "doc"))
    texts = sortable.join(sources, "doc").select("bucket", "doc", "at", "n", part.alias("text"))
    return found.unionByName(_sort_blocks(texts, size))


def remove_repeats(docs: DataFrame, size: int = MIN_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_bytes, spans (start, end) and kept: each text without the bytes that repeated strings cover.

    A byte goes when a string of ``size`` UTF-8 bytes around it also starts
    anywhere else, in the same text or another, overlaps included.  Strings are
    judged on the input and never cross texts.  Spans are maximal; ``kept`` is
    binary, as a cut may split a character.  NULL counts as empty; texts
    shorter than ``size`` stay whole.  Repeated rows are copies of each other.
    Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    read = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("doc"), body.alias("text"))
    ranges = repeated_ranges(read.select("doc", "text"), size)
    merged = stored(ranges.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("ranges")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for whole, found in zip(batch["text"], batch["ranges"]):
                own, rest, at = [], [], 0
                data = whole.as_py()
                for start, end in sorted((r["start"], r["end"]) for r in found.as_py() or ()):
                    if own and start <= own[-1]["end"]:
                        own[-1]["end"] = max(end, own[-1]["end"])
                    else:
                        own.append({"start": start, "end": end})
                for span in own:
                    rest.append(data[at : span["start"]])
                    at = span["end"]
                spans.append(own)
                kept.append(b"".join([*rest, data[at:]]))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pc.binary_length(batch["text"]).cast(pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                names=["key", "n_bytes", "spans", "kept"],
            )

    kind = read.schema["key"].dataType.simpleString()
    touched = hash_bitmap(merged, "doc")
    joined = rows_in_bitmap(read, "doc", touched).join(merged, "doc", "left").select("key", "text", "ranges")
    whole = rows_in_bitmap(read, "doc", touched, inside=False).select("key", "text", F.lit(None).cast(merged.schema["ranges"].dataType).alias("ranges"))
    joined = joined.unionByName(whole)
    schema = f"key {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return joined.mapInArrow(strip, schema).withColumnRenamed("key", key)
