"""Benchmark decontamination by greedy string tiling.

Five-word seeds that a document shares with a benchmark item are found by
rolling hashes and an equi-join.  Neighbouring seeds on one diagonal make a
match; the longest match whose words are still free becomes a tile, again and
again.  The share of an item's words under tiles does not depend on their
order, so reordered passages count as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.bitmap import hash_bitmap, in_bitmap
from parcela.llm.store import stored
from parcela.llm.words import Texts, mix, slices, windows

SEED_WORDS = 5
#: A document is contaminated by an item when tiles cover at least this share of the item's words.
MIN_COVERAGE = 0.5


def _seeds(table: DataFrame, key: str, text: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """id, seed, at, words: the rolling hash of every five words of a text, the place, and the text's words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch["text"])
            starts, ends = texts.words()
            sums, owners = texts.sums(lower=True), texts.owners(starts)
            seeds, first = windows(texts.hashes(sums, starts, ends), owners, SEED_WORDS)
            # Texts under one key must not share places: each text's hash moves its own far away.
            whole = mix(texts.hashes(sums, texts.offsets[:-1], texts.offsets[1:])) >> np.uint64(33)
            counts = np.bincount(owners, minlength=texts.count)
            begin = np.concatenate(([0], np.cumsum(counts)))
            if bitmap is not None:
                hit = in_bitmap(bitmap, seeds)
                seeds, first = seeds[hit], first[hit]
            own = owners[first]
            at = first - begin[own] + (whole[own].astype(np.int64) << 32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(own)), pa.array(seeds.view(np.int64)), pa.array(at), pa.array(counts[own])],
                names=["id", "seed", "at", "words"],
            )

    read = table.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    return read.mapInArrow(find, f"id {kind}, seed long, at long, words long")


def tile(text_at: np.ndarray, item_at: np.ndarray) -> list[tuple[int, int, int]]:
    """Tiles (place in text, place in item, words) from the places of equal seeds, longest first.

    A match cut short by an earlier tile stays in play with the words left to
    it, while it has at least a seed's length.  Ties go to the earlier place.
    """
    order = np.lexsort((item_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text_at - item_at) != 0) | (np.diff(item_at) != 1)
    begin = np.flatnonzero(new)
    lengths = np.diff(np.append(begin, len(order))) + SEED_WORDS - 1
    open_ = [(int(n), int(text_at[b]), int(item_at[b])) for b, n in zip(begin, lengths)]
    used_text, used_item, tiles = set(), set(), []
    while open_:
        n, a, b = max(open_, key=lambda m: (m[0], -m[1], -m[2]))
        open_.remove((n, a, b))
        free = [a + k not in used_text and b + k not in used_item for k in range(n)]
        if all(free):
            tiles.append((a, b, n))
            used_text.update(range(a, a + n))
            used_item.update(range(b, b + n))
            continue
        k = 0
        while k < n:
            stop = k
            while stop < n and free[stop]:
                stop += 1
            if stop - k >= SEED_WORDS:
                open_.append((stop - k, a + k, b + k))
            k = stop + 1
    return tiles


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """doc_id, item_id, item_words, tiled_words, n_tiles, coverage of every document that holds a benchmark item.

    Words are compared with A-Z in lower case.  Items of fewer than five words
    have no seed and match nothing, as do NULL and empty texts.  Rows under one
    key count together; items under one id too.  Other columns are ignored.
    """
    items = stored(_seeds(benchmark, item, item_text).withColumnsRenamed(
        {"id": "item_id", "at": "item_at", "words": "item_words"}
    ))
    found = _seeds(docs, key, text, hash_bitmap(items, "seed")).drop("words").withColumnRenamed("id", "doc_id")
    hits = found.join(items, "seed").distinct()

    def cover(hits: pd.DataFrame) -> pd.DataFrame:
        tiles = tile(hits["at"].to_numpy(), hits["item_at"].to_numpy())
        words, tiled = int(hits["item_words"].max()), sum(n for _, _, n in tiles)
        first = hits[["doc_id", "item_id"]].head(1)
        return first.assign(item_words=words, tiled_words=tiled, n_tiles=len(tiles), coverage=tiled / words)

    kinds = {f.name: f.dataType.simpleString() for f in hits.schema}
    covered = hits.groupBy("doc_id", "item_id").applyInPandas(
        cover,
        f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, item_words long, tiled_words long, n_tiles long, coverage double",
    )
    return covered.where(F.col("coverage") >= min_coverage)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose key no benchmark item contaminates."""
    leaks = contaminated(docs, benchmark, key=key, **options).select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaks, F.col(key).eqNullSafe(F.col("__leak")), "left_anti")
