"""Passages in which a sequence of words repeats back to back, such as a looping sentence.

A run is a longest stretch of words with one period.  Every run starts a Lyndon
word of its period's length under an order of the words or under its reverse,
and these words fall out of the first phase of a suffix sort that groups
suffixes by them.  From each such root the run is extended both ways.

Only stretches in which every three words recur twice more in the same text are
sorted.  All words of a run that has four periods and six words do, so no run
is lost, and most text is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.words import mix, powers, slices

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_PERIODS = 6, 4

_BASE = 0x9E3779B97F4A7C15


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each letter.

    Letters are dense numbers from 1; a 0, the end, stands before every
    sequence and after the last.  Suffixes start in groups by letter.  From the
    highest group down, each suffix hands the group's word to the nearest
    earlier suffix of a lower group, which moves up to the group of the longer
    word.  The word that a suffix has when its group's turn comes is final.
    """
    top = int(letters.max())
    order = np.argsort(letters, kind="stable")
    cuts = np.searchsorted(letters[order], np.arange(top + 2)).tolist()
    members = [order[a:b].tolist() for a, b in zip(cuts, cuts[1:])]
    width, lower, higher = [1] * (top + 1), list(range(-1, top)), list(range(1, top + 2))
    group, left, done = letters.tolist(), [0] * len(letters), bytearray(len(letters))
    out = np.zeros(len(letters), np.int64)
    now = top
    while now:
        own = [i for i in members[now] if group[i] == now]
        out[own] = width[now]
        takers: list[list[int]] = []
        for i in own:
            p = i - 1
            while done[p]:
                q = left[p]
                if done[q]:
                    left[p] = left[q]
                p = q
            left[i], done[i] = p, 1
            if takers and takers[-1][0] == p:
                takers[-1][1] += 1
            elif group[p]:
                takers.append([p, 1])
        moved: dict[tuple[int, int], list[int]] = {}
        for p, times in takers:
            moved.setdefault((group[p], times), []).append(p)
        # The more often the word follows, the higher: each new group goes right above its old one.
        for old, times in sorted(moved, reverse=True):
            new, above = len(width), higher[old]
            width.append(width[old] + times * width[now])
            members.append(moved[old, times])
            lower.append(old)
            higher.append(above)
            higher[old] = lower[above] = new
            for p in moved[old, times]:
                group[p] = new
        now = lower[now]
    return out


def _reach(sums: np.ndarray, start: np.ndarray, period: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many letters from ``start`` on, or back from it, equal those a period later; searched by hashes of stretches."""
    factor = powers(int(period.max(initial=0)) + 1, _BASE)[period]
    low, high = np.zeros_like(limit), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        a, b = (start, start + middle) if step > 0 else (start - middle, start)
        same = (sums[b] - sums[a]) * factor == sums[b + period] - sums[a + period]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def find_runs(letters: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """start, end and period of all runs, as rows; ``ends`` are the places of the 0s around the sequences."""
    values = mix(letters.astype(np.uint64)) * powers(len(letters), _BASE)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    found = []
    for order in (letters, np.where(letters > 0, letters.max() + 1 - letters, 0)):
        period = lyndon_lengths(order)
        root = np.flatnonzero(period)
        period = period[root]
        after = np.searchsorted(ends, root)
        fits = root + (MIN_PERIODS - 1) * period <= ends[after]
        root, period, after = root[fits], period[fits], after[fits]
        # The first root of a run is followed by at least two equal ones.
        limit = (MIN_PERIODS - 2) * period
        again = _equal(sums, root, period, limit)
        root, period, after = root[again], period[again], after[again]
        right = root + period + _reach(sums, root, period, ends[after] - root - period, 1)
        start = root - _reach(sums, root, period, root - ends[after - 1] - 1, -1)
        found.append(np.stack((start, right, period), 1))
    runs = np.unique(np.concatenate(found), axis=0)
    length = runs[:, 1] - runs[:, 0]
    return runs[length >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]


def _equal(sums: np.ndarray, start: np.ndarray, period: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether ``size`` letters from ``start`` on equal those a period later, by their hashes."""
    factor = powers(int(period.max(initial=0)) + 1, _BASE)[period]
    return (sums[start + size] - sums[start]) * factor == sums[start + size + period] - sums[start + period]


def _candidates(words: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of the stretches whose every three words occur three times in their text."""
    n = max(len(words) - 2, 0)
    first = np.flatnonzero(owners[:n] == owners[2 : n + 2])
    # Equal hashes of different words only add stretches.
    hashes = mix(mix(mix(owners[first], 1) + words[first].view(np.uint64), 2) + words[first + 1].view(np.uint64), 3) + words[first + 2].view(np.uint64)
    _, place, times = np.unique(mix(hashes), return_inverse=True, return_counts=True)
    often = np.zeros(len(words) + 1, bool)
    often[first[times[place] >= MIN_PERIODS - 1]] = True
    edges = np.flatnonzero(np.diff(often, prepend=False))
    start, size = edges[::2], edges[1::2] - edges[::2] + 2
    # Stretches of two texts never touch: the last two words of a text start no three.
    return start[size >= MIN_WORDS], size[size >= MIN_WORDS]


def text_runs(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """start, end and period of the runs of all texts; ``words`` are numbers, ``owners`` the text of each."""
    start, size = _candidates(words, owners.astype(np.uint64))
    if not len(start):
        return np.zeros((0, 3), np.int64)
    ends = np.concatenate(([0], np.cumsum(size + 1)))
    inside = np.ones(int(ends[-1]) + 1, bool)
    inside[ends] = False
    shift = np.repeat(start - ends[:-1] - 1, size)
    letters = np.zeros(len(inside), np.int64)
    letters[inside] = np.unique(words[np.flatnonzero(inside) + shift], return_inverse=True)[1] + 1
    runs = find_runs(letters, ends)
    runs[:, :2] += (start - ends[:-1] - 1)[np.searchsorted(ends, runs[:, 0]) - 1][:, None]
    return runs


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _described(texts: pa.Array) -> list[pa.Array]:
    """n_words, runs, strongest and collapsed of each text."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, owners = pc.list_flatten(parts), pc.list_parent_indices(parts)
    full = pc.greater(pc.binary_length(words), 0)
    words, owners = words.filter(full), owners.filter(full).to_numpy()
    first = np.searchsorted(owners, np.arange(len(texts) + 1))
    runs = text_runs(np.asarray(words.dictionary_encode().indices, np.int64), owners)
    of = owners[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)

    # Words after a run's first period are left out, whichever run they are in.
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    stay = np.cumsum(depth)[:-1] == 0
    kept = np.concatenate(([0], np.cumsum(stay)))[first]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words.filter(pa.array(stay))), " ")

    shown = [runs[:, 0] - first[of], runs[:, 1] - runs[:, 0], runs[:, 2]]
    order = np.lexsort((shown[2], shown[0], of))
    shown, cuts = [c[order] for c in shown], np.searchsorted(of[order], np.arange(len(texts) + 1))
    listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in shown], fields=list(_RUN)))
    strongest: list[dict | None] = [None] * len(texts)
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        own = [tuple(int(c[k]) for c in shown) for k in range(cuts[i], cuts[i + 1])]
        start, length, period = max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
        strongest[i] = {"start": start, "length": length, "period": period}
    return [pa.array(np.diff(first)), listed, pa.array(strongest, _RUN), collapsed]


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_words, runs, strongest and collapsed of every row.

    Words are runs of characters other than ASCII white space, numbered from 0.
    ``runs`` lists start, length and period by start, then period.
    ``strongest`` has most periods; ties go to the earlier start, then the
    shorter period; it is NULL without runs.  ``collapsed`` has the words that
    are in no run after its first period, joined by single spaces.  NULL and
    empty texts have no words.  Rows are read one by one, repeated or not, and
    other columns are ignored; an empty table stays empty.  A text is held
    whole in one task.
    """
    names = ["id", "n_words", "runs", "strongest", "collapsed"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["id"], *_described(batch["text"])], names=names)

    run = "struct<start: long, length: long, period: long>"
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(describe, f"id {kind}, n_words long, runs array<{run}>, strongest {run}, collapsed string")
    return found.withColumnRenamed("id", key)
