"""Words, lines and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

The functions run inside Arrow tasks. A text is never decoded: a word is a run
of bytes that are no ASCII white space, and every substring has a 64-bit hash
that follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit hashes; another seed gives an independent order."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + _STEP) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one piece hold about ``size`` bytes; a longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def powers(n: int, base: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


class Texts:
    """The bytes of a batch's texts end to end; text i is data[offsets[i]:offsets[i + 1]]. NULL counts as empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        self.offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        whole = column.buffers()[2]
        data = np.frombuffer(whole, np.uint8) if whole else np.zeros(0, np.uint8)
        self.data = data[self.offsets[0] : self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]
        self.count = len(column)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of marked bytes; none crosses a text's end."""
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        before[self.offsets[:-1][full]] = False
        after[self.offsets[1:][full] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~_SPACE[self.data])

    def owners(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, starts, "right") - 1

    def totals(self, marks: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def sums(self, lower: bool = False) -> np.ndarray:
        """Prefix sums for ``hashes``."""
        values = (_LOWER_VALUES if lower else _VALUES)[self.data] * powers(len(self.data), _STEP)
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))

    @staticmethod
    def hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings between starts and ends."""
        back = powers(len(sums), pow(_STEP, -1, 1 << 64))
        return mix((sums[ends] - sums[starts]) * back[starts])


def windows(hashes: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and the index of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * np.uint64(pow(_STEP, 2 * k + 1, 1 << 64))
    first = np.flatnonzero(owners[:n] == owners[width - 1 :])
    return mix(total[first], width), first


def shingle_sets(texts: Texts, width: int = 5) -> list[np.ndarray]:
    """For each text its distinct word shingles, lower-cased, as sorted hashes.

    A text with fewer words than ``width`` has its whole word sequence as the
    one shingle; a text without words has none.
    """
    starts, ends = texts.words()
    hashes, owners = texts.hashes(texts.sums(lower=True), starts, ends), texts.owners(starts)
    found, first = windows(hashes, owners, width)
    cuts = np.searchsorted(owners[first], np.arange(texts.count + 1))
    words = np.searchsorted(owners, np.arange(texts.count + 1))
    out = []
    for i in range(texts.count):
        own = found[cuts[i] : cuts[i + 1]]
        n = words[i + 1] - words[i]
        if 0 < n < width:
            own = windows(hashes[words[i] : words[i + 1]], np.zeros(n, np.int64), int(n))[0]
        out.append(np.unique(own))
    return out
