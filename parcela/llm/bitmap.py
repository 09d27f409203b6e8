"""A bitmap of hashes: a filter of fixed size to send to every task.

It lets through every hash that it was built from, and a share of others that
grows with the number of hashes.  It only saves work: what passes it is joined
exactly afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^24 bits: 2 MB in each task and at most 262,144 rows to the driver, whatever the input.
BITS = 24


def hash_bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of 64-bit hashes, combined by Spark into words of 64 bits."""
    place = F.shiftrightunsigned(F.col(column), 64 - BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    words = hashes.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def rows_in_bitmap(table: DataFrame, column: str, bitmap: np.ndarray, inside: bool = True) -> DataFrame:
    """The rows whose hash the bitmap lets through, or all others."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(bitmap, batch[column].to_numpy().view(np.uint64)) == inside))

    return table.mapInArrow(pick, table.schema)
