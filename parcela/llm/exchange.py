"""Ask all texts of a corpus about each other's hashes, in packed arrays.

Tasks cut the hashes of a batch of documents into buckets and send each piece
as one row of binary arrays.  A bucket holds all occurrences of its hashes, so
it can count them.  This moves a few bytes per hash where one row per hash
would take dozens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: bucket, batch of documents, and arrays: hash and index in the batch of each occurrence.
PIECES = "bucket int, batch long, hashes binary, owners binary"


def bucket_count(spark: SparkSession) -> int:
    """Two buckets for each shuffle partition, so that they grow with the input as partitions do."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(batch: int, hashes: np.ndarray, owners: np.ndarray, buckets: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """The pieces of one batch; owners are below 2^32."""
    to = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(buckets + 1))
    hashes, owners = hashes[order], owners[order].astype(np.uint32)
    for b in range(buckets):
        if cuts[b] < cuts[b + 1]:
            # 48 bits are left of each hash; the bucket tells further ones apart.
            part = np.ascontiguousarray(hashes[cuts[b] : cuts[b + 1]]).view(np.uint8).reshape(-1, 8)[:, 2:]
            yield b, batch, part.tobytes(), _narrow(owners[cuts[b] : cuts[b + 1]])


def _narrow(owners: np.ndarray) -> bytes:
    wide = len(owners) > 0 and int(owners.max()) > 0xFFFF
    return (b"\4" if wide else b"\2") + owners.astype(np.uint32 if wide else np.uint16).tobytes()


def owners_of(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint32 if packed[0] == 4 else np.uint16, offset=1)


def hashes_of(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
