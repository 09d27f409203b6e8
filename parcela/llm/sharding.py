"""Sharding by extendible hashing.

A shard is a prefix of the bits of a document's hash.  The directory starts
with the empty prefix; only shards over the byte limit are split on another
bit, until every shard fits.  A document keeps its shard's prefix when other
shards split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.store import stored

HASH_BITS = 63
#: Bits looked at in one pass over the cells that are still too large.
PASS_BITS = 8
#: Above so many directory entries, documents meet the directory by shuffle, not broadcast.
BROADCAST_ENTRIES = 100_000


def _hash(*columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def _prefix(bits: Column, hashed: str = "hash") -> Column:
    """The first bits of a hash as a number."""
    return F.call_function("shiftrightunsigned", F.col(hashed), F.lit(HASH_BITS) - bits)


def _cells(rows: DataFrame, limit: int) -> DataFrame:
    """hash and bytes of the texts that fit into a shard."""
    small = rows.where(F.col("__size") <= limit)
    return stored(small.groupBy(F.col("__hash").alias("hash")).agg(F.sum("__size").alias("bytes")))


def split_directory(cells: DataFrame, limit: int) -> DataFrame:
    """depth, prefix, bytes of every shard, from rows (hash, bytes) of which none exceeds the limit alone."""
    depth, leaves = 0, []
    total = cells.agg(F.sum("bytes")).first()[0] or 0
    if total <= limit:
        whole = cells.agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
        return whole.select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix"), "bytes")
    while True:
        end = min(depth + PASS_BITS, HASH_BITS)
        fine = cells.groupBy(_prefix(F.lit(end)).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        levels = fine.select("bytes", "cell", F.explode(F.sequence(F.lit(depth + 1), F.lit(end))).alias("depth"))
        up = F.call_function("shiftrightunsigned", F.col("cell"), F.lit(end) - F.col("depth"))
        sizes = stored(levels.groupBy("depth", up.alias("prefix")).agg(F.sum("bytes").alias("bytes")))
        large = sizes.where(F.col("bytes") > limit)
        above = large.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        below = sizes.where(F.col("bytes") <= limit).withColumn("parent", F.shiftright("prefix", 1))
        leaves += [
            below.where(F.col("depth") == depth + 1).drop("parent"),
            below.where(F.col("depth") > depth + 1).join(above, ["depth", "parent"], "left_semi").drop("parent"),
        ]
        rest = large.where(F.col("depth") == end)
        if end == HASH_BITS or rest.isEmpty():
            found = reduce(DataFrame.unionByName, [*leaves, rest])
            return found.select(F.col("depth").cast("int").alias("depth"), "prefix", "bytes")
        cells = cells.withColumn("cell", _prefix(F.lit(end))).join(
            rest.select(F.col("prefix").alias("cell")), "cell", "left_semi"
        ).drop("cell")
        depth = end


def shard_documents(
    docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text", shard: str = "shard"
) -> DataFrame:
    """``docs`` with the column ``shard``: "b" and the bits of its shard's hash prefix.

    The texts of a shard hold at most ``limit`` UTF-8 bytes together.  A text
    that is larger alone gets a shard of its own, named "own" and its hash.
    NULL and empty texts count 0 bytes.  Documents are placed by ``key``, so
    rows with equal keys stay together, unless one key's rows exceed the limit
    (many copies, or many NULL keys): those rows are placed one by one, by
    their position in ``docs``, which must then be a table that reads the same
    way twice.  An empty table stays empty.  A column named ``shard`` is refused.
    """
    if shard in docs.columns:
        raise ValueError(f"the column {shard} exists; name another one for the shards")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.withColumns({"__hash": _hash(key), "__row": F.monotonically_increasing_id(), "__size": size})
    keys = _cells(rows, limit)
    heavy = stored(keys.where(F.col("bytes") > limit).select(F.col("hash").alias("__heavy")))
    if heavy.isEmpty():
        cells = keys
    else:
        # At most total / limit keys can be this large.
        rows = rows.join(heavy, F.col("__hash") == F.col("__heavy"), "left")
        apart = F.when(F.col("__heavy").isNull(), F.col("__hash")).otherwise(_hash("__hash", "__row"))
        rows = rows.withColumn("__hash", apart).drop("__heavy")
        cells = _cells(rows, limit)

    directory = stored(split_directory(cells, limit))
    n = directory.count()
    index = max(0, n.bit_length() - 1)
    # Entry e lists the shards among the hashes that start with e's bits: most often one.
    first = F.call_function("shiftleft", F.col("prefix"), F.lit(HASH_BITS) - F.col("depth"))
    spread = F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.lit(index) - F.col("depth"), F.lit(0)))
    begin = F.call_function("shiftright", F.col("first"), F.lit(HASH_BITS - index))
    name = F.concat(F.lit("b"), F.when(F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).otherwise(F.lit("")))
    entries = (
        directory.withColumn("first", first)
        .withColumn("__entry", F.explode(F.sequence(begin, begin + spread - 1)))
        .groupBy("__entry")
        .agg(F.array_sort(F.collect_list(F.struct("first", name.alias("name")))).alias("__shards"))
    )
    if n <= BROADCAST_ENTRIES:
        entries = F.broadcast(entries)
    placed = rows.withColumn("__entry", _prefix(F.lit(index), "__hash")).join(entries, "__entry", "left")
    found = F.element_at(F.filter("__shards", lambda s: s["first"] <= F.col("__hash")), -1)["name"]
    own = F.concat(F.lit("own"), F.hex("__hash"), F.lit("-"), F.col("__row").cast("string"))
    placed = placed.withColumn(shard, F.when(F.col("__size") > limit, own).otherwise(found))
    return placed.select(*(F.col(f"`{c}`") for c in docs.columns), shard)


def write_shards(sharded: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one folder per shard; a shard's rows meet in one task, which its byte limit bounds."""
    sharded.repartition(shard).write.partitionBy(shard).parquet(path)
