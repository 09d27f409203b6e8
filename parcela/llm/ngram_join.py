"""Groups of documents whose word five-gram sets have a Jaccard similarity of 0.75 or more.

A document can only match another if most of its shingles occur elsewhere, so
one exchange of hashes leaves few documents.  For these, shingles are put in
several global orders, rare ones first.  Two similar sets must share a shingle
among the first few of each under every order; the filters are intersected
before two sets are compared.  Sets already connected are not compared again,
so a group of thousands of near copies needs few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.exchange import PIECES, bucket_count, hashes_of, owners_of, pack, rows_to_batch
from parcela.llm.store import stored
from parcela.llm.words import Texts, mix, shingle_sets, slices
from parcela.operators.graph import connected_components

#: Similarity in percent from which two documents are linked.
PERCENT = 75
ORDERS = 2
#: Sets compared in one block; larger groups are dealt into pairs of blocks.
BLOCK_SETS = 1000
SINGLE_TRIES = 2

_PIECES = pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), ("hashes", pa.binary()), ("owners", pa.binary()),
                     ("ids", pa.binary()), ("sizes", pa.binary())])
_FOUND = pa.schema([("batch", pa.int64()), ("hashes", pa.binary()), ("owners", pa.binary()), ("counts", pa.binary()),
                    ("ids", pa.binary()), ("sizes", pa.binary())])
_SETS = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("tokens", pa.binary()),
                   *((f"prefix{k}", pa.list_(pa.int64())) for k in range(ORDERS)),
                   *((f"least{k}", pa.int64()) for k in range(ORDERS))])


def _prefix_size(n: int) -> int:
    """So many first shingles of a set of n must hold a common one with every similar set."""
    return n - -(-PERCENT * n // 100) + 1


def shared_shingles(docs: DataFrame) -> DataFrame:
    """For each (id, text) the size of its shingle set and, if most of them occur in other rows too, those shingles.

    ``tokens`` holds their hashes in ascending order, ``prefix{k}`` those among
    the set's first shingles under order k, ``least{k}`` its first shared
    shingle when frequency is ignored.
    """
    buckets = bucket_count(docs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            sets = shingle_sets(Texts(batch["text"]))
            sizes = np.array([len(s) for s in sets], np.int64)
            ids = batch["id"].to_numpy(zero_copy_only=False).astype(np.int64)
            batch_id += 1
            rows = [(batch_id % buckets, batch_id, b"", b"\2", ids.tobytes(), sizes.tobytes())]
            rows += [(*r, None, None) for r in pack(batch_id, np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), buckets)]
            yield rows_to_batch(rows, _PIECES)

    def count(table: pa.Table) -> pa.Table:
        pieces = [hashes_of(p) for p in table["hashes"].to_pylist()]
        flat = np.concatenate(pieces)
        order = np.argsort(flat)
        ordered = flat[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(flat) else np.zeros(0, int)
        runs = np.diff(np.append(first, len(flat)))
        counts = np.empty(len(flat), np.uint32)
        counts[order] = np.repeat(runs, runs)
        rows, at = [], 0
        batches, owners, bucket = table["batch"].to_pylist(), table["owners"].to_pylist(), table["bucket"][0].as_py()
        for k, piece in enumerate(pieces):
            own = counts[at : at + len(piece)]
            at += len(piece)
            again = own > 1
            if again.any() or table["ids"][k].as_py() is not None:
                # The two free bytes tell equal remainders of different buckets apart.
                named = piece[again] | np.uint64(bucket & 0xFFFF)
                rows.append((batches[k], named.tobytes(), owners_of(owners[k])[again].astype(np.uint32).tobytes(),
                             own[again].tobytes(), table["ids"][k].as_py(), table["sizes"][k].as_py()))
        return pa.Table.from_batches([rows_to_batch(rows, _FOUND)])

    def gather(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        head = next(k for k, x in enumerate(table["ids"].to_pylist()) if x is not None)
        ids = np.frombuffer(table["ids"][head].as_py(), np.int64)
        sizes = np.frombuffer(table["sizes"][head].as_py(), np.int64)
        hashes, owners, counts = join("hashes", np.uint64), join("owners", np.uint32), join("counts", np.uint32)
        order = np.lexsort((hashes, owners))
        hashes, owners, counts = hashes[order], owners[order], counts[order]
        cuts = np.searchsorted(owners, np.arange(len(ids) + 1))
        rows = []
        for i, (key, n) in enumerate(zip(ids.tolist(), sizes.tolist())):
            own, often = hashes[cuts[i] : cuts[i + 1]], counts[cuts[i] : cuts[i + 1]]
            if not n or 100 * len(own) < PERCENT * n:
                rows.append((key, n, *[None] * (1 + 2 * ORDERS)))
                continue
            length = _prefix_size(n) - (n - len(own))
            mixed = [mix(own, k + 1) for k in range(ORDERS)]
            prefixes = [own[np.lexsort((m, often))[:length]].view(np.int64) for m in mixed]
            rows.append((key, n, own.tobytes(), *prefixes, *(int(own[np.argmin(m)].view(np.int64)) for m in mixed)))
        return pa.Table.from_batches([rows_to_batch(rows, _SETS)])

    pieces = docs.mapInArrow(send, f"{PIECES}, ids binary, sizes binary")
    found = pieces.groupBy("bucket").applyInArrow(
        count, "batch long, hashes binary, owners binary, counts binary, ids binary, sizes binary"
    )
    columns = [*(f"prefix{k} array<long>" for k in range(ORDERS)), *(f"least{k} long" for k in range(ORDERS))]
    return found.groupBy("batch").applyInArrow(gather, f"id long, n long, tokens binary, {', '.join(columns)}")


def link_sets(
    sizes: np.ndarray, sets: list[np.ndarray], prefixes: list[list[np.ndarray]], labels: np.ndarray
) -> list[tuple[int, int]]:
    """Links that connect all similar sets whose labels differ; no more than connecting them takes."""
    labels, links = labels.copy(), []
    ends = np.cumsum([len(s) for s in sets])
    flat = np.concatenate(sets)
    starts = ends - [len(s) for s in sets]
    heads = [np.concatenate(p) for p in prefixes]
    head_ends = [np.cumsum([len(s) for s in p]) for p in prefixes]

    def common(own: np.ndarray, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hit = np.concatenate(([0], np.cumsum(own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values)))
        return np.diff(hit[np.concatenate(([0], ends))])

    for i in range(len(sets) - 1):
        if (labels[i + 1 :] == labels[i]).all():
            continue
        other = np.flatnonzero(labels != labels[i])
        other = other[(other > i) & (100 * np.minimum(sizes[other], sizes[i]) >= PERCENT * np.maximum(sizes[other], sizes[i]))]
        for k in range(len(prefixes)):
            if len(other):
                other = other[common(np.sort(prefixes[k][i]), heads[k], head_ends[k])[other] > 0]
        if not len(other):
            continue
        values = np.concatenate([flat[starts[j] : ends[j]] for j in other])
        shared = common(sets[i], values, np.cumsum((ends - starts)[other]))
        for j in other[100 * shared >= PERCENT * (sizes[i] + sizes[other] - shared)]:
            if labels[j] != labels[i]:
                links.append((i, int(j)))
                labels[labels == labels[j]] = labels[i]
    return links


def _link_groups(rows: DataFrame) -> DataFrame:
    """a, b: links among the sets of each ``group``, a block at a time; rows are (group, label, id, n, tokens, prefixes)."""

    def link(block: pa.Table) -> pa.RecordBatch:
        ids = block["id"].to_numpy()
        sets = [np.frombuffer(t, np.uint64) for t in block["tokens"].to_pylist()]
        prefixes = [[np.array(p, np.int64) for p in block[f"prefix{k}"].to_pylist()] for k in range(ORDERS)]
        links = link_sets(block["n"].to_numpy(), sets, prefixes, block["label"].to_numpy())
        return pa.RecordBatch.from_arrays([pa.array([int(ids[x[k]]) for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            groups = batch["group"].to_numpy()
            cuts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if held and (held[-1]["group"][-1].as_py() != groups[start]):
                    yield from done(held)
                    held = []
                held.append(batch.slice(start, stop - start))
                if sum(b.num_rows for b in held) > 4 * BLOCK_SETS:
                    yield from done(held)
                    held = held[:0]
        yield from done(held)

    def done(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(b.num_rows for b in held) > 1:
            yield link(pa.Table.from_batches(held))

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(blocks, "a long, b long")


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    labels = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    return sets.join(labels, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")


def _open_posts(sets: DataFrame, attempt: int = 0) -> DataFrame:
    """id, n, label, order, token, main: first shingles that sets of different labels share, and one set under each.

    Most sets under a shingle have one label, so ``main`` mostly has that label.
    """
    posts = sets.select("id", "n", "label", F.posexplode(F.array(*(F.col(f"prefix{k}") for k in range(ORDERS)))).alias("order", "first"))
    posts = posts.select("id", "n", "label", "order", F.explode("first").alias("token"))
    one = F.min_by(F.struct("id", "label"), F.xxhash64("id", F.lit(attempt)))
    main = posts.groupBy("order", "token").agg(F.min("label").alias("low"), F.max("label").alias("high"), one.alias("main"))
    return posts.join(main.where("low < high").select("order", "token", "main"), ["order", "token"])


def _single_pairs(sets: DataFrame, attempt: int) -> DataFrame:
    """a, b: for each set and order the other set that most of its open shingles name."""
    minor = _open_posts(sets, attempt).where("label != main.label")
    return minor.groupBy("id", "order").agg(F.mode("main.id").alias("b")).select(F.col("id").alias("a"), "b").distinct()


def _blocks(sets: DataFrame) -> DataFrame:
    """id, block: the sets that may be similar to one of another label; two sets that may be so share their block.

    Such sets share an open first shingle under every order.  Under one order,
    chains of open shingles connect sets to components; a block holds the sets
    that are in the same component under each order.  This takes a row for each
    set and shingle, where listing candidates would take one for each pair.
    """
    # Two nodes of equal hash would only make a block larger.
    node = lambda id_: F.xxhash64("order", id_)
    ties = stored(_open_posts(sets).select("id", "order", node("id").alias("node"), node("main.id").alias("main")).distinct())
    components = connected_components(ties, "node", "main")
    placed = ties.select("id", "order", "node").distinct().join(components, "node")
    places = placed.groupBy("id").agg(F.array_sort(F.collect_list("component")).alias("places"))
    return places.where(F.size("places") == ORDERS).select("id", F.xxhash64("places").alias("block"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_shingles and component_id (smallest key reachable by links) for every row.

    Words are runs of bytes other than ASCII white space, A-Z in lower case.  A
    text of fewer than five words is one shingle; NULL, empty and blank texts
    have none and link to nothing.  ``key`` is a whole number; a NULL key
    counts as the smallest, and rows that share a key are one node.  Other
    columns are ignored.
    """
    lowest = -(1 << 63)
    read = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("id"), F.col(text).cast("binary").alias("text"))
    # Only a set whose shingles are all shared can have an equal one.
    whole = F.octet_length("tokens") == 8 * F.col("n")
    twin = F.when(whole, F.xxhash64("n", "tokens")).otherwise(F.xxhash64("id"))
    sets = stored(shared_shingles(read).withColumn("twin", twin))
    some = sets.where(F.col("tokens").isNotNull())
    twins = some.groupBy("twin").agg(F.min("id").alias("id"))
    distinct = stored(some.join(twins, ["twin", "id"], "left_semi").dropDuplicates(["twin", "id"]).drop("twin"))
    prefixes = [f"prefix{k}" for k in range(ORDERS)]

    # Similar sets mostly have the same first shingle under one order or another: this connects nearly all of them.
    near = distinct.select(
        F.explode(F.array(*(F.xxhash64(F.lit(k), f"least{k}") for k in range(ORDERS)))).alias("group"),
        F.col("id").alias("label"), "id", "n", "tokens", *prefixes,
    )
    links = stored(_link_groups(near))
    labelled = _labelled(distinct, links)
    # A set left outside a large group is held against single members before it is held against all.
    for attempt in range(SINGLE_TRIES):
        tries = _single_pairs(labelled, attempt)
        ends = tries.select(F.xxhash64("a", "b").alias("group"), F.explode(F.array("a", "b")).alias("id"))
        links = stored(links.unionByName(_link_groups(ends.join(labelled.select("id", "label", "n", "tokens", *prefixes), "id"))))
        labelled = _labelled(distinct, links)

    # What is left: sets of different labels that share one of their first shingles under every order.
    blocks = stored(_blocks(labelled).join(labelled.select("id", "label"), "id"))
    sizes = blocks.groupBy("block").agg(
        F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    meet = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("block", F.least(own, other), F.greatest(own, other)))
    dealt = blocks.join(sizes.where("low < high"), "block").select("id", "block", "parts")
    left = dealt.select("id", F.explode(meet).alias("group")).join(labelled.select("id", "label", "n", "tokens", *prefixes), "id")
    links = stored(links.unionByName(_link_groups(left)))
    labels = connected_components(links, "a", "b")

    first = twins.withColumnRenamed("id", "node").join(labels, "node", "left")
    first = first.select("twin", F.coalesce("component", "node").alias("component"))
    named = sets.select("id", "n", F.when(F.col("tokens").isNotNull(), F.col("twin")).alias("twin")).join(first, "twin", "left")
    known = lambda c: F.when(c != lowest, c)
    return named.select(
        known(F.col("id")).alias(key), F.col("n").alias("n_shingles"), known(F.coalesce("component", "id")).alias("component_id")
    )


def keep_one_of_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of its group; rows with a NULL key stay."""
    groups = similar_groups(docs, key, text)
    extra = groups.where(F.col(key) > F.coalesce("component_id", F.lit(-(1 << 63)))).select(F.col(key).alias("__extra"))
    return docs.join(extra.distinct(), F.col(key) == F.col("__extra"), "left_anti")
