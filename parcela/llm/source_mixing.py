"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the output's
bytes to its target weight.  A document's number of copies is the inverse of
the Poisson distribution with that mean at a uniform number hashed from the
document and a seed, so the same seed gives the same mixture on any cluster.
A high rate is drawn in equal parts, as the sum of Poisson numbers is one too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.store import stored

#: Above so many sources their rates are joined by shuffle, not broadcast.
BROADCAST_SOURCES = 20_000
#: The highest rate that is drawn at once.
PART_RATE = 64.0


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """source and bytes: the UTF-8 bytes of each source's texts; a NULL source is one of its own."""
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0))).alias("bytes")
    )


def tempered_weights(sizes: DataFrame, power: float = 0.5) -> DataFrame:
    """source and weight: the source's bytes to a power, which lifts small sources and damps large ones."""
    return sizes.select("source", F.pow(F.col("bytes").cast("double"), F.lit(power)).alias("weight"))


def poisson_steps(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson distribution, until the rest is below double precision.

    Probabilities are carried as logarithms, so large means do not underflow.
    """
    top = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    first = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.ln(rate) - F.ln(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), top), first, add, lambda s: s["steps"])).otherwise(
        F.array(F.lit(1.0))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    copy: str = "copy",
) -> DataFrame:
    """Rows of ``docs`` repeated by Poisson counts and dealt out in random order, with ``copy`` numbered from 1.

    ``weights`` has one row (source, weight) per source; a source without a
    row or with a weight of NULL or less than 0 is left out.  Without
    ``weights``, ``tempered_weights`` apply.  The expected output is
    ``epochs`` times the input's bytes.  Equal rows get equal counts.  Sources
    whose texts are all empty or NULL have no bytes to weigh and keep a rate
    of ``epochs``.  An empty table stays empty.  ``copy`` replaces no column:
    a name that exists is refused.
    """
    if copy in docs.columns:
        raise ValueError(f"the column {copy} exists; name another one for the copies' numbers")
    sizes = stored(source_sizes(docs, source, text))
    weights = tempered_weights(sizes) if weights is None else weights
    known = sizes.alias("s").join(
        weights.select(F.col("source").alias("w_source"), "weight"), F.col("source").eqNullSafe(F.col("w_source"))
    )
    known = known.select("source", "bytes", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    weight = known.where("bytes > 0").agg(F.sum("weight")).first()[0] or 0.0
    share = F.col("weight") / F.lit(float(weight) or 1.0) * F.lit(float(total)) / F.col("bytes")
    rate = F.when(F.col("bytes") > 0, share).otherwise(F.lit(1.0)) * F.lit(float(epochs))
    parts = F.greatest(F.ceil(rate / F.lit(PART_RATE)), F.lit(1)).cast("int")
    rates = known.select(F.col("source").alias("__source"), parts.alias("__parts"), poisson_steps(rate / parts).alias("__steps"))
    if sizes.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    counted = docs.join(rates, F.col(source).eqNullSafe(F.col("__source")))
    counted = counted.withColumn("__hash", F.xxhash64(key, text, F.lit(seed)))
    draw = lambda part: F.shiftrightunsigned(F.xxhash64("__hash", part), 11) / F.lit(float(1 << 53))
    # For each part, the number of steps below its draw.
    below = lambda n, u: n + F.size(F.filter("__steps", lambda p: p < u))
    draws = F.transform(F.sequence(F.lit(1), F.col("__parts")), draw)
    copies = counted.withColumn("__n", F.aggregate(draws, F.lit(0), below)).where("__n > 0")
    dealt = copies.drop("__source", "__steps", "__parts", "__hash").withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("__n"))))
    place = F.xxhash64(F.lit(seed), copy, key, text)
    return dealt.drop("__n").withColumn("__place", place).repartition("__place").sortWithinPartitions("__place").drop("__place")
