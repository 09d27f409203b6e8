"""Connected components of an undirected graph given as an edge table.

Edges are turned into stars around the smallest node of each component, by two
steps in turn (Kiveris et al., Connected Components in MapReduce and Beyond):
each node links its larger neighbours, then its smaller ones, to the smallest
neighbour.  A step is one shuffle and makes no more edges than there were, so a
round is two short stages however the components are shaped.  Its edges are
stored, so a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from parcela.sources.storage import shared_folder


def _stored(table: DataFrame) -> DataFrame:
    path = shared_folder(table.sparkSession, "components")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _link_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest of it and its neighbours."""
    ends = F.explode(F.array(F.struct(F.col("node").alias("at"), F.col("low").alias("other")),
                             F.struct(F.col("low").alias("at"), F.col("node").alias("other"))))
    smallest = F.least("at", F.first("other").over(Window.partitionBy("at").orderBy("other")))
    linked = edges.select(ends.alias("e")).select("e.*").withColumn("low", smallest).where("other > at")
    return linked.select(F.col("other").alias("node"), "low", (F.col("low") < F.col("at")).alias("moved"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest one; repeated edges fall away."""
    order = Window.partitionBy("node").orderBy("low", F.desc("moved"))
    seen = edges.withColumns({"smallest": F.first("low").over(order), "last": F.lag("low").over(order)})
    first = F.col("last").isNull()
    return seen.where(first | (F.col("low") != F.col("last"))).select(
        F.when(first, F.col("node")).otherwise(F.col("low")).alias("node"),
        F.col("smallest").alias("low"), (~first | F.col("moved")).alias("moved"),
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """node, component (smallest node id of its component) for every node of ``edges``."""
    given = _stored(edges.select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("low")).distinct())
    stars = given.where("node != low")
    while True:
        round_ = Observation()
        linked = _link_smaller(_link_larger(stars)).observe(round_, F.max("moved").alias("moved"))
        stars = _stored(linked)
        if not round_.get["moved"]:
            break
    alone = given.where("node = low").select("node", "low")
    centres = stars.select(F.col("low").alias("node"), "low")
    labels = stars.select("node", "low").unionByName(centres).unionByName(alone)
    return _stored(labels.groupBy("node").agg(F.min("low").alias("component")))
