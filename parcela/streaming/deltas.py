"""Reports kept current by what each batch of listings changes.

A listing adds rows of whole numbers to groups, and only its survivor counts.
A streaming aggregation keeps the survivors and gives, per batch, those that it
may have changed.  What these add now is stored as the batch's partition of
``added``; taking away what their listings added last gives the batch's
partition of ``changes``.  A report is the sum of all changes.  Both partitions
follow from earlier batches alone, so a replayed batch replaces its own.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcela.rules import DEFAULT_RULES, Rules
from parcela.sources.staging import drop_stage, stage_table
from parcela.sources.storage import read_or_empty, replace_partitions
from parcela.streaming.survivors import changed_survivors, survivor_rows


def run_change_stream(stream: DataFrame, add: Callable[[DataFrame], DataFrame], keys: dict[str, str], values: list[str],
                      warehouse: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Process what has landed, then return the sums of ``values`` by ``keys`` over everything read so far.

    ``add`` turns survivor rows into rows of id, the keys and the values: any
    number for each listing.  ``keys`` gives the keys' types; values are whole
    numbers, of which the first is 0 in the sums of groups that are gone."""
    columns = ", ".join([*(f"{k} {kind}" for k, kind in keys.items()), *(f"{v} bigint" for v in values)])
    added, changes = os.path.join(warehouse, "added"), os.path.join(warehouse, "changes")
    spark = stream.sparkSession
    sums = [F.sum(v).alias(v) for v in values]

    def store(batch: DataFrame, batch_id: int) -> None:
        # Both sides of the join read the batch, which the stream should compute once.
        name = f"changed_listings_{uuid.uuid4().hex}"
        rows = stage_table(survivor_rows(batch), name)
        # A listing that adds nothing any more has a row without numbers.
        listed = rows.select(F.col("id").alias("__id"))
        now = listed.join(add(rows), F.col("__id").eqNullSafe(F.col("id")), "left").drop("id").withColumnRenamed("__id", "id")
        replace_partitions(now.withColumn("batch", F.lit(batch_id)), added, "batch")
        drop_stage(rows, name)

        stored = read_or_empty(spark, added, f"id string, {columns}, batch bigint")
        now = stored.where(F.col("batch") == batch_id)
        ids = now.select(F.col("id").alias("__id")).distinct()
        before = stored.where(F.col("batch") < batch_id).join(ids, F.col("id").eqNullSafe(F.col("__id")), "left_semi")
        last = before.withColumn("__last", F.max("batch").over(Window.partitionBy("id"))).where("batch = __last")
        gone = last.select(*keys, *((-F.col(v)).alias(v) for v in values))
        change = now.select(*keys, *values).unionByName(gone).where(F.col(values[0]).isNotNull())
        replace_partitions(change.groupBy(*keys).agg(*sums).withColumn("batch", F.lit(batch_id)), changes, "batch")

    query = (
        changed_survivors(stream, rules, whole_rows=False).writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(warehouse, "_checkpoints", "changes"))
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    total = read_or_empty(spark, changes, f"{columns}, batch bigint").groupBy(*keys).agg(*sums)
    return total.where(F.col(values[0]) > 0)
