"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def stored(table: DataFrame) -> DataFrame:
    """The table, written once as Parquet under the session's checkpoint folder and read from there.

    Unlike ``checkpoint``, this computes the table once and compresses it.
    Results stay lazy, so the files are left to whoever clears that folder.
    """
    spark = table.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
