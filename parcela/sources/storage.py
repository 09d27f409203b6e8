"""Parquet folders whose partitions are replaced one by one."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder under the session's ``spark.checkpoint.dir``.

    The setting names storage every node can reach; it is read, never set here."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit folder instead")
    return os.path.join(base, "parcela", *parts, uuid.uuid4().hex)


def replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows`` so that they replace the partitions they belong to; others stay.

    Spark moves the new files in place at the end, so ``rows`` may read the
    same folder."""
    writer = rows.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The folder's rows, or none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
