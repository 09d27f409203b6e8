"""Session settings for running the jobs at scale.

The jobs rely on adaptive query execution (partition coalescing and skew-join
splitting), on partitions sized to the input, and, for the streaming jobs, on
a state store that keeps one row per listing id off the JVM heap.  These
settings are derived from the input size rather than hard-coded, so the same
code sizes itself for a test folder and for a full scrape archive.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MiB = 1024 * 1024


def scale_settings(input_bytes: int, partition_bytes: int = 256 * MiB,
                   broadcast_bytes: int = 64 * MiB) -> dict[str, str]:
    """Settings for reading ``input_bytes`` of listings.

    Shuffles start with about one partition per ``partition_bytes`` of input
    (at least 200); AQE then merges small ones and splits skewed ones at run
    time.  Scans read ``partition_bytes`` per task."""
    shuffle_partitions = max(200, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each runtime SQL setting on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
