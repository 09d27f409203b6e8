"""Session-scoped intermediates.

``stage_table`` keeps a DataFrame that several checks read, so its upstream
plan (for example the dedupe shuffle) runs once.  Cached blocks lost with an
executor are rebuilt from lineage, so a lost executor costs time, not rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Persist ``df`` (memory, spilling to disk) and expose it as temp view ``name``."""
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    staged.createOrReplaceTempView(name)
    return staged


def drop_stage(df: DataFrame, name: str) -> None:
    """Release a staged table and its view."""
    df.unpersist()
    df.sparkSession.catalog.dropTempView(name)
