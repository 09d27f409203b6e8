"""Tables that users open by name, replaced whole and all at once.

A name is a view on the table that holds its current contents.  New contents
are written to a table of their own first; then one change of the view shows
them together with their counts, and the replaced table is dropped.  A write
that dies midway leaves the old contents in place; its remains go when the
name is published again.  One job at a time publishes a name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcela.sources.storage import shared_folder


def new_database(spark: SparkSession) -> str:
    """A new database in a new folder under the session's ``spark.checkpoint.dir``."""
    name = f"parcela_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{shared_folder(spark, 'tables')}'")
    return name


def publish(rows: DataFrame, database: str, name: str, key: str | None = None, mark: str = "") -> DataFrame:
    """Replace ``database.name`` by ``rows`` and return it, opened by name.

    Its rows, and with ``key`` its rows that have one, are counted while they
    are written and stored with the view, as is ``mark``.
    """
    spark = rows.sparkSession
    written, seen = f"{name}__{uuid.uuid4().hex}", Observation()
    counts = [F.count(F.lit(1)).alias("total_rows")] + ([F.count(key).alias("unique_ids")] if key else [])
    rows.observe(seen, *counts).write.saveAsTable(f"`{database}`.`{written}`")
    stored = ", ".join(f"'{k}' = '{v}'" for k, v in {**seen.get, "mark": mark}.items())
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` TBLPROPERTIES ({stored}) AS SELECT * FROM `{database}`.`{written}`")
    for old in spark.sql(f"SHOW TABLES IN `{database}` LIKE '{name}__*'").collect():
        if old.tableName != written:
            spark.sql(f"DROP TABLE `{database}`.`{old.tableName}`")
    return spark.table(f"`{database}`.`{name}`")


def details(spark: SparkSession, database: str, name: str) -> dict[str, str]:
    """The counts and the mark that a name was published with; nothing if it never was."""
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        return {}
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
