"""The staged cleaning job, its stages as separate reports, and its funnel."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcela.functions import percent_2dp, price_per_m2
from parcela.operators import clean, regions, report
from parcela.operators import staged as ops
from parcela.plans import inputs
from parcela.rules import DEFAULT_RULES, Rules
from parcela.sources import catalog


def _stage(spark: SparkSession, data_dir: str, name: str, rules: Rules, whole_rows: bool | None = None) -> DataFrame:
    return ops.run_stages(inputs.listings(spark, data_dir), rules, until=name, whole_rows=whole_rows)[name]


def residential_listings(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every scraped row of an apartment or house, unchanged."""
    return _stage(spark, data_dir, "residential", rules)


def unique_listings(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One first-loaded row per residential listing id."""
    return _stage(spark, data_dir, "unique", rules)


def geoarea_listings(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unique listings that can be located and have a plausible living area."""
    return _stage(spark, data_dir, "geoarea", rules)


def reduced_listings(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Located listings cut to the seven core text columns."""
    return _stage(spark, data_dir, "reduced", rules)


def logical_listings(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reduced listings with a positive price, plausible area and no all-digit district."""
    return _stage(spark, data_dir, "logical", rules)


def priced_listings(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Logical listings inside their offer type's price-per-m2 band."""
    return _stage(spark, data_dir, "priced", rules)


def offer_price_summary(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean price per m2 and row count per offer type over the priced listings."""
    return _stage(spark, data_dir, "summary", rules)


#: Tables of the staged cleaning and the stage each holds, in order.
STAGE_TABLES = {
    "unique_listings": "unique",
    "geoarea_listings": "geoarea",
    "reduced_listings": "reduced",
    "logical_listings": "logical",
    "priced_listings": "priced",
    "offer_price_summary": "summary",
}


class StopRequested(RuntimeError):
    """Raised by ``run_staged_cleaning(stop_after=...)`` in place of a stop from outside."""


def _unfinished_run(spark: SparkSession, database: str, source: str) -> str | None:
    """The mark of the last run over ``source`` if it stopped before its last table."""
    first, *_, last = STAGE_TABLES
    mark = catalog.details(spark, database, first).get("mark", "")
    ended = catalog.details(spark, database, last).get("mark")
    return mark if mark.startswith(source) and mark != ended else None


def run_staged_cleaning(spark: SparkSession, source: str, database: str, rules: Rules = DEFAULT_RULES,
                        stop_after: str | None = None, resume: bool = True) -> DataFrame:
    """Run the staged cleaning and publish every stage as a table of ``database``.

    Each stage reads the table of the stage before.  A table's row and id
    counts are stored with it, before the next one is written.  After a stop,
    the next run over the same files and rules goes on after the last finished
    table, unless ``resume`` is off; a run after a finished one replaces every
    table.  Returns the offer summary."""
    listings = inputs.listings(spark, source)
    files = hashlib.sha256(f"{source}|{sorted(listings.inputFiles())}|{rules!r}".encode()).hexdigest()[:16]
    run = (resume and _unfinished_run(spark, database, files)) or f"{files}-{uuid.uuid4().hex}"
    rows = ops.residential(listings, rules)
    for table, stage in STAGE_TABLES.items():
        if catalog.details(spark, database, table).get("mark") == run:
            rows = spark.table(f"`{database}`.`{table}`")
        else:
            key = None if stage == "summary" else "id"
            rows = catalog.publish(ops.STAGE_FUNCTIONS[stage](rows, rules), database, table, key, run)
        if stop_after == stage:
            raise StopRequested(stage)
    return rows


def staged_listing_cleaning(spark: SparkSession, data_dir: str, database: str | None = None,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Whole staged cleaning, publishing each stage; returns the offer summary.

    Without ``database`` the tables go to a new one under the session's
    ``spark.checkpoint.dir``."""
    return run_staged_cleaning(spark, data_dir, database or catalog.new_database(spark), rules)


def restart_staged_cleaning(spark: SparkSession, data_dir: str, database: str | None = None,
                            rules: Rules = DEFAULT_RULES, stop_after: str = "logical") -> DataFrame:
    """Stop the staged cleaning after ``stop_after``, then start it again on
    the same input and database; the restart finishes the remaining stages."""
    database = database or catalog.new_database(spark)
    try:
        run_staged_cleaning(spark, data_dir, database, rules, stop_after=stop_after)
    except StopRequested:
        pass
    return run_staged_cleaning(spark, data_dir, database, rules)


def publish_listing_tables(spark: SparkSession, data_dir: str, database: str | None = None,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publish the stages of the cleaning and both regional reports as named tables.

    Every run reads the input anew and replaces each table whole.  Returns
    ``published_counts``."""
    database = database or catalog.new_database(spark)
    run_staged_cleaning(spark, data_dir, database, rules, resume=False)
    lookup = regions.region_lookup(inputs.territories(spark, data_dir))
    priced = spark.table(f"`{database}`.`priced_listings`")
    catalog.publish(report.offer_summary_by_region(priced, lookup, rules), database, "regional_offer_summary")
    typed = report.typed_unique_listings(inputs.listings(spark, data_dir), rules)
    prices = report.regional_stats(report.with_region(typed, lookup, rules))
    catalog.publish(prices, database, "regional_price_report")
    return published_counts(spark, database)


def published_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows and distinct ids of every table that ``publish_listing_tables`` has published so far."""
    rows = []
    for step, name in enumerate((*STAGE_TABLES, "regional_offer_summary", "regional_price_report"), 1):
        found = catalog.details(spark, database, name)
        if found:
            ids = found.get("unique_ids")
            rows.append((step, name, int(found["total_rows"]), ids and int(ids)))
    return spark.createDataFrame(rows, "step int, table_name string, total_rows bigint, unique_ids bigint")


def _stage_rows(agg: DataFrame, rows: list[tuple[int, str, str | None, str | None]]) -> DataFrame:
    """Explode a one-row aggregate into (step, stage, total_rows, unique_ids) rows."""
    def col(name):
        return F.col(name).cast("bigint") if name else F.lit(None).cast("bigint")

    structs = [
        F.struct(F.lit(step).alias("step"), F.lit(stage).alias("stage"),
                 col(total).alias("total_rows"), col(ids).alias("unique_ids"))
        for step, stage, total, ids in rows
    ]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def cleaning_funnel(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows and distinct ids left after each stage, and the share each removed.

    Two aggregates do all the counting: one over raw rows (raw and residential
    row counts, distinct raw ids) and one over the unique rows, where ids are
    already distinct, so a count of non-NULL ids is the distinct count (and the
    residential stage's distinct ids)."""
    raw = inputs.listings(spark, data_dir)
    raw_counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("id").alias("raw_ids"),
        F.sum(F.when(clean.residential_pred(rules=rules), 1).otherwise(0)).alias("res_rows"),
    )
    geo = clean.geoarea_pred(rules)
    logi = geo & clean.logical_pred(rules)
    pri = logi & clean.band_pred(ratio=price_per_m2("data_priceTotal", "data_livingArea"), rules=rules)
    has_id = F.col("id").isNotNull()

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    uniq = ops.unique(ops.residential(raw, rules), rules, whole_rows=False)
    uniq_counts = uniq.agg(
        F.count(F.lit(1)).alias("u_rows"), n(has_id).alias("u_ids"),
        n(geo).alias("g_rows"), n(geo & has_id).alias("g_ids"),
        n(logi).alias("l_rows"), n(logi & has_id).alias("l_ids"),
        n(pri).alias("p_rows"), n(pri & has_id).alias("p_ids"),
    )
    rows = _stage_rows(raw_counts, [(1, "raw", "raw_rows", "raw_ids"), (2, "residential", "res_rows", None)])
    rows = rows.unionByName(_stage_rows(uniq_counts, [
        (2, "residential", None, "u_ids"), (3, "unique", "u_rows", "u_ids"), (4, "geoarea", "g_rows", "g_ids"),
        (5, "reduced", "g_rows", "g_ids"), (6, "logical", "l_rows", "l_ids"), (7, "priced", "p_rows", "p_ids"),
    ]))
    funnel = rows.groupBy("step", "stage").agg(
        F.coalesce(F.max("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.max("unique_ids"), F.lit(0)).cast("bigint").alias("unique_ids"),
    )
    # Seven rows: a window over all of them is trivially small.
    prev = F.lag("total_rows").over(Window.orderBy("step"))
    return funnel.select(
        F.col("step").cast("int"), "stage", "total_rows", "unique_ids",
        percent_2dp(prev - F.col("total_rows"), prev).alias("removed_pct"),
    ).orderBy("step")
