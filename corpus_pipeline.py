"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

``run`` applies the stages in order.  Each stage is written to Parquet under
the session's checkpoint folder and read again, so a lost executor repeats at
most the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from parcela.llm.decontamination import drop_contaminated
from parcela.llm.ngram_join import keep_one_of_similar
from parcela.llm.quality_rules import insult_weights, keep_clean
from parcela.llm.queries import SHARD_BYTES
from parcela.llm.sharding import shard_documents
from parcela.llm.source_mixing import mix_sources


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return keep_clean(docs, insults=insult_weights(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that links of at least 0.75 Jaccard similarity connect."""
    return keep_one_of_similar(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to their sources' target weights, in random order."""
    return mix_sources(docs).drop("copy")


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard."""
    return shard_documents(docs, SHARD_BYTES)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the result has their columns and ``shard``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = f"{folder}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{base}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
