"""The corpus operators applied to whole tables of a data folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.llm.decontamination import contaminated
from parcela.llm.exact_dedup import exact_copies, one_spaced
from parcela.llm.language_model import score_texts
from parcela.llm.line_dedup import drop_repeated_lines
from parcela.llm.ngram_join import similar_groups
from parcela.llm.personal_data import personal_spans, span_list
from parcela.llm.quality_rules import BASE, STANDARD, insult_weights, passes, rule_ledger
from parcela.llm.sharding import shard_documents
from parcela.llm.source_mixing import mix_sources
from parcela.llm.suffix_blocks import remove_repeats
from parcela.llm.target_resampling import resample

#: Texts of one shard, in UTF-8 bytes.
SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that each source's share follows the square root of its size."""
    return mix_sources(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item that they cover."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line of any document."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the base measurements, every rule's failure bit, and the standard policy's verdict."""
    docs = _table(spark, data_dir, "documents")
    ledger = rule_ledger(docs, ["doc_id"], insults=insult_weights(docs, _table(spark, data_dir, "labels")))
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger.select(
        "doc_id",
        *(F.col(f"ledger.{m}") for m in base),
        (~passes(BASE)).alias("base_failed"),
        passes(STANDARD).alias("kept"),
        F.col("ledger.failed").alias("failed_rules"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the size of its shingle set and the group of similar documents that it belongs to."""
    return similar_groups(_table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its log10 probability under word counts and under the language model."""
    return score_texts(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document what is left after the removal of passages that stand elsewhere too."""
    return remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its strict spans of personal data, counted and digested, and all spans with those learned."""
    spans = personal_spans(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id",
        *(count(kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.concat("base", "added")).alias("spans"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return shard_documents(_table(spark, data_dir, "documents"), SHARD_BYTES)


def run_digests(runs: DataFrame) -> DataFrame:
    """Per document the number of its repeated word runs, the strongest one, and digests of all runs and of what is left."""
    line = lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    strongest = F.col("strongest")
    return runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(strongest[c].alias(c) for c in ("start", "length", "period")),
        F.floor(strongest["length"] * 1000 / strongest["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how much its words are like the benchmark's, and its place among the tenth that is drawn."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the first one with the same text, and the digest of that text."""
    digest = F.sha2(one_spaced("text"), 256).alias("text_sha256")
    copies = exact_copies(_table(spark, data_dir, "documents").select("doc_id", "text", digest))
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
