"""Turns raw documents into sharded training text: quality, near-duplicates, benchmark leaks, source mix, shards.

Each stage takes the documents that the stage before kept, as written to Parquet, and returns documents with the same
columns; the last one adds where each document goes.  Rows are told apart by their whole content, so null or repeated
ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concilia.llm import decontamination, mixing, ngram_join, quality, sharding
from concilia.llm.frames import keyed, read_corpus, rejoined, word_count
from concilia.session import stored

SHARDS = 40


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_corpus(spark, data_dir, "labels"))
    return quality.score_quality(docs, model, "_score").where(F.col("_score") >= quality.THRESHOLD).drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates; texts without words have no duplicates but equal rows."""
    groups = ngram_join.near_duplicates(keyed(docs).select(F.col("_key").alias("doc_id"), "text"))
    return rejoined(docs, groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct())


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    rows = keyed(docs)
    leaks = decontamination.benchmark_leaks(rows.select(F.col("_key").alias("doc_id"), "text"), read_corpus(spark, data_dir, "benchmark"))
    return rows.join(stored(leaks.select(F.col("doc_id").alias("_key")).distinct(), "leaks"), "_key", "left_anti").drop("_key")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or drops documents so that each source's words come near its target."""
    sizes = keyed(docs).select(F.col("_key").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(stored(sizes, "sizes"), mixing.standard_weight)
    copies = mixed.select(F.col("doc_id").alias("_key"), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"))
    return rejoined(docs, copies).drop("_copy")


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``shard`` and ``slot``: equal texts share a shard, and shards are even."""
    docs = docs.drop("shard", "slot")
    light = keyed(docs).select("_key", sharding.text_link().alias("link"), F.monotonically_increasing_id().alias("node"))
    return rejoined(docs, sharding.assign_shards(stored(light, "sizes"), SHARDS).select("_key", "shard", "slot"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_leaked_benchmarks),
    ("source_mix", mix_by_source),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
