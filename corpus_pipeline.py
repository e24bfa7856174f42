"""Prepares a document table for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark items go, sources are mixed to their target shares, and the rest is dealt out to
shards in random order. Each stage's result is written as Parquet and read by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbora.llm.decontamination import decontaminate
from arbora.llm.mixing import mix_sources
from arbora.llm.set_links import one_per_group
from arbora.llm.sharding import shuffle_into_shards
from arbora.llm.toxicity import without_toxic
from arbora.session import read_table, shared_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_per_group(docs, width=5, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix_sources(docs).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return shuffle_into_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the documents with their shard and slot."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
