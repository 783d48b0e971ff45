"""Prepare a document corpus for training: drop toxic and repeated documents and benchmark leaks, mix sources, shard.

Each stage takes (spark, documents, root) and returns documents. ``run`` writes every stage's result to the
shared folder and hands the written table to the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillspark.llm import decontamination, hilbert_shards, mixture, near_duplicates, toxic_passages
from tillspark.llm.queries import TOXIC_FROM
from tillspark.llm.text import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that score under the toxicity threshold. The model learns from the labels of ``root``."""
    model = toxic_passages.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxic_passages.toxicity(spark, model, F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.remove_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents without passages of the benchmark in ``root``."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's words by its weight. A document is repeated or cut where its source's target says so."""
    return mixture.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard and slot of each document in Hilbert-curve order."""
    return hilbert_shards.assign_shards(docs, 40)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("decontamination", drop_benchmark_leaks),
          ("mixture", mix_sources), ("shards", shard)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), name.replace(" ", "-"))
    return docs
