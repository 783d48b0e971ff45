"""Jobs of (spark, root) that apply the operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillspark.llm import (boilerplate_lines, byte_pairs, decontamination, hilbert_shards, lattice_model, mixture, near_duplicates,
                           token_alignment, token_counts, token_files, toxic_passages, vector_search)

TOXIC_FROM = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def encode_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token ids and list what the files hold."""
    return token_files.read_token_files(spark, token_files.write_token_files(_table(spark, root, "documents")))


def count_subword_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and subword tokens of every document."""
    return token_counts.count_tokens(_table(spark, root, "documents"))


def score_with_lattice_model(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under the subword lattice model."""
    return lattice_model.score_documents(_table(spark, root, "documents"))


def shard_along_curve(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to 40 shards in Hilbert-curve order and list the shards' contents."""
    return hilbert_shards.shard_contents(_table(spark, root, "documents"), 40)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), width=4, percent=80)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from two thirds of the labels."""
    docs, held_out = _table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxic_passages.fit(docs, _table(spark, root, "labels").where(~held_out))
    return toxic_passages.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def clean_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return boilerplate_lines.remove_shared_lines(_table(spark, root, "documents"))


def mix_to_weights(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture by source weights takes of every document."""
    return mixture.taken_words(_table(spark, root, "documents"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector."""
    return vector_search.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def encode_and_decode_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text that they decode to."""
    encoded = _table(spark, root, "documents").select("doc_id", byte_pairs.encode(spark, "text").alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decode(spark, "ids"), 256).alias("decoded_sha256"))


def align_two_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, with a digest of the groups."""
    aligned = token_alignment.align_tokens(_table(spark, root, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups"), 256))
    return token_alignment.score_links(aligned.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"),
        "n_group_links")
