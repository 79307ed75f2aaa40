"""Turn raw documents into the shards of a training corpus.

The stages run in order, each on all that its predecessor kept: low-quality
documents go, one document of each near-duplicate group stays, documents that
hold benchmark passages go, the sources are mixed to their target weights, and
the rest is cut into shards of equal size.

    from corpus_pipeline import run
    shards = run(spark, "hdfs:///corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.decontaminate import drop_contaminated
from surfrank.llm.mixing import mixed_documents
from surfrank.llm.near_duplicates import drop_near_duplicates
from surfrank.llm.quality import drop_low_quality
from surfrank.llm.sharding import shard_by_bytes
from surfrank.session import scratch_folder

N_SHARDS = 40


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` there."""
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 16).alias("size")
    packed = docs.select("doc_id", size, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    placed = shard_by_bytes(packed, "size", ["doc_id"], N_SHARDS)
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], "shard", "slot")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", keep_uncontaminated),
    ("source mix", mix_to_weights),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and reread."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
