"""Ready-made corpus jobs over a folder of tables.

Each function takes ``(spark, tables_dir)``, applies one operator with
production parameters to its whole table, and returns a compact result that
can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.common_lines import drop_common_lines
from surfrank.llm.decontaminate import contamination
from surfrank.llm.fill_middle import fill_in_middle, with_digests
from surfrank.llm.html_text import extract_main_text
from surfrank.llm.language_model import score_language
from surfrank.llm.mixing import mix_sources
from surfrank.llm.nearest import top_k
from surfrank.llm.packing import pack_documents
from surfrank.llm.personal_data import KINDS, find_personal_data, learn_personal_data
from surfrank.llm.quality import is_held_out, learn_quality, score_quality
from surfrank.llm.repeated_runs import collapse_runs
from surfrank.llm.sharding import shard_by_bytes
from surfrank.llm.text_frames import frame_texts

N_SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and its slot there; shards hold nearly equal bytes."""
    docs = _table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    keys = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_by_bytes(keys, "size", ["doc_id", "text_crc32"], N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score; ids held out of training are marked."""
    docs = _table(spark, tables_dir, "documents")
    net = learn_quality(docs, _table(spark, tables_dir, "labels"))
    return score_quality(docs.select("doc_id", "text"), net).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it stands."""
    docs = _table(spark, tables_dir, "documents")
    found = find_personal_data(docs, learn_personal_data(docs))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed matrices of byte ids, 2048 per row."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a recurrent language model and a unigram base."""
    return score_language(_table(spark, tables_dir, "documents"))


def middle_last_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of both texts."""
    return with_digests(fill_in_middle(frame_texts(_table(spark, tables_dir, "documents"))))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because others share them, and a digest of the rest."""
    kept = drop_common_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Each document's strongest run of repeated words, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
