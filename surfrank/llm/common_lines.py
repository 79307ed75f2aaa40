"""Drop lines that many documents share, such as licence notes and page footers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.llm.joins import broadcast_if_small
from surfrank.session import cut_lineage

MIN_CHARS = 20
MIN_DOCS = 3
BLANKS = " \t\n\v\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keyed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line that is long enough: where it stands, and a digest of its key.

    The key is the line without white space at its ends and with A-Z
    lower-cased.  Two hashes of it, 96 bits together, stand for it from here on.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    key = F.translate(F.btrim("line", F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
    return (
        lines.withColumn("line", key)
        .filter(F.length("line") >= min_chars)
        .select("doc_id", "text_hash", "at", F.xxhash64("line").alias("key1"), F.hash("line").alias("key2"))
    )


def common_keys(lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Keys that stand in at least ``min_docs`` documents, with the largest id among these.

    Rows are first counted per key and document, so a line that stands
    everywhere is spread over all tasks before its documents are counted.
    """
    per_doc = lines.groupBy("key1", "key2", "doc_id").agg(F.lit(1).alias("one"))
    per_key = per_doc.groupBy("key1", "key2").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
    return per_key.filter(F.col("docs") >= min_docs).select("key1", "key2", "keeper")


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Take lines that at least ``min_docs`` documents share out of all but one of them.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are left out.
    Lines are compared without white space at their ends and without regard to
    the case of A-Z; those below ``min_chars`` code points always stay.  A
    shared line stays in the document with the largest id that holds it.

    Returns a row per input row: ``doc_id``, ``text`` (the lines that stay, in
    order), ``n_lines`` (before dropping) and ``n_dropped``.  Null and empty
    texts are one empty line.  Rows that repeat an id count as one document,
    and so do all rows without an id, which comes before every other.
    """
    lines = keyed_lines(docs, min_chars)
    common = broadcast_if_small(cut_lineage(common_keys(lines, min_docs)))
    dropped = (
        lines.join(common, ["key1", "key2"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("digest"))
        .agg(F.collect_set("at").alias("dropped"))
    )
    marked = docs.select("doc_id", "text").join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("digest")), "left")
    all_lines = _lines(F.col("text"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped")
    return marked.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(F.array_join(F.transform(stay, lambda i: F.get(all_lines, i)), "\n"))
        .alias("text"),
        F.size(all_lines).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
