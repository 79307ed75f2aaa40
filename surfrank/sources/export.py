"""Import a wiki's XML export, whose pages span many lines, as one page per line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE, PAGE_END = "<page>", "</page>"


@dataclass
class ImportedExport:
    """``pages``: ``(source_file, value)`` as written; ``never_closed``: pages without an end."""

    pages: DataFrame
    never_closed: int


def export_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per stretch of text up to a page's end, or up to the end of its file.

    Spark reads with the page's end as record separator, so a record that
    crosses the border of two file splits comes whole from the first of them.
    ``opened`` counts the page starts in a record; ``value`` is the text from
    the last of them on, null without any.  ``place`` orders a file's records.
    """
    paths = [path] if isinstance(path, str) else list(path)
    text = spark.read.format("text").option("lineSep", PAGE_END).load(paths)
    file = F.col("_metadata")
    return text.select(
        F.url_decode(file.file_path).alias("source_file"),
        file.file_size.alias("file_bytes"),
        F.struct(file.file_block_start.alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"),
        (F.octet_length("value") + len(PAGE_END)).alias("bytes"),
        F.regexp_count("value", F.lit(PAGE)).alias("opened"),
        F.when(F.contains("value", F.lit(PAGE)), F.concat(F.lit(PAGE), F.substring_index("value", PAGE, -1), F.lit(PAGE_END))).alias("value"),
    )


def import_export(spark: SparkSession, path: str | list[str], output_path: str) -> ImportedExport:
    """Write every closed page of an export as one line of text below ``output_path``.

    A page reaches from ``<page>`` to the next ``</page>`` with no other
    ``<page>`` between.  Its line feeds and carriage returns become spaces;
    text outside pages is dropped.  Each file's pages go to a folder of their
    own, ``pages/file=...``, named by a digest of the file's path, since a path
    may be longer than a folder's name can be; the table ``files`` gives the
    path of each.  The result does not depend on where files are split.

    Only a file's last record can lack its end.  It does if the records, each
    with an end, would make more bytes than the file has.  So a compressed file
    must have something, if only a line feed, after its last page.
    """
    base = output_path.rstrip("/")
    export_records(spark, path).write.parquet(f"{base}/records")
    records = spark.read.parquet(f"{base}/records")
    files = records.groupBy("source_file").agg(F.max("place").alias("last"), (F.sum("bytes") > F.max("file_bytes")).alias("cut"))
    records = records.join(files, "source_file").withColumn("closed", ~(F.col("cut") & (F.col("place") == F.col("last"))))
    pages = records.filter(F.col("closed") & F.col("value").isNotNull())
    digest = F.sha2("source_file", 256).alias("file")
    pages.select(digest, F.translate("value", "\r\n", "  ").alias("value")).write.partitionBy("file").text(f"{base}/pages")
    files.select(digest, "source_file").write.parquet(f"{base}/files")
    never_closed = records.agg(F.sum(F.col("opened") - (F.col("closed") & F.col("value").isNotNull()).cast("int"))).first()[0]
    written = spark.read.schema("value string, file string").text(f"{base}/pages")
    named = written.join(spark.read.parquet(f"{base}/files"), "file")
    return ImportedExport(named.select("source_file", "value"), int(never_closed or 0))
