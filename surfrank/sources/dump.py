"""Page-dump sources: raw text files and landed dump tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_dump(spark: SparkSession, path: str | list[str], line_sep: str | None = None) -> DataFrame:
    """Scan a file, folder or glob of page-dump text, one page per line.

    Returns ``(source_file, value)`` with every line kept as it is: blank
    lines, repeats and junk included.  ``line_sep`` splits records on another
    separator, e.g. ``'</page>'`` for dumps whose pages span several lines.
    """
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths).select(F.input_file_name().alias("source_file"), "value")


def read_dump_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed dump lines ``(line_id, dump_file, loaded_at, value)`` stored as Parquet."""
    return spark.read.parquet(path)


def dump_lines(table: DataFrame) -> DataFrame:
    """One row per landed line with its ``line_id`` and untouched ``value``."""
    return table.select("line_id", "value")
