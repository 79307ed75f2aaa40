"""From dump lines to the edge list.

Each function is one lazy DataFrame transformation; nothing here runs an
action.  Row-wise steps (titles, links, cleaning) are projections and
generators that stay in the scan's stage, so Spark pipelines them without a
shuffle; only :func:`dedupe_links` shuffles, on ``(src, dst)``, which spreads
even a page with a huge number of lines over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.functions.text import clean_link, raw_links_of, title_of

REJECT_NO_TITLE = "no_title"
REJECT_EMPTY_TITLE = "empty_title"


def extract_titles(docs: DataFrame, value: str = "value") -> DataFrame:
    """Add ``page``: the first title of each line, null without one."""
    return docs.withColumn("page", title_of(value))


def title_status(page: str = "page"):
    """Why a line is unusable, or 'ok'."""
    p = F.col(page)
    return (
        F.when(p.isNull(), F.lit(REJECT_NO_TITLE))
        .when(p == F.lit(""), F.lit(REJECT_EMPTY_TITLE))
        .otherwise(F.lit("ok"))
    )


def split_untitled(titled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split titled lines into (kept, rejected).

    Kept lines have a non-empty title.  Rejected lines carry a ``reason``
    column, ``no_title`` or ``empty_title``, so they can be written to a
    quarantine table instead of vanishing.
    """
    status = title_status("page")
    kept = titled.filter(F.coalesce(F.col("page"), F.lit("")) != F.lit(""))
    rejected = titled.filter(F.coalesce(F.col("page"), F.lit("")) == F.lit("")).withColumn("reason", status)
    return kept, rejected


def extract_links(kept: DataFrame, carry: list[str] | None = None, value: str = "value") -> DataFrame:
    """One row per raw link occurrence: ``(*carry, ordinal, src, raw_link)``.

    ``ordinal`` is 1-based within the line.  The whole line is scanned, title
    included.
    """
    carry = ["line_id"] if carry is None else carry
    return kept.select(
        *carry,
        F.col("page").alias("src"),
        F.posexplode(raw_links_of(value)).alias("pos", "raw_link"),
    ).select(*carry, (F.col("pos") + 1).cast("int").alias("ordinal"), "src", "raw_link")


def normalize_links(links: DataFrame) -> DataFrame:
    """Turn raw link text into a ``dst`` target and drop empty targets."""
    cleaned = links.withColumn("dst", clean_link("raw_link")).drop("raw_link")
    return cleaned.filter(F.col("dst") != F.lit(""))


def drop_self_links(edges: DataFrame) -> DataFrame:
    """Remove links whose target equals the source title exactly."""
    return edges.filter(F.col("src") != F.col("dst"))


def dedupe_links(edges: DataFrame) -> DataFrame:
    """One row per distinct ``(src, dst)`` with its number of ``occurrences``."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("occurrences"))


def page_edges(kept: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Cleaned, non-self link occurrences of kept lines, with their ordinal."""
    return drop_self_links(normalize_links(extract_links(kept, carry)))
