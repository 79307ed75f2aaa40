"""Lead links past redirect pages to the pages these stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.session import cut_lineage


def redirect_ends(redirects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each redirect ends, and those that end nowhere.

    ``redirects`` has one row per ``page`` with its target ``dst``.  Each round
    lets every redirect jump to where its target has got to, so the distance
    covered doubles.  Every page on a way that ends is nearer to the end than
    the one before it, so some redirect arrives in each round; once none does,
    the others lead into a loop.  Returns ``(page, dst, hops)``, with the number
    of redirects passed, and ``(page)``.
    """
    ways = cut_lineage(redirects.select("page", "dst", F.lit(1).alias("hops")))
    titles = redirects.select(F.col("page").alias("dst"))
    left = None
    while True:
        open_ways = cut_lineage(ways.join(titles, "dst", "left_semi").select("page", "dst", "hops"))
        n = open_ways.count()
        if n == 0 or n == left:
            return ways.join(open_ways.select("page"), "page", "left_anti").select("page", "dst", "hops"), open_ways.select("page")
        left = n
        onward = ways.select(F.col("page").alias("dst"), F.col("dst").alias("next"), F.col("hops").alias("more"))
        ways = cut_lineage(
            ways.join(onward, "dst", "left").select("page", F.coalesce("next", "dst").alias("dst"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"))
        )


def resolve_redirects(current: DataFrame, redirects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of all pages that are no redirects, led to their ends, and the redirects in loops.

    ``current`` has each page's ``title`` and ``outlinks``.  The first result is
    ``(src, dst, hops)``, with the fewest redirects passed.  Links that end
    nowhere or at their own page are left out.
    """
    ends, loops = redirect_ends(redirects)
    ends, loops = cut_lineage(ends), cut_lineage(loops)
    links = current.join(redirects.select(F.col("page").alias("title")), "title", "left_anti")
    links = links.select(F.col("title").alias("src"), F.explode("outlinks").alias("to")).join(loops.select(F.col("page").alias("to")), "to", "left_anti")
    led = links.join(ends.select(F.col("page").alias("to"), "dst", "hops"), "to", "left")
    led = led.select("src", F.coalesce("dst", "to").alias("dst"), F.coalesce("hops", F.lit(0)).alias("hops")).filter("src != dst")
    return led.groupBy("src", "dst").agg(F.min("hops").cast("int").alias("hops")), loops
