"""Link-graph tables and graph profiles.

Most profiles are one ``groupBy`` over a union of narrow rows (titles and
edges tagged with what they contribute).  That replaces a distinct, a join and
a second aggregate with a single shuffle whose map side already combines the
rows of popular pages, so hub targets do not pile up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.functions.text import links_of, namespace_of, variant_key
from surfrank.operators.extract import (
    dedupe_links,
    extract_titles,
    page_edges,
    split_untitled,
)
from surfrank.session import cut_lineage


@dataclass
class LinkGraph:
    """The tables derived from a page dump, all lazy.

    ``lines``: every line with its ``page`` (null without a title).
    ``kept`` / ``rejected``: usable lines and rejects with a ``reason``.
    ``links``: cleaned non-self link occurrences ``(line_id, ordinal, src, dst)``.
    ``edges``: distinct ``(src, dst, occurrences)``.
    ``titles``: distinct titles ``(page)``.
    """

    lines: DataFrame
    kept: DataFrame
    rejected: DataFrame
    links: DataFrame
    edges: DataFrame
    titles: DataFrame


def link_graph(docs: DataFrame, carry: list[str] | None = None) -> LinkGraph:
    """Build the graph tables of a dump ``(line_id, value, ...)``."""
    carry = ["line_id"] if carry is None else carry
    lines = extract_titles(docs)
    kept, rejected = split_untitled(lines)
    links = page_edges(kept, carry)
    return LinkGraph(
        lines=lines,
        kept=kept,
        rejected=rejected,
        links=links,
        edges=dedupe_links(links),
        titles=kept.select("page").distinct(),
    )


def title_links(kept: DataFrame) -> DataFrame:
    """Titles and edges in one table, from one pass over the lines: ``(page, dst, occurrences)``.

    Each title has one row without ``dst``, and one for each distinct page it
    links to.
    """
    targets = F.filter(links_of("value"), lambda t: t != F.col("page"))
    rows = kept.select("page", F.explode(F.concat(F.array(F.lit(None).cast("string")), targets)).alias("dst"))
    return rows.groupBy("page", "dst").agg(F.count("*").alias("occurrences"))


def store_graph(graph: LinkGraph) -> LinkGraph:
    """The same graph with its titles and edges stored, for jobs that read them several times."""
    rows = cut_lineage(title_links(graph.kept))
    edges = rows.filter("dst is not null").select(F.col("page").alias("src"), "dst", "occurrences")
    return replace(graph, titles=rows.filter("dst is null").select("page"), edges=edges)


def adjacency(kept: DataFrame) -> DataFrame:
    """`build_graph` straight from titled lines, which are read once."""
    rows = title_links(kept).groupBy("page").agg(F.array_sort(F.collect_list("dst")).alias("outlinks"))
    return rows.select("page", "outlinks", F.size("outlinks").cast("long").alias("out_degree"))


def build_graph(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """One adjacency row per title: ``(page, outlinks, out_degree)``.

    ``outlinks`` is sorted by code point and empty, never null, for a page
    without links.  One shuffle on page over titles and distinct edges.
    """
    rows = titles.select("page", F.lit(None).cast("string").alias("dst")).unionByName(
        edges.select(F.col("src").alias("page"), "dst")
    )
    adj = rows.groupBy("page").agg(F.array_sort(F.collect_list("dst")).alias("outlinks"))
    return adj.select("page", "outlinks", F.size("outlinks").cast("long").alias("out_degree"))


def out_degree(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page, out_degree)`` for every title; targets without a page count."""
    rows = titles.select("page", F.lit(0).alias("n")).unionByName(edges.select(F.col("src").alias("page"), F.lit(1).alias("n")))
    return rows.groupBy("page").agg(F.sum("n").cast("long").alias("out_degree"))


def node_set(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node once: ``(page, has_page)``; titles plus all link targets."""
    rows = titles.select("page", F.lit(1).alias("t")).unionByName(edges.select(F.col("dst").alias("page"), F.lit(0).alias("t")))
    return rows.groupBy("page").agg((F.max("t") == 1).alias("has_page"))


def node_degrees(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page, has_page, in_degree, out_degree)`` for every node, one shuffle."""
    rows = (
        titles.select("page", F.lit(1).alias("t"), F.lit(0).alias("i"), F.lit(0).alias("o"))
        .unionByName(edges.select(F.col("dst").alias("page"), F.lit(0).alias("t"), F.lit(1).alias("i"), F.lit(0).alias("o")))
        .unionByName(edges.select(F.col("src").alias("page"), F.lit(0).alias("t"), F.lit(0).alias("i"), F.lit(1).alias("o")))
    )
    return rows.groupBy("page").agg(
        (F.max("t") == 1).alias("has_page"),
        F.sum("i").cast("long").alias("in_degree"),
        F.sum("o").cast("long").alias("out_degree"),
    )


def in_degree(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page, has_page, in_degree)``: distinct linking pages per node."""
    rows = titles.select("page", F.lit(1).alias("t"), F.lit(0).alias("i")).unionByName(
        edges.select(F.col("dst").alias("page"), F.lit(0).alias("t"), F.lit(1).alias("i"))
    )
    return rows.groupBy("page").agg((F.max("t") == 1).alias("has_page"), F.sum("i").cast("long").alias("in_degree"))


def degree_distribution(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """Histogram ``(kind, degree, nodes)`` of out-degrees of titles and in-degrees of nodes."""
    deg = node_degrees(titles, edges)
    out_h = deg.filter("has_page").groupBy(F.col("out_degree").alias("degree")).agg(F.count("*").alias("nodes"))
    in_h = deg.groupBy(F.col("in_degree").alias("degree")).agg(F.count("*").alias("nodes"))
    return out_h.select(F.lit("out").alias("kind"), "degree", "nodes").unionByName(
        in_h.select(F.lit("in").alias("kind"), "degree", "nodes")
    )


def red_links(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """Targets with no page: ``(target, linking_pages, occurrences)``."""
    rows = titles.select("page", F.lit(1).alias("t"), F.lit(0).alias("s"), F.lit(0).cast("long").alias("occ")).unionByName(
        edges.select(F.col("dst").alias("page"), F.lit(0).alias("t"), F.lit(1).alias("s"), F.col("occurrences").cast("long").alias("occ"))
    )
    agg = rows.groupBy("page").agg(F.max("t").alias("t"), F.sum("s").alias("s"), F.sum("occ").alias("occ"))
    return agg.filter(F.col("t") == 0).select(
        F.col("page").alias("target"), F.col("s").cast("long").alias("linking_pages"), F.col("occ").cast("long").alias("occurrences")
    )


def orphan_pages(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """Titles no other page links to, with their out-degree."""
    deg = node_degrees(titles, edges)
    return deg.filter(F.col("has_page") & (F.col("in_degree") == 0)).select("page", "out_degree")


def duplicate_titles(kept: DataFrame) -> DataFrame:
    """Titles carried by two or more lines.

    Distinct values are counted on a SHA-256 digest of each line, so the
    shuffle moves 64 characters per line instead of whole page texts.
    """
    return (
        kept.groupBy("page")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("lines") >= 2)
    )


def namespace_link_counts(edges: DataFrame) -> DataFrame:
    """Edges, distinct targets and distinct sources per link namespace ('' for plain)."""
    return (
        edges.withColumn("namespace", namespace_of("dst"))
        .groupBy("namespace")
        .agg(
            F.count("*").alias("edges"),
            F.count_distinct("dst").alias("targets"),
            F.count_distinct("src").alias("pages"),
        )
    )


def title_variant_groups(nodes: DataFrame) -> DataFrame:
    """Node names that fold to the same key under case, '_' and spacing."""
    return (
        nodes.withColumn("norm", variant_key("page"))
        .groupBy("norm")
        .agg(
            F.array_sort(F.collect_list("page")).alias("variants"),
            F.count("*").alias("variant_count"),
            F.sum(F.col("has_page").cast("long")).alias("titled"),
        )
        .filter(F.col("variant_count") >= 2)
    )


def dump_file_stats(lines: DataFrame) -> DataFrame:
    """Per dump file: lines, titled and rejected lines, links, characters, load times.

    Link occurrences are counted per line from the cleaned link array, so the
    profile needs no explode and a single shuffle on the (few) file names.
    """
    titled = F.coalesce(F.col("page"), F.lit("")) != F.lit("")
    return lines.groupBy("dump_file").agg(
        F.count("*").alias("lines"),
        F.sum(titled.cast("long")).alias("titled_lines"),
        F.sum((~titled).cast("long")).alias("rejected_lines"),
        F.sum(F.when(titled, F.size(links_of("value"))).otherwise(F.lit(0))).cast("long").alias("link_occurrences"),
        F.sum(F.length("value")).cast("long").alias("chars"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
