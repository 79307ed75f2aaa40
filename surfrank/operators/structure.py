"""The wiki's structure: groups of mutually linked pages, and where they lie around the largest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.operators.graph import node_degrees
from surfrank.session import cut_lineage


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _lowest_along_paths(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Lower each node's ``label`` to the lowest of all nodes from which edges lead to it.

    Only nodes whose label fell in one round send it on in the next.
    """
    labels = labels.select("id", "label", F.lit(True).alias("fell"))
    while True:
        offers = (
            edges.join(labels.filter("fell").select(F.col("id").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        labels = cut_lineage(
            labels.join(offers, "id", "left").select(
                "id", F.least("label", "offer").alias("label"), F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("fell")
            )
        )
        if labels.filter("fell").isEmpty():
            return labels.select("id", "label")


def mutual_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Strongly connected components of ``nodes (id)`` and ``edges (src, dst)``: ``id``, ``label``.

    Each round colours every node with the lowest id that leads to it.  The
    nodes of a colour from which its first node can be reached are that node's
    group.  Other groups lie within one colour too, so only edges between the
    remaining nodes of a colour stay for the next round.  Before that, nodes
    without way in or way out are set aside, as they are groups of their own.
    """
    found, trimmed = None, edges
    while True:
        for _ in range(2):
            trimmed = trimmed.join(trimmed.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            trimmed = trimmed.join(trimmed.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
        trimmed = cut_lineage(trimmed.select("src", "dst"))
        if trimmed.isEmpty():
            break
        ids = trimmed.select(F.col("src").alias("id")).unionByName(trimmed.select(F.col("dst").alias("id"))).distinct()
        colours = _lowest_along_paths(ids.select("id", F.col("id").alias("label")), trimmed)
        sides = [colours.select(F.col("id").alias(c), F.col("label").alias(f"{c}_colour")) for c in ("src", "dst")]
        same = cut_lineage(trimmed.join(sides[0], "src").join(sides[1], "dst").filter("src_colour = dst_colour").select("src", "dst"))
        # Zero spreads backwards from each colour's first node.
        back = _lowest_along_paths(colours.select("id", (F.col("id") != F.col("label")).cast("long").alias("label")), _turned(same))
        group = cut_lineage(colours.join(back.filter("label = 0").select("id"), "id", "left_semi"))
        found = group if found is None else found.unionByName(group)
        done = group.select("id")
        trimmed = same.join(done.withColumnRenamed("id", "src"), "src", "left_anti").join(done.withColumnRenamed("id", "dst"), "dst", "left_anti")
    if found is None:
        return nodes.select("id", F.col("id").alias("label"))
    return cut_lineage(nodes.join(found, "id", "left").select("id", F.coalesce("label", "id").alias("label")))


def link_structure(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """Group and region of every node: ``(page, group_page, group_size, region)``.

    Two pages are in one group if links lead from each to the other.  The core
    is the largest group; of several, that with the smallest page.  ``region``
    is ``core``, ``upstream`` (leads to the core), ``downstream`` (reached from
    it) or ``detached``.  ``group_page`` is the group's smallest page.

    Nodes are numbered from the best connected down, so that the core's hub
    gives its colour to the core in the first round.
    """
    degrees = node_degrees(titles, edges).select("page", F.least("in_degree", "out_degree").alias("links"))
    nodes = cut_lineage(degrees.orderBy(F.desc("links"), "page").select("page", F.monotonically_increasing_id().alias("id")))
    ends = [nodes.select(F.col("page").alias(c), F.col("id").alias(f"{c}_id")) for c in ("src", "dst")]
    links = edges.select("src", "dst").join(ends[0], "src").join(ends[1], "dst").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    links = cut_lineage(links)
    groups = mutual_groups(nodes, links)
    named = nodes.join(groups, "id")
    sizes = cut_lineage(named.groupBy("label").agg(F.min("page").alias("group_page"), F.count("*").alias("group_size")))
    core = sizes.orderBy(F.desc("group_size"), "group_page").select("label").first()
    if core is None:
        return named.select("page", F.col("page").alias("group_page"), F.lit(1).cast("long").alias("group_size"), F.lit("core").alias("region"))
    in_core = F.col("label") == core.label
    start = groups.select("id", (~in_core).cast("int").alias("label"))

    def reached(along: DataFrame, name: str) -> DataFrame:
        return _lowest_along_paths(start, along).select("id", (F.col("label") == 0).alias(name))

    placed = named.join(sizes, "label").join(reached(links, "after"), "id").join(reached(_turned(links), "before"), "id")
    region: Column = F.when(in_core, "core").when(F.col("before"), "upstream").when(F.col("after"), "downstream").otherwise("detached")
    return placed.select("page", "group_page", "group_size", region.alias("region"))
