"""Quick profiles of a dump before paying for a full graph build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.operators.graph import LinkGraph, node_degrees

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_targets(graph: LinkGraph, log_registers: int = 16) -> DataFrame:
    """Estimated distinct titles, link targets and nodes, in one pass.

    HyperLogLog sketches are merged map-side; no distinct or dedupe shuffle
    runs.  Targets are read from the cleaned, non-self link occurrences, which
    have the same distinct targets as the deduplicated edge list.
    """
    names = graph.kept.select(F.col("page").alias("name"), F.lit(True).alias("is_title")).unionByName(
        graph.links.select(F.col("dst").alias("name"), F.lit(False).alias("is_title"))
    )
    return names.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("is_title"), F.col("name")), log_registers)).cast("long").alias("distinct_titles"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(~F.col("is_title"), F.col("name")), log_registers)).cast("long").alias("distinct_targets"),
        F.hll_sketch_estimate(F.hll_sketch_agg("name", log_registers)).cast("long").alias("distinct_nodes"),
    )


def approx_in_degree_quantiles(graph: LinkGraph, accuracy: int = 10_000) -> DataFrame:
    """Approximate in-degree quantiles over all nodes, plus the exact maximum.

    ``percentile_approx`` with accuracy ``a`` keeps the rank error within
    ``1/a`` of the node count.
    """
    deg = node_degrees(graph.titles, graph.edges)
    agg = deg.agg(
        F.percentile_approx("in_degree", QUANTILES, accuracy).alias("qs"),
        F.max("in_degree").alias("top"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES], F.lit(1.0))
    vals = F.concat(F.col("qs"), F.array(F.col("top")))
    return agg.select(F.explode(F.arrays_zip(qs.alias("q"), vals.alias("in_degree"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.in_degree").cast("long").alias("in_degree")
    )


def top_linked_targets(graph: LinkGraph, k: int = 100) -> DataFrame:
    """The ``k`` nodes with the most distinct linking pages: ``(page, estimate)``.

    Counts come from the deduplicated edges, aggregated map-side per target,
    and Spark keeps only the top ``k`` per task before merging, so the
    counts are exact and the cost is one extra shuffle of the counts.
    """
    counts = graph.edges.groupBy(F.col("dst").alias("page")).agg(F.count("*").alias("estimate"))
    return counts.orderBy(F.col("estimate").desc(), F.col("page").asc()).limit(int(k))
