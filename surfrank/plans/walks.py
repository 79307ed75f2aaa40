"""Monte Carlo estimate of normalised PageRank from short random walks.

The same number of walkers starts on each node, and all of them take a few
hops.  A walker follows a random outlink, or jumps to a random node when it
stands on one without outlinks.  Where the walkers stand after ``h`` hops is
where a surfer ends who follows links ``h`` times in a row, so the rank is the
mean over all hops, each weighted with the chance of that many links in a row.

Only the number of walkers on each node is kept.  A node's walkers are dealt
evenly over its outlinks and the rest goes to links drawn by a hash, so a page
with a million walkers costs no more than its links, and a retried task deals
them the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.operators.graph import LinkGraph, node_degrees
from surfrank.operators.order import with_positions
from surfrank.session import cut_lineage


def _dealt(total, place, shares, draw):
    """What each of ``shares`` equal places gets of ``total`` walkers."""
    luck = F.pmod(place + F.pmod(draw, shares), shares)
    return F.floor(total / shares) + (luck < total % shares).cast("long")


def random_walk_ranks(
    graph: LinkGraph,
    walks_per_node: int = 64,
    damping: float = 0.85,
    tolerance: float = 0.01,
    seed: int = 17,
) -> DataFrame:
    """``(page, estimate, visits)``; estimates sum to one.

    Hops go on until another one could move the estimates by at most
    ``tolerance`` in total: that is the rank still to be given out times the
    share of walkers that the last hop moved between nodes.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    degrees = node_degrees(graph.titles, graph.edges).select("page", "out_degree")
    nodes = with_positions(degrees, [F.col("page").asc()], name="node")
    links = cut_lineage(with_positions(graph.edges.select("src", "dst"), [F.col("dst").asc()], ["src"], "slot"))
    n_nodes = nodes.count()
    everyone = float(n_nodes * walks_per_node)
    state = cut_lineage(
        nodes.select(
            "page",
            "node",
            "out_degree",
            F.lit(walks_per_node).cast("long").alias("walkers"),
            F.lit(walks_per_node).cast("long").alias("visits"),
            F.lit((1 - damping) / max(n_nodes, 1)).alias("estimate"),
        )
    )
    hop, left, moved = 0, damping, 1.0
    while n_nodes and left * moved > tolerance:
        hop += 1
        lost = state.filter("out_degree = 0").agg(F.coalesce(F.sum("walkers"), F.lit(0))).first()[0]
        senders = state.filter("out_degree > 0 and walkers > 0").select(F.col("page").alias("src"), "out_degree", "walkers")
        arrived = (
            links.join(senders, "src")
            .select("dst", _dealt(F.col("walkers"), F.col("slot"), F.col("out_degree"), F.xxhash64("src", F.lit(hop), F.lit(seed))).alias("n"))
            .filter("n > 0")
            .groupBy(F.col("dst").alias("page"))
            .agg(F.sum("n").alias("arrived"))
        )
        # Nodes are numbered by name; a hash of the number breaks up the order before dealing.
        jumped = F.floor(F.lit(lost) / n_nodes) + (
            F.pmod(F.xxhash64("node", F.lit(hop), F.lit(seed)), F.lit(1 << 30)) < F.lit((lost % n_nodes) / n_nodes * (1 << 30))
        ).cast("long")
        now = F.coalesce("arrived", F.lit(0)) + jumped
        state = cut_lineage(
            state.join(arrived, "page", "left").select(
                "page",
                "node",
                "out_degree",
                now.alias("walkers"),
                (F.col("visits") + now).alias("visits"),
                (F.col("estimate") + now * ((1 - damping) * left / everyone)).alias("estimate"),
                F.abs(now - F.col("walkers")).alias("change"),
            )
        )
        moved = state.agg(F.sum("change")).first()[0] / everyone
        left *= damping
        state = state.drop("change")
    # The rank still to be given out goes where the walkers stand.
    final = state.withColumn("estimate", F.col("estimate") + F.col("walkers") * (left / max(everyone, 1.0)))
    total = final.agg(F.sum("estimate")).first()[0] or 1.0
    return final.select("page", (F.col("estimate") / total).alias("estimate"), "visits")
