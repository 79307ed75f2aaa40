"""Single-step operators on typed rank states.

A state is ``(*keys, page, rank, prev_rank, outlinks)``; ``keys`` (for example
``run_id, step``) let one DataFrame hold many independent states, and every
operator works on all of them at once.  Per-state scalars (node count,
dangling mass) are aggregated map-side and joined back on the keys; the
per-state table has one row per state, so adaptive execution broadcasts it
after measuring it and falls back to a shuffle join only when it is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.operators.order import with_positions
from surfrank.sources.ranking import ranking_order

def empty_links():
    """An empty, typed outlink list."""
    return F.array().cast("array<string>")


def init_ranks(titles: DataFrame, edges: DataFrame, initial_rank: float = 0.15) -> DataFrame:
    """Seed state: each title with rank and previous rank ``initial_rank``.

    ``outlinks`` are the page's distinct targets sorted by code point; empty,
    never null, without links.  Targets without a title get no row.
    """
    from surfrank.operators.graph import build_graph

    adj = build_graph(titles, edges)
    r = F.lit(float(initial_rank))
    return adj.select("page", r.alias("rank"), r.alias("prev_rank"), "outlinks")


def rank_contributions(state: DataFrame, keys: list[str]) -> DataFrame:
    """Shares ``(*keys, src, dst, share)`` each node sends along its outlinks.

    A node with ``k`` outlinks sends ``rank / k`` per listed outlink; a target
    listed twice gets twice the share.  Nodes without outlinks send nothing.
    """
    sent = state.filter(F.size("outlinks") > 0).select(
        *keys,
        F.col("page").alias("src"),
        (F.col("rank") / F.size("outlinks")).alias("unit"),
        F.explode("outlinks").alias("dst"),
    )
    return sent.groupBy(*keys, "src", "dst").agg(F.sum("unit").alias("share"))


def inbound_rank_sum(state: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, page, inbound)``: total share arriving at each receiving node."""
    sent = state.filter(F.size("outlinks") > 0).select(
        *keys,
        (F.col("rank") / F.size("outlinks")).alias("unit"),
        F.explode("outlinks").alias("page"),
    )
    return sent.groupBy(*keys, "page").agg(F.sum("unit").alias("inbound"))


def attach_inbound(state: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of a state with its inbound sums.

    ``inbound`` is 0 for nodes nobody links to; a node that only receives
    shares gets its inbound sum as ``prev_rank`` and no outlinks.
    """
    j = state.join(sums, [*keys, "page"], "full")
    return j.select(
        *keys,
        "page",
        F.coalesce("inbound", F.lit(0.0)).alias("inbound"),
        F.coalesce("rank", "inbound").alias("prev_rank"),
        F.coalesce("outlinks", empty_links()).alias("outlinks"),
    )


def _next_step(keys: list[str]) -> list[Column]:
    return [(F.col(k) + 1).cast("int").alias(k) if k == "step" else F.col(k) for k in keys]


def rank_step(state: DataFrame, keys: list[str], damping: float = 0.85) -> DataFrame:
    """One damped update without dangling redistribution (the first step).

    ``rank = (1 - d) + d * inbound``; a ``step`` key is advanced by one.
    """
    att = attach_inbound(state, inbound_rank_sum(state, keys), keys)
    base = 1.0 - float(damping)
    return att.select(
        *_next_step(keys),
        "page",
        (F.lit(base) + F.lit(float(damping)) * F.col("inbound")).alias("rank"),
        "prev_rank",
        "outlinks",
    )


def state_scalars(state: DataFrame, keys: list[str]) -> DataFrame:
    """Per state: ``n_nodes`` (distinct pages), dangling ``mass``, ``delta``, total rank."""
    return state.groupBy(*keys).agg(
        F.count("*").alias("n_nodes"),
        F.coalesce(F.sum(F.when(F.size("outlinks") == 0, F.col("rank"))), F.lit(0.0)).alias("mass"),
        F.coalesce(F.sum(F.abs(F.col("rank") - F.col("prev_rank"))), F.lit(0.0)).alias("delta"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
    )


def rank_step_dangling(state: DataFrame, keys: list[str], damping: float = 0.85) -> DataFrame:
    """One damped update that also spreads the dangling mass evenly.

    ``rank = (1 - d) + d * inbound + D / N`` with ``N`` the state's node count
    and ``D`` the rank of its nodes without outlinks; the last term is added
    undamped to every result row.  An empty state gives no rows.
    """
    att = attach_inbound(state, inbound_rank_sum(state, keys), keys)
    scal = state_scalars(state, keys).select(*keys, (F.col("mass") / F.col("n_nodes")).alias("spread"))
    base = 1.0 - float(damping)
    if keys:
        j = att.join(scal, keys)
    else:
        # A keyless aggregate has exactly one row, so broadcasting it is safe.
        j = att.withColumn("_one", F.lit(1)).join(F.broadcast(scal.withColumn("_one", F.lit(1))), "_one").drop("_one")
    return j.select(
        *_next_step(keys),
        "page",
        (F.lit(base) + F.lit(float(damping)) * F.col("inbound") + F.col("spread")).alias("rank"),
        "prev_rank",
        "outlinks",
    )


def dangling_nodes(state: DataFrame, keys: list[str]) -> DataFrame:
    """State rows without outlinks: ``(*keys, page, rank)``."""
    return state.filter(F.size("outlinks") == 0).select(*keys, "page", "rank")


def node_count(state: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, n_nodes)``: distinct pages per state."""
    return state.groupBy(*keys).agg(F.count_distinct("page").alias("n_nodes"))


def dangling_mass(state: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, mass)``: rank held by nodes without outlinks, 0.0 when none."""
    return state_scalars(state, keys).select(*keys, "mass")


def rank_delta(state: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, delta)``: L1 distance between rank and previous rank."""
    return state_scalars(state, keys).select(*keys, "delta")


def has_converged(state: DataFrame, keys: list[str], tolerance: float = 0.001) -> DataFrame:
    """``(*keys, delta, threshold, converged)``: is delta within tolerance times N."""
    s = state_scalars(state, keys)
    return convergence_of(s, keys, tolerance)


def convergence_of(scalars: DataFrame, keys: list[str], tolerance: float = 0.001) -> DataFrame:
    thr = F.lit(float(tolerance)) * F.col("n_nodes")
    return scalars.select(*keys, "delta", thr.alias("threshold"), (F.col("delta") <= thr).alias("converged"))


def sort_by_rank(state: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, position, rank, page)`` ordered by rank desc, then page, per state."""
    placed = with_positions(state.select(*keys, "rank", "page"), ranking_order(), keys)
    return placed.select(*keys, "position", "rank", "page")
