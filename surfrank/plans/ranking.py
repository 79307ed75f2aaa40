"""Ranking jobs built on the iteration engine.

``pagerank`` iterates the project's recurrence from the seed state of a link
graph; the other functions derive reports from its result, restart saved
runs, or run the standard normalised variant on the same graph.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surfrank.operators.graph import LinkGraph, build_graph, node_set
from surfrank.operators.state import empty_links
from surfrank.plans.engine import RankParams, RankResult, iterate
from surfrank.plans.path_sums import ranks_by_paths, settled_ranks
from surfrank.sources.ranking import ranking_order

DEFAULT_CAP = 100


def seed_inputs(graph: LinkGraph, initial_rank: float = 0.15) -> tuple[DataFrame, DataFrame]:
    """Seed state rows and edge table of a link graph."""
    r0 = F.lit(float(initial_rank))
    start = graph.titles.select("page", r0.alias("rank"), r0.alias("prev_rank"))
    edges = graph.edges.select("src", "dst", F.lit(1).cast("long").alias("mult"))
    return start, edges


def pagerank(
    graph: LinkGraph,
    max_iterations: int = DEFAULT_CAP,
    params: RankParams = RankParams(),
    *,
    keep_history: bool = False,
    buckets: int | None = None,
    hot_source_edges: int | None = None,
) -> RankResult:
    """Iterate from the seed state to convergence or ``max_iterations``.

    Step 1 moves no dangling mass; later steps spread it over ``N``, the node
    count after step 1.  Convergence is tested after steps 4, 7, 10, ...; at
    least one step runs even with a cap below one.
    """
    cap = max(1, int(max_iterations))
    if params.initial_rank <= params.base and not params.balanced:
        return ranks_by_paths(graph, cap, params, keep_history=keep_history, buckets=buckets, hot_source_edges=hot_source_edges)
    start, edges = seed_inputs(graph, params.initial_rank)
    return iterate(
        start,
        edges,
        {(): (0, cap)},
        params=params,
        buckets=buckets,
        hot_source_edges=hot_source_edges,
        keep_history=keep_history,
        purpose="pagerank",
    )


def pagerank_table(graph: LinkGraph, result: RankResult) -> DataFrame:
    """``(page, rank, prev_rank, outlinks, steps, converged)`` of the final state."""
    adj = build_graph(graph.titles, graph.edges).select("page", "outlinks")
    steps = int(result.final_step[()])
    conv = bool(result.converged[()])
    return result.state.join(adj, "page", "left").select(
        "page",
        "rank",
        "prev_rank",
        F.coalesce("outlinks", empty_links()).alias("outlinks"),
        F.lit(steps).cast("int").alias("steps"),
        F.lit(conv).alias("converged"),
    )


def ranking(result: RankResult) -> DataFrame:
    """``(rank, page)`` of the final state, highest rank first, ties by page."""
    return result.state.select("rank", "page").orderBy(*ranking_order())


def rank_history(result: RankResult) -> DataFrame:
    """``(page, step, rank)`` for every node after every executed step."""
    if not result.history:
        raise ValueError("run pagerank with keep_history=True")
    frames = [h.select("page", "step", "rank") for h in result.history]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def convergence_trace(spark: SparkSession, result: RankResult) -> DataFrame:
    """Per-step metrics of a keyless run: N, dangling mass used, total rank, change, stop test."""
    schema = T.StructType(
        [
            T.StructField("step", T.IntegerType()),
            T.StructField("n_nodes", T.LongType()),
            T.StructField("dangling_mass", T.DoubleType()),
            T.StructField("total_rank", T.DoubleType()),
            T.StructField("delta", T.DoubleType()),
            T.StructField("checked", T.BooleanType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )
    rows = [
        (m.step, int(m.n_nodes), float(m.dangling_mass), float(m.total_rank), float(m.delta), m.checked, m.converged)
        for m in result.trace
    ]
    return spark.createDataFrame(rows, schema)


def fixed_steps(graph: LinkGraph, steps: int = 10, params: RankParams = RankParams()) -> RankResult:
    """Run exactly ``steps`` steps without any convergence test."""
    no_check = replace(params, first_check=10**9)
    return pagerank(graph, steps, no_check)


def normalized_ranks(result: RankResult) -> DataFrame:
    """``(page, rank, share)``: final ranks scaled to sum to one.

    The total is a single aggregate, broadcast back as a one-row table.
    """
    total = result.state.agg(F.sum("rank").alias("_total"))
    return (
        result.state.withColumn("_one", F.lit(1))
        .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
        .select("page", "rank", (F.col("rank") / F.col("_total")).alias("share"))
    )


def top_ranked(result: RankResult, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked nodes with their 1-based ``position``.

    Spark takes the top ``k`` of each partition and merges them, so only
    ``k`` rows per task ever move.
    """
    top = result.state.select("page", "rank").orderBy(*ranking_order()).limit(int(k))
    from pyspark.sql import Window

    w = Window.orderBy(*ranking_order())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "page", "rank")


def textbook_pagerank(
    graph: LinkGraph,
    damping: float = 0.85,
    tolerance: float = 1e-13,
    max_iterations: int = 400,
) -> RankResult:
    """Standard PageRank: ranks sum to one, dangling rank spread uniformly.

    Solves ``p = (1 - d)/N + d * (M p + D/N)`` over every node of the graph (titles
    and link targets), each rank up to about ``tolerance`` of its value.  Raises if
    that takes more than ``max_iterations`` steps instead of returning unfinished ranks.
    """
    result = settled_ranks(graph, damping, tolerance, max_iterations)
    if not result.converged[()]:
        raise RuntimeError(f"no convergence within {max_iterations} steps")
    return result


def warm_start(graph: LinkGraph, previous: DataFrame, max_iterations: int = DEFAULT_CAP, params: RankParams = RankParams()) -> RankResult:
    """Rank a graph starting from earlier published ranks instead of the initial rank.

    ``previous`` is ``(page, rank)``; nodes it does not cover start at
    ``params.initial_rank``.  The earlier ranks stand for the state after step
    1, so link targets take part and dead ends spread their rank from the start.
    Earlier ranks tell how pages compare, not what they sum to in another graph;
    so every step starts from ranks scaled to the total that fits this one.
    """
    _, edges = seed_inputs(graph)
    r0 = F.lit(float(params.initial_rank))
    start = node_set(graph.titles, graph.edges).select("page", r0.alias("rank"), r0.alias("prev_rank"))
    prev = previous.select("page", F.col("rank").alias("_old"))
    warm = start.join(prev, "page", "left").select(
        "page",
        F.coalesce("_old", "rank").alias("rank"),
        F.coalesce("_old", "prev_rank").alias("prev_rank"),
    )
    return iterate(warm, edges, {(): (1, max(2, int(max_iterations)))}, params=replace(params, balanced=True), purpose="warmstart")


def resume_runs(
    states: DataFrame,
    plan: dict,
    params: RankParams = RankParams(),
    keys: tuple[str, ...] = ("run_id",),
) -> RankResult:
    """Continue several saved runs at once.

    ``states`` holds each run's last complete state ``(*keys, page, rank,
    prev_rank, outlinks)``; ``plan`` maps each run's key tuple to
    ``(last_complete_step, max_iterations)``.  An outlink listed twice carries
    twice the share, as it did when the state was written.
    """
    keys = tuple(keys)
    start = states.select(*keys, "page", "rank", "prev_rank")
    edges = (
        states.select(*keys, F.col("page").alias("src"), F.explode("outlinks").alias("dst"))
        .groupBy(*keys, "src", "dst")
        .agg(F.count("*").alias("mult"))
    )
    return iterate(start, edges, plan, keys=keys, params=params, purpose="resume")
