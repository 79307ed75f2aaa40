"""Distributed rank iteration.

The engine runs the damped random-surfer recurrence over one or more
independent graphs (``keys`` tells them apart, e.g. one graph per run).

Layout, chosen so that a step costs one shuffle:

* Pages take part as 64-bit numbers, hashes of their names, so that no step
  moves or stores a name.  A table of the names is written once, checked for
  two names with one number, and joined to the states that callers see.
* The edge table ``(keys, src, dst, mult)`` is written once as a table
  bucketed by ``(keys, src)``.
* Every step's state ``(keys, node, step, rank, prev_rank, out_degree,
  in_start, is_hot)`` is written as a table bucketed by ``(keys, node)`` with
  the same bucket count.  The edge-to-rank join therefore reads matching
  buckets side by side with no exchange, the shares are combined map-side
  and shuffled once by target, and the join of the shares back onto the
  state again needs no exchange on the state side.
* Sources with a very large out-degree would make one bucket of the edge
  table much larger than the rest.  Their edges are set apart at start-up,
  spread by target, and joined against a broadcast of just those sources'
  ranks.  The threshold guarantees at most ``4 * buckets`` such sources per
  graph, so the broadcast has a proven size bound.
* Writing each step to the shared checkpoint folder cuts the lineage, so a
  lost executor only recomputes one step, and the plan does not grow with
  the number of steps.  The previous step's table is removed only after the
  new one is complete.

Only per-graph scalars (node count, dangling mass, total rank, change) reach
the driver, one small row per graph per step.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surfrank.session import remove_own_folder, scratch_folder

# Largest number of per-graph rows the engine sends to executors as a
# broadcast table (graph keys with their scalars).
MAX_BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class RankParams:
    """Parameters of the recurrence.

    ``r_k(v) = (1 - damping) + damping * inbound_k(v) + D_k / N`` where the
    last term applies from the second step on.  Convergence is tested after
    steps ``first_check``, ``first_check + check_every``, ... only.
    """

    damping: float = 0.85
    initial_rank: float = 0.15
    tolerance: float = 0.001
    check_every: int = 3
    first_check: int = 4
    # Standard normalised PageRank instead: ranks start at 1/N and sum to one,
    # ``r_k = (1 - d)/N + d * inbound + d * D/N`` from the first step on, and
    # ``tolerance`` bounds the absolute L1 change.
    normalized: bool = False
    # Start each step from ranks scaled so that pages with links hold ``N`` in
    # total, as they do once ranks have settled.  Dead ends return all of their
    # rank, so without this a wrong total settles much later than the order.
    balanced: bool = False

    @property
    def base(self) -> float:
        return 1.0 - self.damping

    def is_check_step(self, step: int) -> bool:
        return step >= self.first_check and (step - self.first_check) % self.check_every == 0


@dataclass
class StepMetrics:
    key: tuple
    step: int
    n_nodes: int
    dangling_mass: float
    total_rank: float
    delta: float
    checked: bool
    converged: bool


@dataclass
class RankResult:
    """Outcome of an iteration: final state, stop information and trace."""

    state: DataFrame
    keys: tuple[str, ...]
    final_step: dict
    converged: dict
    trace: list[StepMetrics]
    history: list[DataFrame] = field(default_factory=list)
    store: "TableStore | None" = None

    def release(self) -> None:
        """Remove every table this iteration wrote; the frames become unreadable."""
        if self.store is not None:
            for name in list(self.store.tables):
                self.store.drop(name)

    def stop_info(self, spark: SparkSession) -> DataFrame:
        """One row per graph: its keys, final step and whether it converged."""
        return keyed_frame(
            spark,
            self.keys,
            {k: (self.final_step[k], self.converged[k]) for k in self.final_step},
            [("final_step", T.IntegerType()), ("converged", T.BooleanType())],
        )


def keyed_frame(spark, keys, values: dict, fields) -> DataFrame:
    """Small DataFrame of per-graph values held on the driver."""
    key_fields = [T.StructField(k, T.LongType() if k != "step" else T.IntegerType()) for k in keys]
    schema = T.StructType(key_fields + [T.StructField(n, t) for n, t in fields])
    rows = [tuple(k) + tuple(v) for k, v in values.items()]
    return spark.createDataFrame(rows, schema)


class TableStore:
    """Bucketed tables in ``folder``, by default a new one in the shared checkpoint area.

    The store removes only the folders it wrote itself.
    """

    def __init__(self, spark: SparkSession, buckets: int, purpose: str, folder: str | None = None):
        self.spark = spark
        self.buckets = buckets
        self.folder = folder or scratch_folder(spark, purpose)
        self.tag = uuid.uuid4().hex[:12]
        self.tables: dict[str, str] = {}

    def save(self, df: DataFrame, name: str, by: list[str]) -> DataFrame:
        table = f"surfrank_{self.tag}_{re.sub('[^a-z0-9_]', '_', name)}"
        path = f"{self.folder}/{name}"
        writer = df.write.format("parquet")
        if by:
            writer = writer.bucketBy(self.buckets, *by)
        writer.option("path", path).mode("errorifexists").saveAsTable(table)
        self.tables[name] = table
        return self.spark.table(table)

    def gathered(self, name: str, schema: str, part: str, by: str) -> DataFrame:
        """The tables saved as ``name/part=value`` as one table, in the same buckets."""
        if name not in self.tables:
            table = f"surfrank_{self.tag}_{name}"
            self.spark.sql(
                f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY ({part}) "
                f"CLUSTERED BY ({by}) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{name}'"
            )
            self.spark.catalog.recoverPartitions(table)
            self.tables[name] = table
        return self.spark.table(self.tables[name])

    def drop(self, name: str) -> None:
        table = self.tables.pop(name, None)
        if table is None:
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_own_folder(self.spark, f"{self.folder}/{name}")


def node_number(page: str, seed: int):
    """64-bit number of a page name; another ``seed`` gives other numbers."""
    return F.xxhash64(F.col(page), F.lit(seed))


def _numbered(store: TableStore, start: DataFrame, edges: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, int]:
    """Every page once, with its number and starting ranks, and the seed that gives each page a number of its own."""
    no_rank = F.lit(None).cast("double")
    rows = start.select(*keys, "page", "rank", "prev_rank", F.lit(1).alias("in_start"))
    for end in ("src", "dst"):
        rows = rows.unionByName(
            edges.select(*keys, F.col(end).alias("page"), no_rank.alias("rank"), no_rank.alias("prev_rank"), F.lit(0).alias("in_start"))
        )
    pages = rows.groupBy(*keys, "page").agg(
        F.coalesce(F.max("rank"), F.lit(0.0)).alias("rank"),
        F.coalesce(F.max("prev_rank"), F.lit(0.0)).alias("prev_rank"),
        (F.max("in_start") == 1).alias("in_start"),
    )
    return store_numbered(store, pages, keys)


def store_numbered(store: TableStore, pages: DataFrame, keys: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Distinct ``pages`` stored with their number ``node``, and the seed that gives each a number of its own."""
    seed = 0
    while True:
        numbered = pages.withColumn("node", node_number("page", seed)).repartition(store.buckets, *keys, "node")
        names = store.save(numbered, f"names{seed}", [*keys, "node"])
        if names.groupBy(*keys, "node").count().filter("count > 1").isEmpty():
            return names, seed
        store.drop(f"names{seed}")
        seed += 1


def _key_filter(keys: tuple[str, ...], active: list[tuple]):
    """Column that keeps only the rows of the active graphs."""
    if not keys:
        return None
    if len(keys) == 1:
        return F.col(keys[0]).isin([k[0] for k in active])
    cond = None
    for k in active:
        c = None
        for name, v in zip(keys, k):
            term = F.col(name) == F.lit(v)
            c = term if c is None else c & term
        cond = c if cond is None else cond | c
    return cond


def iterate(
    start: DataFrame,
    edges: DataFrame,
    plan: dict,
    *,
    keys: tuple[str, ...] = (),
    params: RankParams = RankParams(),
    buckets: int | None = None,
    hot_source_edges: int | None = None,
    keep_history: bool = False,
    purpose: str = "rank",
    folder: str | None = None,
    on_step: Callable[[StepMetrics, str, str], None] | None = None,
) -> RankResult:
    """Run the recurrence from ``start`` along ``edges``.

    ``start``: ``(keys, page, rank, prev_rank)``, one row per page present in
    the starting state.  ``edges``: ``(keys, src, dst, mult)``; ``mult`` is how
    many times ``dst`` is listed among ``src``'s outlinks.  ``plan`` maps each
    graph's key tuple (``()`` without keys) to ``(start_step, cap)``: the
    number of the starting state and the last step that may run.

    Pages that are only link targets join the state at the first step; their
    previous rank there is their undamped inbound sum.  With a starting step
    of 0, ``N`` is the node count after step 1 and no dangling mass moves in
    step 1; otherwise ``N`` is the size of the starting state.  ``on_step``
    receives every step's metrics and the folders of its finished state and of
    the page names; the state before is removed only after that.  Both lie in
    ``folder``, if given, where other sessions can read them.
    ``start`` and ``edges`` are read more than once, so costly ones should be stored.
    """
    spark = start.sparkSession
    keys = tuple(keys)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = TableStore(spark, buckets, purpose, folder)
    kcols = [F.col(k) for k in keys]
    d = float(params.damping)
    base = float(params.base)

    names, seed = _numbered(store, start, edges, keys)
    numbered = edges.select(*keys, node_number("src", seed).alias("src"), node_number("dst", seed).alias("dst"), F.col("mult").cast("long"))
    edge_table = store.save(numbered, "edges", [])
    total_edges = edge_table.count()
    threshold = hot_source_edges or max(10_000, math.ceil(total_edges / (4 * buckets)))
    degree = edge_table.groupBy(*keys, "src").agg(F.sum("mult").alias("out_degree"), F.count("*").alias("fan"))
    hot = degree.filter(F.col("fan") > threshold).select(*keys, F.col("src").alias("node"), F.lit(True).alias("is_hot"))
    hot = store.save(hot, "hubs", [])
    hot_count = hot.count()

    def send(hubs: DataFrame) -> DataFrame:
        """Broadcast a table of hubs while it is small; Spark joins larger ones by itself."""
        return F.broadcast(hubs) if hot_count <= MAX_BROADCAST_KEYS else hubs

    # Partitioning by the bucket columns first gives each bucket one file.
    edges_normal, edges_hot = edge_table, None
    if hot_count:
        hot_src = send(hot.select(*keys, F.col("node").alias("src")))
        edges_normal = edge_table.join(hot_src, [*keys, "src"], "left_anti")
        edges_hot = edge_table.join(hot_src, [*keys, "src"], "left_semi").repartition(buckets, *keys, "dst")
        edges_hot = store.save(edges_hot, "edges_hot", [*keys, "dst"])
    edges_normal = store.save(edges_normal.repartition(buckets, *keys, "src"), "edges_normal", [*keys, "src"])

    # Starting state: every page, with its number of links.
    nodes = names.drop("page").join(degree.select(*keys, F.col("src").alias("node"), "out_degree"), [*keys, "node"], "left")
    nodes = nodes.withColumn("out_degree", F.coalesce("out_degree", F.lit(0).cast("long")))
    if hot_count:
        nodes = nodes.join(send(hot), [*keys, "node"], "left")
    else:
        nodes = nodes.withColumn("is_hot", F.lit(None).cast("boolean"))
    nodes = nodes.withColumn("is_hot", F.coalesce("is_hot", F.lit(False)))

    starts = {k: v[0] for k, v in plan.items()}
    caps = {k: v[1] for k, v in plan.items()}
    if keys:
        step_map = F.broadcast(keyed_frame(spark, keys, {k: (s,) for k, s in starts.items()}, [("step", T.IntegerType())]))
        nodes = nodes.join(step_map, list(keys))
    else:
        nodes = nodes.withColumn("step", F.lit(starts[()]).cast("int"))
    state_cols = [*keys, "node", "step", "rank", "prev_rank", "out_degree", "in_start", "is_hot"]
    state = store.save(nodes.select(*state_cols), "step0", [*keys, "node"])
    state_name = "step0"
    store.drop("edges")

    if params.normalized:
        sizes = _metrics(state, keys)
        n_all = {k: v["n"] for k, v in sizes.items()}
        if keys:
            inv = F.broadcast(keyed_frame(spark, keys, {k: (1.0 / n,) for k, n in n_all.items()}, [("_inv", T.DoubleType())]))
            uniform = state.join(inv, list(keys))
        else:
            uniform = state.withColumn("_inv", F.lit(1.0 / n_all[()]) if n_all.get(()) else F.lit(0.0))
        uniform = uniform.select(
            *keys, "node", "step", F.col("_inv").alias("rank"), F.col("_inv").alias("prev_rank"), "out_degree",
            F.lit(True).alias("in_start"), "is_hot",
        )
        state = store.save(uniform, "step0n", [*keys, "node"])
        store.drop(state_name)
        state_name = "step0n"

    # Per-graph size of the starting state, and its dangling mass.
    start_stats = _metrics(state, keys, in_start_only=True)
    n_fixed = {k: start_stats[k]["n"] for k in plan if (starts[k] > 0 or params.normalized) and k in start_stats}
    prev_dangling = {k: start_stats.get(k, {}).get("dangling", 0.0) for k in plan}
    prev_linked = {k: start_stats.get(k, {}).get("total", 0.0) - prev_dangling[k] for k in plan}

    current = dict(starts)
    done: dict = {}
    converged: dict = {}
    trace: list[StepMetrics] = []
    history: list[DataFrame] = []
    final_tables: dict = {}
    active = [k for k in plan if current[k] < caps[k]]
    for k in plan:
        if k not in active:
            done[k] = current[k]
            converged[k] = False
            final_tables.setdefault(state_name, []).append(k)
    seed_name = state_name

    def named(state: DataFrame) -> DataFrame:
        """A state with page names for numbers; both tables have the same buckets."""
        return state.join(names.select(*keys, "node", "page"), [*keys, "node"]).select(*keys, "page", *state_cols[len(keys) + 1 :])

    while active:
        flt = _key_filter(keys, active)
        prev = state if flt is None else state.filter(flt)
        first = {k: current[k] == 0 and not params.normalized for k in active}
        # Link targets join at the first step that runs, also when a saved run goes on.
        joining = {k: current[k] == starts[k] and not params.normalized for k in active}
        extra, bases, scales = {}, {}, {}
        for k in active:
            n_k = n_fixed.get(k)
            scales[k] = n_k / prev_linked[k] if params.balanced and n_k and prev_linked[k] > 0 else 1.0
            prev_dangling[k] *= scales[k]
            if params.normalized:
                extra[k] = d * prev_dangling[k] / n_k if n_k else 0.0
                bases[k] = base / n_k if n_k else 0.0
            else:
                extra[k] = 0.0 if first[k] else (prev_dangling[k] / n_k if n_k else 0.0)
                bases[k] = base

        senders = prev.filter(F.col("out_degree") > 0).select(
            *keys, F.col("node").alias("src"), (F.col("rank") / F.col("out_degree")).alias("unit")
        )
        shares = edges_normal.join(senders.hint("shuffle_hash"), [*keys, "src"]).select(
            *keys, "dst", (F.col("unit") * F.col("mult")).alias("share")
        )
        if edges_hot is not None:
            hot_senders = send(
                prev.filter("is_hot").select(*keys, F.col("node").alias("src"), (F.col("rank") / F.col("out_degree")).alias("unit"))
            )
            shares = shares.unionByName(
                edges_hot.join(hot_senders, [*keys, "src"]).select(*keys, "dst", (F.col("unit") * F.col("mult")).alias("share"))
            )
        inbound = shares.groupBy(*keys, "dst").agg(F.sum("share").alias("inbound")).withColumnRenamed("dst", "node")
        joined = prev.join(inbound.hint("shuffle_hash"), [*keys, "node"], "left")
        if keys:
            scal = F.broadcast(
                keyed_frame(
                    spark, keys, {k: (extra[k], bases[k], scales[k], joining[k]) for k in active},
                    [("extra", T.DoubleType()), ("base", T.DoubleType()), ("scale", T.DoubleType()), ("joining", T.BooleanType())],
                )
            )
            joined = joined.join(scal, list(keys))
            extra_c, base_c, scale_c, joining_c = F.col("extra"), F.col("base"), F.col("scale"), F.col("joining")
        else:
            extra_c, base_c, scale_c, joining_c = F.lit(extra[()]), F.lit(bases[()]), F.lit(scales[()]), F.lit(joining[()])
        inflow = F.coalesce(F.col("inbound"), F.lit(0.0)) * scale_c
        new_state = joined.select(
            *keys,
            "node",
            (F.col("step") + 1).cast("int").alias("step"),
            (base_c + F.lit(d) * inflow + extra_c).alias("rank"),
            F.when(joining_c & ~F.col("in_start"), inflow).otherwise(F.col("rank") * scale_c).alias("prev_rank"),
            "out_degree",
            "in_start",
            "is_hot",
        )
        step_no = {k: current[k] + 1 for k in active}
        name = f"step{max(step_no.values())}_{uuid.uuid4().hex[:6]}"
        if keys:
            new_table = store.save(new_state, name, [*keys, "node"])
            stats = _metrics(new_table, keys)
        else:
            # One graph: collect the step's scalars while the state is written.
            obs = Observation(f"rank-{name}")
            new_table = store.save(new_state.observe(obs, *_metric_columns()), name, ["node"])
            stats = _stats_of(obs.get, ())

        still = []
        for k in active:
            s = stats.get(k, {"n": 0, "total": 0.0, "delta": 0.0, "dangling": 0.0})
            if first[k] and k not in n_fixed:
                n_fixed[k] = s["n"]
            n = n_fixed.get(k, s["n"])
            if params.normalized:
                checked = True
                conv = s["delta"] <= params.tolerance
            else:
                checked = params.is_check_step(step_no[k])
                conv = checked and s["delta"] <= params.tolerance * n
            trace.append(StepMetrics(k, step_no[k], n, prev_dangling[k] if not first[k] else 0.0, s["total"], s["delta"], checked, conv))
            if on_step:
                on_step(trace[-1], f"{store.folder}/{name}", f"{store.folder}/names{seed}")
            prev_dangling[k], prev_linked[k] = s["dangling"], s["total"] - s["dangling"]
            current[k] = step_no[k]
            if conv or current[k] >= caps[k] or s["n"] == 0:
                done[k] = current[k]
                converged[k] = conv
                final_tables.setdefault(name, []).append(k)
            else:
                still.append(k)
        if keep_history:
            history.append(named(new_table))
        elif state_name not in final_tables:
            store.drop(state_name)
        state, state_name = new_table, name
        active = still

    finals = []
    for name, ks in final_tables.items():
        df = store.spark.table(store.tables[name])
        if name == seed_name:  # no step ran, so no link target has joined
            df = df.filter("in_start")
        flt = _key_filter(keys, ks)
        finals.append(df if flt is None else df.filter(flt))
    final = finals[0]
    for df in finals[1:]:
        final = final.unionByName(df)
    return RankResult(named(final), keys, done, converged, trace, history, store)


def _metric_columns():
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("rank").alias("total"),
        F.sum(F.abs(F.col("rank") - F.col("prev_rank"))).alias("delta"),
        F.sum(F.when(F.col("out_degree") == 0, F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
    ]


def _stats_of(row, key: tuple) -> dict:
    n = row["n"] or 0
    if n == 0:
        return {}
    return {key: {"n": n, "total": row["total"] or 0.0, "delta": row["delta"] or 0.0, "dangling": row["dangling"] or 0.0}}


def _metrics(state: DataFrame, keys: tuple[str, ...], in_start_only: bool = False) -> dict:
    """Per-graph node count, total rank, change and dangling mass of a state."""
    df = state.filter(F.col("in_start")) if in_start_only else state
    rows = df.groupBy(*keys).agg(*_metric_columns()).collect()
    out = {}
    for r in rows:
        out.update(_stats_of(r, tuple(r[c] for c in keys)))
    return out
