"""Ready-made jobs over a folder of landed tables.

Every function takes a SparkSession and the folder holding the Parquet tables
``dump_lines``, ``state_lines``, ``ranking_lines`` and ``rank_runs`` and returns
a DataFrame.  Jobs that also publish files (rejects, rankings, saved states)
write them to a new folder below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.operators import extract as X
from surfrank.operators import graph as G
from surfrank.operators import runs as R
from surfrank.operators import sketch as K
from surfrank.operators import state as S
from surfrank.operators.structure import link_structure
from surfrank.plans import ranking as P
from surfrank.session import cut_lineage, scratch_folder
from surfrank.sources import state as ST
from surfrank.sources.dump import dump_lines


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def dump_graph(spark: SparkSession, tables_dir: str) -> G.LinkGraph:
    return G.link_graph(table(spark, tables_dir, "dump_lines"))


def stored_graph(spark: SparkSession, tables_dir: str) -> G.LinkGraph:
    """The dump's graph for jobs that read it several times; the dump itself is parsed once."""
    return G.store_graph(dump_graph(spark, tables_dir))


def saved_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.read_rank_state(table(spark, tables_dir, "state_lines"))


def state_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved ``(run_id, step)``, including states whose lines are all malformed."""
    return table(spark, tables_dir, "state_lines").select("run_id", "step").distinct()


STATE_KEYS = ["run_id", "step"]


# ---------------------------------------------------------------- dump scans


def read_page_dump_query(spark, tables_dir):
    return dump_lines(table(spark, tables_dir, "dump_lines"))


def extract_titles_query(spark, tables_dir):
    return X.extract_titles(table(spark, tables_dir, "dump_lines")).select("line_id", "page")


def split_untitled_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    g.rejected.select("line_id", "reason", "value").write.parquet(scratch_folder(spark, "rejects"))
    return g.kept.select("line_id", "page", "value")


def extract_links_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    return X.extract_links(g.kept)


def normalize_links_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    return X.normalize_links(X.extract_links(g.kept))


def drop_self_links_query(spark, tables_dir):
    return dump_graph(spark, tables_dir).links


def dedupe_links_query(spark, tables_dir):
    return dump_graph(spark, tables_dir).edges


def build_graph_query(spark, tables_dir):
    return G.adjacency(dump_graph(spark, tables_dir).kept)


def init_ranks_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    seed = S.init_ranks(g.titles, g.edges)
    folder = scratch_folder(spark, "seed-state")
    ST.write_rank_state_split(seed, f"{folder}/text", f"{folder}/unsafe")
    return seed


def out_degree_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    return G.out_degree(g.titles, g.edges)


def node_set_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    return G.node_set(g.titles, g.edges)


def in_degree_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    return G.in_degree(g.titles, g.edges)


def degree_distribution_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    return G.degree_distribution(g.titles, g.edges)


def red_links_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    return G.red_links(g.titles, g.edges)


def orphan_pages_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    return G.orphan_pages(g.titles, g.edges)


def duplicate_titles_query(spark, tables_dir):
    return G.duplicate_titles(dump_graph(spark, tables_dir).kept)


def dump_file_stats_query(spark, tables_dir):
    return G.dump_file_stats(dump_graph(spark, tables_dir).lines)


def title_variant_groups_query(spark, tables_dir):
    g = dump_graph(spark, tables_dir)
    return G.title_variant_groups(G.node_set(g.titles, g.edges))


def namespace_link_counts_query(spark, tables_dir):
    return G.namespace_link_counts(dump_graph(spark, tables_dir).edges)


def approx_distinct_targets_query(spark, tables_dir):
    return K.approx_distinct_targets(dump_graph(spark, tables_dir))


def approx_in_degree_quantiles_query(spark, tables_dir):
    return K.approx_in_degree_quantiles(dump_graph(spark, tables_dir))


def approx_top_linked_targets_query(spark, tables_dir):
    return K.top_linked_targets(dump_graph(spark, tables_dir))


# ---------------------------------------------------------------- ranking jobs


def pagerank_query(spark, tables_dir):
    g = stored_graph(spark, tables_dir)
    return P.pagerank_table(g, P.pagerank(g))


def rank_history_query(spark, tables_dir):
    return P.rank_history(P.pagerank(stored_graph(spark, tables_dir), keep_history=True))


def convergence_trace_query(spark, tables_dir):
    return P.convergence_trace(spark, P.pagerank(stored_graph(spark, tables_dir)))


def rank_after_ten_steps_query(spark, tables_dir):
    return P.fixed_steps(stored_graph(spark, tables_dir), 10).state.select("page", "rank", "prev_rank")


def normalized_ranks_query(spark, tables_dir):
    return P.normalized_ranks(P.pagerank(stored_graph(spark, tables_dir)))


def top_ranked_pages_query(spark, tables_dir):
    return P.top_ranked(P.pagerank(stored_graph(spark, tables_dir)), 100)


def textbook_pagerank_query(spark, tables_dir):
    res = P.textbook_pagerank(stored_graph(spark, tables_dir))
    return res.state.select("page", F.col("rank").alias("pagerank"))


def approx_pagerank_random_walks_query(spark, tables_dir):
    from surfrank.plans.walks import random_walk_ranks

    return random_walk_ranks(stored_graph(spark, tables_dir))


# ---------------------------------------------------------------- the wiki's structure


def link_structure_query(spark, tables_dir):
    """The mutually linked core of the wiki, what leads into it and what lies behind it."""
    g = stored_graph(spark, tables_dir)
    return link_structure(g.titles, g.edges)


# ---------------------------------------------------------------- saved states


def read_rank_state_query(spark, tables_dir):
    return saved_states(spark, tables_dir)


def rank_contributions_query(spark, tables_dir):
    return S.rank_contributions(saved_states(spark, tables_dir), STATE_KEYS)


def dangling_nodes_query(spark, tables_dir):
    return S.dangling_nodes(saved_states(spark, tables_dir), STATE_KEYS)


def inbound_rank_sum_query(spark, tables_dir):
    return S.inbound_rank_sum(saved_states(spark, tables_dir), STATE_KEYS)


def attach_inbound_query(spark, tables_dir):
    st = saved_states(spark, tables_dir)
    return S.attach_inbound(st, S.inbound_rank_sum(st, STATE_KEYS), STATE_KEYS)


def _per_state(spark, tables_dir, df: DataFrame, defaults: dict) -> DataFrame:
    keys = state_keys(spark, tables_dir)
    out = keys.join(df, STATE_KEYS, "left")
    return out.select(*STATE_KEYS, *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()])


def node_count_query(spark, tables_dir):
    df = S.node_count(saved_states(spark, tables_dir), STATE_KEYS)
    return _per_state(spark, tables_dir, df, {"n_nodes": 0})


def dangling_mass_query(spark, tables_dir):
    df = S.dangling_mass(saved_states(spark, tables_dir), STATE_KEYS)
    return _per_state(spark, tables_dir, df, {"mass": 0.0})


def rank_delta_query(spark, tables_dir):
    df = S.rank_delta(saved_states(spark, tables_dir), STATE_KEYS)
    return _per_state(spark, tables_dir, df, {"delta": 0.0})


def has_converged_query(spark, tables_dir):
    df = S.has_converged(saved_states(spark, tables_dir), STATE_KEYS)
    return _per_state(spark, tables_dir, df, {"delta": 0.0, "threshold": 0.0, "converged": True})


def sort_by_rank_query(spark, tables_dir):
    return S.sort_by_rank(saved_states(spark, tables_dir), STATE_KEYS)


def rank_step_query(spark, tables_dir):
    return S.rank_step(saved_states(spark, tables_dir), STATE_KEYS)


def rank_step_dangling_query(spark, tables_dir):
    return S.rank_step_dangling(saved_states(spark, tables_dir), STATE_KEYS)


def write_rank_state_query(spark, tables_dir):
    """Write every saved state to its own folder and return the written lines."""
    states = saved_states(spark, tables_dir)
    folder = scratch_folder(spark, "states")
    ST.replace_state_folder(spark, states, folder, None, partition_by=STATE_KEYS)
    written = spark.read.text(folder)
    back = ST.parse_state_lines(written).select(*STATE_KEYS, "page", "value")
    return back


def validate_rank_state_query(spark, tables_dir):
    judged = R.validate_rank_state(table(spark, tables_dir, "state_lines"), table(spark, tables_dir, "rank_runs"))
    lines = table(spark, tables_dir, "state_lines")
    lines.join(judged.filter(F.col("status") != "ok").select("state_line_id", "status"), "state_line_id").write.parquet(
        scratch_folder(spark, "state-quarantine")
    )
    return judged


# ---------------------------------------------------------------- rankings



# ---------------------------------------------------------------- reference SQL


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each query that SQL can express.

    The files in ``sql/`` are named after the query they check and read the
    landed tables as views of the same names.
    """
    from pathlib import Path

    folder = Path(__file__).with_name("sql")
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
