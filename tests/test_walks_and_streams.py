"""Random-walk estimate against the exact solve; streams against batch results."""

import datetime
import os

import pytest

from surfrank.operators.graph import build_graph, in_degree, link_graph
from surfrank.plans.ranking import textbook_pagerank
from surfrank.plans.walks import random_walk_ranks
from surfrank.streaming.jobs import (
    StreamedGraph,
    dump_stream,
    stream_build_graph_query,
    stream_current_pages_query,
    stream_rank_pages_query,
    stream_red_links_query,
)

from .helpers import FARM, TOWN, dump_of, expected_ranks, page, pages_of


def test_random_walks_approximate_textbook_ranks(spark):
    g = link_graph(dump_of(spark, pages_of(FARM)))
    exact = {r.page: r.rank for r in textbook_pagerank(g).state.collect()}
    est = {r.page: r.estimate for r in random_walk_ranks(g, walks_per_node=400).collect()}
    assert sum(est.values()) == pytest.approx(1.0)
    assert sum(abs(est[p] - exact[p]) for p in exact) < 0.05


def test_stream_in_several_batches_equals_batch_graph(spark, data_dir, scratch):
    dump = spark.read.parquet(f"{data_dir}/odd/dump_lines.parquet")
    landed = os.path.join(scratch, "landed")
    # Land the lines in three files, newest line ids first, to vary arrival order.
    dump.orderBy(dump.line_id.desc()).repartition(3).write.parquet(landed)
    graph = StreamedGraph(spark, os.path.join(scratch, "graph"))
    graph.run(dump_stream(spark, landed, files_per_batch=1))
    batches = spark.read.parquet(graph.log).groupBy("page", "dst").count().agg({"count": "max"}).first()[0]
    assert batches == 1 and spark.read.parquet(graph.log).select("batch_id").distinct().count() == 3
    g = link_graph(dump)
    batch = build_graph(g.titles, g.edges)
    assert sorted(map(tuple, graph.adjacency().collect())) == sorted(map(tuple, batch.collect()))
    got = sorted(map(tuple, in_degree(graph.titles(), graph.edges()).collect()))
    assert got == sorted(map(tuple, in_degree(g.titles, g.edges).collect()))


def test_streams_of_red_links_and_current_pages_equal_batch_results(spark, scratch):
    tables, landed = f"{scratch}/tables", f"{scratch}/tables/dump_lines.parquet"
    loaded = datetime.datetime(2025, 1, 1)

    def land(first_id, lines):
        rows = [(first_id + i, loaded, v) for i, v in enumerate(lines)]
        spark.createDataFrame(rows, "line_id long, loaded_at timestamp, value string").write.mode("append").parquet(landed)

    land(1, [*pages_of(FARM), page("Old", "Ferry", "Ferry")])
    first = stream_red_links_query(spark, tables, f"{scratch}/red").collect()
    assert {(r.target, r.linking_pages, r.occurrences) for r in first} == {("Ferry", 3, 4)}
    assert stream_current_pages_query(spark, tables, f"{scratch}/current").count() == 6
    land(50, [page("Ferry", "Quay"), page("Old", "Lane")])
    again = stream_red_links_query(spark, tables, f"{scratch}/red").collect()
    assert {(r.target, r.linking_pages, r.occurrences) for r in again} == {("Quay", 1, 1)}
    current = {r.title: (r.line_id, r.outlinks) for r in stream_current_pages_query(spark, tables, f"{scratch}/current").collect()}
    assert current["Old"] == (51, ["Lane"]) and current["Ferry"] == (50, ["Quay"]) and len(current) == 7


def test_stopped_stream_goes_on_in_its_folder(spark, scratch):
    landed = f"{scratch}/tables/dump_lines.parquet"
    dump_of(spark, ["no title [[B]]"]).write.parquet(landed)
    assert stream_build_graph_query(spark, f"{scratch}/tables", f"{scratch}/job").count() == 0
    dump_of(spark, pages_of(FARM)).write.mode("append").parquet(landed)
    rows = stream_build_graph_query(spark, f"{scratch}/tables", f"{scratch}/job").collect()
    assert {r.page: r.outlinks for r in rows} == {p: sorted(links) for p, links in FARM.items()}
    assert StreamedGraph(spark, f"{scratch}/job").titles().count() == len(FARM)


def test_stream_publishes_the_ranking_of_all_lines_so_far(spark, scratch):
    dump_of(spark, [*pages_of(TOWN), "no title"]).write.parquet(f"{scratch}/tables/dump_lines.parquet")
    published = stream_rank_pages_query(spark, f"{scratch}/tables", f"{scratch}/job").collect()
    assert {r.page: r["rank"] for r in published} == pytest.approx(expected_ranks(TOWN, 100)[0])
