"""The ranking recurrence on the small sample graphs and its edge cases."""

import pytest

from surfrank.operators.graph import link_graph
from surfrank.plans.ranking import fixed_steps, pagerank, ranking, resume_runs, textbook_pagerank, warm_start

from .helpers import FARM, TOWN, dump_of, expected_ranks, page, pages_of


def ranks(result):
    return {r.page: r.rank for r in result.state.collect()}


@pytest.mark.parametrize("graph", [TOWN, FARM])
def test_ranks_previous_ranks_and_stop(spark, graph):
    res = pagerank(link_graph(dump_of(spark, pages_of(graph))), 100)
    rank, previous, steps, converged = expected_ranks(graph, 100)
    rows = res.state.collect()
    assert {r.page: r.rank for r in rows} == pytest.approx(rank, rel=1e-12)
    assert {r.page: r.prev_rank for r in rows} == pytest.approx(previous, rel=1e-12)
    assert (res.final_step[()], res.converged[()]) == (steps, converged)
    assert [r.page for r in ranking(res).collect()] == sorted(rank, key=lambda p: (-rank[p], p))


def test_total_rank_identity(spark):
    res = fixed_steps(link_graph(dump_of(spark, pages_of(FARM))), 6)
    t = res.trace
    for k in range(1, len(t)):
        n = t[k].n_nodes
        expected = 0.15 * n + 0.85 * t[k - 1].total_rank + 0.15 * t[k].dangling_mass
        assert t[k].total_rank == pytest.approx(expected, rel=1e-9)


def test_pageless_target_joins_at_step_one(spark):
    res = fixed_steps(link_graph(dump_of(spark, [page("A", "X", "Y")])), 1)
    rows = {r.page: r for r in res.state.collect()}
    assert set(rows) == {"A", "X", "Y"}
    assert rows["X"].rank == pytest.approx(0.21375)
    assert rows["X"].prev_rank == pytest.approx(0.075)


def test_graph_without_edges_grows_to_cap(spark):
    res = pagerank(link_graph(dump_of(spark, [page("A"), page("B")])), 10)
    assert res.final_step[()] == 10 and not res.converged[()]
    assert ranks(res) == pytest.approx({"A": 1.5, "B": 1.5})


def test_cap_below_one_runs_one_step(spark):
    res = pagerank(link_graph(dump_of(spark, pages_of(TOWN))), 0)
    assert res.final_step[()] == 1
    assert ranks(res) == pytest.approx(expected_ranks(TOWN, 1)[0])


def test_number_like_link_keeps_its_link(spark):
    res = fixed_steps(link_graph(dump_of(spark, [page("A", "1984")])), 1)
    assert ranks(res) == pytest.approx({"A": 0.15, "1984": 0.2775})


def test_no_titled_pages_gives_empty_typed_result(spark):
    res = pagerank(link_graph(dump_of(spark, ["no title [[B]]"])), 10)
    out = ranking(res)
    assert out.count() == 0
    assert out.columns == ["rank", "page"]


def test_hot_sources_take_the_broadcast_path(spark):
    hub = page("H", *[f"T{i}" for i in range(40)])
    lines = [hub] + [page(f"T{i}", "H") for i in range(0, 40, 3)] + [page("Z", "H", "T1")]
    g = link_graph(dump_of(spark, lines))
    plain = ranks(fixed_steps(g, 6))
    from surfrank.plans.engine import RankParams
    from surfrank.plans.ranking import seed_inputs
    from surfrank.plans.engine import iterate

    start, edges = seed_inputs(g)
    params = RankParams(first_check=10**9)
    split = iterate(start, edges, {(): (0, 6)}, params=params, hot_source_edges=5)
    assert ranks(split) == pytest.approx(plain, rel=1e-12)


def test_textbook_ranks_sum_to_one_and_solve_the_equation(spark):
    g = link_graph(dump_of(spark, pages_of(FARM)))
    res = textbook_pagerank(g)
    p = ranks(res)
    assert sum(p.values()) == pytest.approx(1.0, abs=1e-9)
    n = len(p)
    dangling = p["Ferry"]
    for v in p:
        inflow = sum(p[u] / len(t) for u, t in FARM.items() if v in t)
        assert p[v] == pytest.approx(0.15 / n + 0.85 * (inflow + dangling / n), rel=1e-9)


def test_saved_run_goes_on_as_an_unbroken_one(spark):
    # Lane's link to Ferry has no state row yet: Ferry joins at the first resumed step.
    rows = [(1, p, 0.15, 0.15, links) for p, links in FARM.items()] + [(2, p, 0.3, 0.2, links) for p, links in FARM.items()]
    states = spark.createDataFrame(rows, "run_id long, page string, rank double, prev_rank double, outlinks array<string>")
    res = resume_runs(states, {(1,): (2, 3), (2,): (5, 5)})
    got = {(r.run_id, r.page): (r.rank, r.prev_rank) for r in res.state.collect()}
    assert {p for run, p in got if run == 2} == set(FARM)
    inbound = 0.15 / 2 + 0.15 / 3
    assert got[1, "Ferry"] == pytest.approx((0.15 + 0.85 * inbound, inbound))


def test_warm_start_from_the_same_ranks_stops_at_the_first_test(spark):
    g = link_graph(dump_of(spark, pages_of(FARM)))
    cold = pagerank(g, 100)
    warm = warm_start(g, cold.state.select("page", "rank"))
    assert warm.final_step[()] == 4 and warm.converged[()]


def test_warm_start_settles_early_on_a_wiki_with_many_dead_ends(spark):
    wiki = {f"P{i}": [f"P{(i * 3 + 1) % 20}", f"red{i}", f"red{i + 1}"] for i in range(20)}
    g = link_graph(dump_of(spark, pages_of(wiki)))
    warm = warm_start(g, spark.createDataFrame([("P1", 0.9), ("P4", 0.4)], "page string, rank double"))
    assert warm.converged[()] and warm.final_step[()] <= 10
    assert ranks(warm) == pytest.approx(expected_ranks(wiki, 400, test=False)[0], rel=0.01)


def test_each_bucket_of_the_edge_table_has_one_file(spark):
    lines = [page(f"P{i}", f"P{i * 7 % 300}", f"P{i * 11 % 300}") for i in range(300)]
    res = pagerank(link_graph(dump_of(spark, lines).repartition(6)), 1, buckets=4)
    assert len(spark.table(res.store.tables["edges_normal"]).inputFiles()) <= 4


def test_pages_with_the_same_number_are_numbered_anew(spark, monkeypatch):
    from surfrank.plans import engine

    wide = engine.node_number
    monkeypatch.setattr(engine, "node_number", lambda page, seed: wide(page, seed) if seed else wide(page, seed) % 2)
    res = pagerank(link_graph(dump_of(spark, pages_of(FARM))), 5)
    assert ranks(res) == pytest.approx(expected_ranks(FARM, 5)[0], rel=1e-12)
    assert "names1" in res.store.tables and "names0" not in res.store.tables


def test_steps_store_no_page_names(spark):
    res = pagerank(link_graph(dump_of(spark, pages_of(TOWN))), 2)
    tables = {name: dict(spark.table(table).dtypes) for name, table in res.store.tables.items()}
    assert [name for name, columns in tables.items() if "string" in columns.values()] == ["names0"]
