"""Ranks from path sums: fewer passes over the links than steps, with the same ranks."""

import pytest

from surfrank.operators.graph import link_graph
from surfrank.plans.ranking import pagerank, rank_history, textbook_pagerank

from .helpers import dump_of, expected_ranks, pages_of

WIKI = {f"P{i}": [f"P{(i * 3 + 1) % 20}", f"red{i}", f"red{i + 1}"] for i in range(20)}


def passes(result):
    return sum(name.startswith("paths/") for name in result.store.tables)


def test_standard_ranks_leave_dead_ends_out_of_the_passes(spark):
    result = textbook_pagerank(link_graph(dump_of(spark, pages_of(WIKI))))
    assert {r.node for r in result.store.spark.table(result.store.tables["paths/length=1"]).select("node").collect()} < {
        r.node for r in result.store.spark.table(result.store.tables["names0"]).select("node").collect()
    }
    rank = expected_ranks(WIKI, 400, test=False)[0]
    assert {r.page: r["rank"] for r in result.state.collect()} == pytest.approx({p: r / sum(rank.values()) for p, r in rank.items()}, rel=1e-9)


def test_ranks_that_settle_late_take_few_passes(spark):
    result = pagerank(link_graph(dump_of(spark, pages_of(WIKI))), 100, keep_history=True)
    rank, previous, steps, converged = expected_ranks(WIKI, 100)
    assert (result.final_step[()], result.converged[()]) == (steps, converged)
    assert passes(result) < steps
    assert {r.page: (r["rank"], r.prev_rank) for r in result.state.collect()} == {
        p: pytest.approx((r, previous[p]), rel=1e-10) for p, r in rank.items()
    }
    history = {(r.step, r.page): r["rank"] for r in rank_history(result).collect()}
    assert len(history) == steps * len(rank)
    assert all(history[k, p] == pytest.approx(r, rel=1e-10) for k in (1, 2, steps) for p, r in expected_ranks(WIKI, k, test=False)[0].items())
