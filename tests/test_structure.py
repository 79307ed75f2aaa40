"""Groups and regions against a plain search, on made-up graphs with chains and cycles."""

import random

import pytest

from surfrank.operators.graph import link_graph
from surfrank.operators.structure import link_structure

from .helpers import dump_of, pages_of


def reach(graph, start):
    seen, todo = {start}, [start]
    while todo:
        for t in graph.get(todo.pop(), ()):
            if t not in seen:
                seen.add(t)
                todo.append(t)
    return seen


def plainly(graph):
    nodes = set(graph) | {t for links in graph.values() for t in links}
    to = {v: reach(graph, v) for v in nodes}
    groups = {v: {w for w in to[v] if v in to[w]} for v in nodes}
    core = min(groups.values(), key=lambda g: (-len(g), min(g)), default=set())
    hub = min(core, default=None)

    def region(v):
        return "core" if v in core else "upstream" if hub in to[v] else "downstream" if v in to[hub] else "detached"

    return {(v, min(groups[v]), len(groups[v]), region(v)) for v in nodes}


def random_graph(seed):
    rng = random.Random(seed)
    graph = {f"n{i}": {f"n{rng.randrange(80)}" for _ in range(rng.choice([0, 1, 1, 2]))} - {f"n{i}"} for i in range(60)}
    chain = [f"chain{i}" for i in range(12)]
    ring = [f"ring{i}" for i in range(9)]
    graph |= {a: {b} for a, b in zip(chain, chain[1:])} | {a: {b} for a, b in zip(ring, ring[1:] + ring[:1])}
    graph[chain[-1]] = {ring[3]}
    graph[ring[5]] |= {"n7"} if seed else set()
    return graph


@pytest.mark.parametrize("graph", [random_graph(0), random_graph(1), {"a": []}], ids=["apart", "joined", "single"])
def test_equals_plain_search(spark, graph):
    g = link_graph(dump_of(spark, pages_of(graph)))
    assert set(map(tuple, link_structure(g.titles, g.edges).collect())) == plainly(graph)


def test_empty_dump(spark):
    g = link_graph(dump_of(spark, ["no title"]))
    assert link_structure(g.titles, g.edges).count() == 0
