"""Closeness and resolved redirects against plain searches, on made-up graphs."""

import random

import pytest
from surfrank.operators.redirects import resolve_redirects
from surfrank.plans.engine import TableStore


def searched(links):
    """Exact closeness by a breadth-first search from every page."""
    exact = dict.fromkeys(links, 0.0)
    for start in links:
        seen, edge, clicks = {start}, {start}, 0
        while edge:
            edge, clicks = {t for p in edge for t in links[p]} - seen, clicks + 1
            seen |= edge
            for t in edge:
                exact[t] += 1 / clicks
    return exact


def test_redirects_chains_and_loops(spark):
    chain = [f"r{i}" for i in range(21)]
    redirects = dict(zip(chain, chain[1:])) | {"r20": "End", "x": "y", "y": "z", "z": "x", "into": "x", "back": "Page"}
    pages = {"Page": ["End", "r5", "r19", "into", "y", "back", "red"], "End": ["r0"], "Empty": []} | {p: [t] for p, t in redirects.items()}
    current = spark.createDataFrame(list(pages.items()), "title string, outlinks array<string>")
    links, loops = resolve_redirects(current, spark.createDataFrame(list(redirects.items()), "page string, dst string"))
    assert sorted(map(tuple, links.collect())) == [("Page", "End", 0), ("Page", "red", 0)]
    assert {r.page for r in loops.collect()} == {"x", "y", "z", "into"}
    one, _ = resolve_redirects(spark.createDataFrame([("A", ["r5", "r19"])], current.schema), spark.createDataFrame(list(redirects.items()), "page string, dst string"))
    assert list(map(tuple, one.collect())) == [("A", "End", 2)]
