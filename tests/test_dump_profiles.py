"""Quick profiles of a dump must agree with plain counts on small graphs."""

from collections import Counter

import pytest

from surfrank.operators.graph import link_graph
from surfrank.operators.sketch import approx_distinct_targets, approx_in_degree_quantiles, top_linked_targets

from .helpers import FARM, dump_of, page, pages_of


@pytest.fixture(scope="module")
def hub_links():
    """Made-up pages that link to a few hubs, themselves and, some of them, to a page of their own."""
    return {f"P{i}": ["Hub", f"Hub{i % 7}", f"P{i}"] + [f"Leaf{i}"] * (i % 3 == 0) for i in range(300)}


def linking_pages(graph):
    return Counter(t for title, links in graph.items() for t in set(links) if t != title)


def test_estimated_names_are_near_their_number(spark, hub_links):
    got = approx_distinct_targets(link_graph(dump_of(spark, pages_of(hub_links) * 2))).first()
    targets = set(linking_pages(hub_links))
    assert got.distinct_titles == pytest.approx(300, rel=0.02)
    assert got.distinct_targets == pytest.approx(len(targets), rel=0.02)
    assert got.distinct_nodes == pytest.approx(len(targets | set(hub_links)), rel=0.02)


def test_in_degree_quantiles(spark, hub_links):
    got = {r.q: r.in_degree for r in approx_in_degree_quantiles(link_graph(dump_of(spark, pages_of(hub_links)))).collect()}
    counts = linking_pages(hub_links)
    degrees = sorted(counts[n] for n in set(counts) | set(hub_links))
    assert set(got) == {0.5, 0.9, 0.99, 0.999, 1.0} and got[1.0] == 300
    for q, value in got.items():
        # Some node with this degree stands within one place of the quantile.
        at = q * len(degrees)
        assert value in degrees[max(0, int(at) - 2) : int(at) + 2]


def test_most_linked_names_count_each_linking_page_once(spark, hub_links):
    lines = pages_of(hub_links) + pages_of(FARM) + [page("P1", "Hub", "Hub")]
    got = [(r.page, r.estimate) for r in top_linked_targets(link_graph(dump_of(spark, lines)), 9).collect()]
    wanted = sorted(linking_pages(hub_links | FARM).items(), key=lambda kv: (-kv[1], kv[0]))
    assert got == wanted[:9]


def test_profiles_of_an_empty_dump(spark):
    graph = link_graph(dump_of(spark, []))
    assert tuple(approx_distinct_targets(graph).first()) == (0, 0, 0)
    assert top_linked_targets(graph).count() == 0
