"""Builders for small page dumps used across the tests."""


def dump_of(spark, lines):
    """A dump table built from the given page lines, ids in list order."""
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")


def page(title, *links):
    body = " ".join(f"[[{t}]]" for t in links)
    return f"<page><title>{title}</title><text>{body}</text></page>"


# Made-up sample graphs: every page of TOWN has links; in FARM, Ferry has no page.
TOWN = {"Harbour": ["Mill", "Quay", "Tower"], "Mill": ["Harbour"], "Quay": ["Mill", "Tower"], "Tower": ["Harbour", "Quay"]}
FARM = {"Orchard": ["Barn", "Well"], "Barn": ["Well", "Lane"], "Well": ["Orchard"], "Lane": ["Barn", "Ferry"], "Field": ["Lane", "Barn", "Ferry"]}


def pages_of(graph):
    return [page(title, *links) for title, links in graph.items()]


def expected_ranks(graph, cap, test=True):
    """The rank recurrence in plain Python: ranks, previous ranks, steps run, whether the stop test ended it."""
    nodes = set(graph) | {t for links in graph.values() for t in links}
    rank, previous = {p: 0.15 for p in graph}, {}
    for step in range(1, cap + 1):
        inbound = {v: sum(rank[u] / len(links) for u, links in graph.items() if v in links) for v in nodes}
        spread = sum(r for v, r in rank.items() if not graph.get(v)) / len(nodes) if step > 1 else 0.0
        previous = {v: rank.get(v, inbound[v]) for v in nodes}
        rank = {v: 0.15 + 0.85 * inbound[v] + spread for v in nodes}
        if test and step % 3 == 1 and step > 1 and sum(abs(rank[v] - previous[v]) for v in nodes) <= 0.001 * len(nodes):
            return rank, previous, step, True
    return rank, previous, cap, False
