"""Title and link extraction on hand-written dump lines.

The lines are made up for the tests.
"""

import pytest

from surfrank.operators.graph import build_graph, link_graph

from .helpers import dump_of

CASES = [
    ("<ns>0</ns><title>Salt road</title>[[Mule|mules|carts]] <i>and</i> [[Élan]]s", ("Salt road", ["Mule", "Élan"])),
    ("<title> A </title>[[B]] [[B|x]] [[A]] [[ C ]]", ("A", ["B", "C"])),
    ("<title>A</title>[[ B | x ]] [[A |y]]", ("A", ["A ", "B "])),
    ("<title>A</title>[[File:x.jpg|thumb|see [[B]] here]] [[C]]", ("A", ["C", "File:x.jpg"])),
    ("<title>A</title>[[]] [[|x]] [[ ]]", ("A", [])),
    ("<title>A</title>[[a]] [[A#s]] [[B_c]] [[B c]] [[R&amp;D]]", ("A", sorted(["a", "A#s", "B_c", "B c", "R&amp;D"]))),
    ("<title>A</title><title>Z</title>[[Z]]", ("A", ["Z"])),
    ("<title>A [[B]]</title>", ("A [[B]]", ["B"])),
    ("<title>A</title>[[[B]]] [[C", ("A", ["B"])),
    ("<title>x<title>A</title>", ("xA", [])),
    ("<title>\tA\t</title>[[\tB]]", ("A", ["B"])),
]

REJECTED = ["no title [[B]]", "<TITLE>A</TITLE>", '<title lang="en">A</title>', "<title></title>[[B]]", "<title> \t</title>"]


@pytest.mark.parametrize("line,expected", CASES)
def test_one_line_graph(spark, line, expected):
    g = link_graph(dump_of(spark, [line]))
    rows = build_graph(g.titles, g.edges).collect()
    assert [(r.page, r.outlinks) for r in rows] == [expected]


def test_rejects_carry_reason(spark):
    g = link_graph(dump_of(spark, REJECTED))
    assert g.kept.count() == 0
    reasons = sorted(r.reason for r in g.rejected.collect())
    assert reasons == ["empty_title", "empty_title", "no_title", "no_title", "no_title"]


def test_links_keep_line_order_and_nested_captions(spark):
    g = link_graph(dump_of(spark, ["<title>A</title>[[File:x|see [[B]] here]] [[[C]]] [[]] [[D"]))
    from surfrank.operators.extract import extract_links

    raw = [(r.ordinal, r.raw_link) for r in extract_links(g.kept).orderBy("ordinal").collect()]
    assert raw == [(1, "File:x|see [[B"), (2, "[C"), (3, "")]


def test_same_title_lines_merge_and_repeats_count_once(spark):
    lines = ["<title>A</title>[[B]]", "<title>A</title>[[C]] [[B]]", "<title>A</title>[[C]] [[B]]"]
    g = link_graph(dump_of(spark, lines))
    assert [(r.page, r.outlinks) for r in build_graph(g.titles, g.edges).collect()] == [("A", ["B", "C"])]
    occ = {(r.src, r.dst): r.occurrences for r in g.edges.collect()}
    assert occ == {("A", "B"): 3, ("A", "C"): 2}


def test_number_like_and_prefixed_targets_are_ordinary_links(spark):
    g = link_graph(dump_of(spark, ["<title>A</title>[[1984]] [[pr=x]] [[NaN]] [[3D]]"]))
    assert sorted(r.dst for r in g.edges.collect()) == ["1984", "3D", "NaN", "pr=x"]
