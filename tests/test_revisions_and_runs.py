"""Current revisions, saved-state checks, run comparisons and ranking reports on small inputs."""

from datetime import datetime

import pytest

from surfrank.operators.graph import link_graph, title_variant_groups
from surfrank.operators.runs import compare_rankings, latest_finished_run, validate_rank_state
from surfrank.operators.state import rank_step_dangling
from surfrank.plans.ranking import convergence_trace, normalized_ranks, pagerank, rank_history, top_ranked

from .helpers import FARM, TOWN, dump_of, expected_ranks, pages_of


def revision(line_id, title, time, *links, loaded=1):
    stamp = f"<timestamp>{time}</timestamp>" if time else ""
    body = " ".join(f"[[{t}]]" for t in links)
    return line_id, f"<page><title>{title}</title><id>5</id>{stamp}<text>{body}</text></page>", datetime(2025, 1, loaded)


def test_names_that_differ_in_case_and_spacing(spark):
    nodes = spark.createDataFrame([("Old Mill", True), ("old_mill", False), ("OLD  mill", False), ("Mill", True)], "page string, has_page boolean")
    (row,) = title_variant_groups(nodes).collect()
    assert (row.norm, row.variants, row.variant_count, row.titled) == ("old mill", ["OLD  mill", "Old Mill", "old_mill"], 3, 1)


def test_saved_lines_are_judged_by_the_first_rule_that_applies(spark):
    values = ["A\t0.5\t0.1\tB", "A\t0.5\t0.1\tB", "B\t0.4\t0.1", "B\t0.3\t0.1", "C\tNaN\t0.1", "D\t0.4", "E\t0.4\r\t0.1", "F\t1e-3\t0.1\t"]
    lines = spark.createDataFrame([(i, 1, 2, v) for i, v in enumerate(values)] + [(9, 2, 3, "A\t1\t1")], "state_line_id long, run_id long, step int, value string")
    runs = spark.createDataFrame([(1, 2), (2, None)], "run_id long, last_complete_step int")
    got = {r.state_line_id: (r.status, r.in_complete_folder) for r in validate_rank_state(lines, runs).collect()}
    status = ["ok", "duplicate", "page_conflict", "page_conflict", "malformed", "malformed", "malformed", "ok"]
    assert got == {i: (s, True) for i, s in enumerate(status)} | {9: ("ok", None)}


def test_position_changes_between_finished_runs(spark):
    runs = spark.createDataFrame(
        [(3, "finished", datetime(2025, 1, 1)), (1, "finished", datetime(2025, 2, 1)), (2, "stopped", datetime(2025, 3, 1)), (4, "finished", datetime(2025, 4, 1))],
        "run_id long, status string, started_at timestamp",
    )
    ranks = {3: {"A": 3.0, "B": 2.0, "C": 1.0}, 1: {"A": 1.0, "B": 2.0, "D": 2.0}}
    published = spark.createDataFrame([(run, p, r) for run, ps in ranks.items() for p, r in ps.items()], "run_id long, page string, rank double")
    got = {r.page: tuple(r)[:1] + tuple(r)[2:] for r in compare_rankings(runs, published).collect()}
    assert got == {"A": (1, 3, 3, 1, -2), "B": (1, 3, 1, 2, 1), "C": (1, 3, None, 3, None), "D": (1, 3, 1, None, None)}
    assert latest_finished_run(runs, published).first().run_id == 1


def test_single_step_that_spreads_the_rank_of_dead_ends(spark):
    rank = {p: 0.1 * i for i, p in enumerate([*FARM, "Ferry"], 1)}
    rows = [(7, 4, p, r, 0.0, FARM.get(p, [])) for p, r in rank.items()]
    state = spark.createDataFrame(rows, "run_id long, step int, page string, rank double, prev_rank double, outlinks array<string>")
    got = {r.page: (r.step, r["rank"], r.prev_rank) for r in rank_step_dangling(state, ["run_id", "step"]).collect()}
    for p in rank:
        inbound = sum(rank[u] / len(links) for u, links in FARM.items() if p in links)
        assert got[p] == pytest.approx((5, 0.15 + 0.85 * inbound + rank["Ferry"] / 6, rank[p]))


def test_reports_of_a_ranking(spark):
    result = pagerank(link_graph(dump_of(spark, pages_of(TOWN))), 5, keep_history=True)
    history = {(r.step, r.page): r["rank"] for r in rank_history(result).collect()}
    steps = expected_ranks(TOWN, 5)[2]
    assert history == pytest.approx({(k, p): r for k in range(1, steps + 1) for p, r in expected_ranks(TOWN, k, test=False)[0].items()})
    final = {p: history[steps, p] for p in TOWN}
    best = sorted(final, key=lambda p: (-final[p], p))
    assert [(r.position, r.page) for r in top_ranked(result, 3).collect()] == list(enumerate(best[:3], 1))
    assert {r.page: r.share for r in normalized_ranks(result).collect()} == pytest.approx({p: r / sum(final.values()) for p, r in final.items()})
    trace = convergence_trace(spark, result).collect()
    assert [(t.step, t.n_nodes, t.checked) for t in trace] == [(k, 4, k == 4) for k in range(1, steps + 1)]
