"""Source mixes must meet their targets in words and agree between runs."""

import random

import pytest

from surfrank.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string, s int"


def targets(sizes, weights=(5, 2, 1), budget=1.5, most=2):
    """Share the budget by weight, capping sources one after the other."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left = {}, budget * sum(sizes.values())
    while True:
        free = [s for s in names if s not in out]
        level = left / sum(weight[s] for s in free) if free else 0
        full = [s for s in free if level * weight[s] > most * sizes[s]]
        if not full:
            return out | {s: level * weight[s] for s in free}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]


def sample_rows():
    rng = random.Random(3)
    crowd = ["web"] * 500 + ["books"] * 150 + ["code"] * 400 + ["wiki"] * 80 + [None] * 40 + [""] * 5
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), s, "old", 1) for i, s in enumerate(crowd)]
    return rows + [(9000, None, "web", "old", 1), (9001, "", "silent", "old", 1), (None, "a b", "web", "old", 1), rows[0], rows[0]]


def test_sources_meet_their_targets(spark):
    rows = sample_rows()
    out = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    for source, wanted in targets(sizes).items():
        mine = [r for r in out if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]}
        assert all(r.target == pytest.approx(wanted) for r in mine)
        assert abs(sum(r["size"] * r.copies for r in mine) - wanted) <= 90
    assert {r.copies for r in out} <= {0, 1, 2}


@pytest.mark.parametrize("budget", [0.4, 1.7])
def test_preferred_documents_are_taken_more_often(spark, budget):
    rows = [(i, "w " * 10, "web", i % 2 * 1.0) for i in range(20_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    out = mix_sources(frame, budget=budget, preference="liked").collect()
    assert sum(r["size"] * r.copies for r in out) == pytest.approx(budget * 200_000, abs=10)
    mean, shift = budget, min(budget % 1, 1 - budget % 1) / 2
    for liked, wanted in ((0, mean - shift), (1, mean + shift)):
        copies = [r.copies for r in out if r.liked == liked]
        assert sum(copies) / len(copies) == pytest.approx(wanted, abs=0.02)


def test_long_texts_are_preferred_by_default(spark):
    rows = [(i, "w " * (5 if i % 2 else 500), "web") for i in range(4000)]
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), budget=0.5).collect()
    short, long = (sum(r.copies for r in out if r["size"] == size) for size in (5, 500))
    assert long > 1.5 * short


def test_runs_agree_however_rows_are_dealt(spark):
    frame = spark.createDataFrame(sample_rows(), SCHEMA)
    first, second = (
        sorted((r.doc_id or -1, r.copies) for r in mix_sources(f).collect()) for f in (frame.repartition(3), frame.repartition(7, "text"))
    )
    assert first == second


def test_documents_repeat_as_often_as_they_are_taken(spark):
    frame = spark.createDataFrame(sample_rows(), SCHEMA)
    wanted = sum(r.copies for r in mix_sources(frame).collect())
    mixed = mixed_documents(frame)
    assert mixed.columns == frame.columns and mixed.count() == wanted


def test_empty_table_and_table_without_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mix_sources(spark.createDataFrame([(1, None, "a", "", 0), (2, " ", None, "", 0)], SCHEMA)).collect()
    assert [(r["size"], r.target) for r in blank] == [(0, 0.0)] * 2
