"""Runs and collapsed texts against a plain search over all periods, on made-up words."""

import random
import re
from fractions import Fraction

import numpy as np

from surfrank.llm.repeated_runs import collapse_runs


def plain_runs(words, min_words=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(min_words, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def sample_texts():
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a " * 23, "a " * 24, " A a" * 12, "x " * 5000 + "é"]
    for _ in range(300):
        words = rng.choices("abcdefgh" if rng.random() < 0.5 else [f"w{i}" for i in range(500)], k=rng.randrange(200))
        for _ in range(rng.randrange(4)):
            unit = rng.choices("ab" if rng.random() < 0.3 else "abcdefghijkl", k=rng.choice([1, 2, 3, 8, 31, 32, 33, 34, 48, 49, 50, 75, 120]))
            if rng.random() < 0.3:  # a period that repeats words inside itself
                unit = unit + unit + ["z"]
            repeats = rng.choice([2, 3, 3, 4, 7])
            run = (unit * (repeats + 1))[: repeats * len(unit) + rng.randrange(-1, 4)]
            at = rng.randrange(len(words) + 1)
            words[at:at] = run
        texts.append(rng.choice([" ", "\n", " \v "]).join(words))
    return texts


def test_equals_plain_search(spark):
    texts = sample_texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    rows = {r.doc_id: r for r in collapse_runs(frame).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        assert rows[i].n_words == len(words) and [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].text == collapsed(words, runs)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (rows[i].strongest and tuple(rows[i].strongest)) == best


def test_long_text_with_long_periods(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in rng.integers(0, 50_000, 400_000)]
    words[1000:31_000] = words[1000:11_000] * 3
    words[100_000:] = (words[100_000:199_999] * 4)[:300_000]
    (row,) = collapse_runs(spark.createDataFrame([(None, " ".join(words))], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row.runs] == [(1000, 30_000, 10_000), (100_000, 300_000, 99_999)]


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
