"""Top-k search against a comparison of every query with every row."""

import math
import random

from pyspark.sql import functions as F

from surfrank.llm.nearest import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k=10):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def search(spark, rows):
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    return sorted(tuple(r) for r in top_k(frame, F.col("vec_id") % 20 == 0).collect())


def test_equals_brute_force(spark):
    rng = random.Random(4)
    # Multiples of 1/64 are exact in single precision.
    rows = [(i, [rng.randrange(-128, 128) / 64 for _ in range(12)]) for i in range(2500)]
    rows += [(3000 + i, rows[0][1]) for i in range(40)]
    rows += [(4000, None), (4020, [None] * 12), (4040, [math.nan] * 12), (4060, [math.inf] * 12), (4080, [0.0] * 12)]
    assert search(spark, rows) == brute_force(rows)


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, -2.0]), (1, [0.5, 0.5]), (2, [1.0, -2.0])]
    assert search(spark, rows) == brute_force(rows)
    assert search(spark, rows[:1]) == [] and search(spark, []) == []
