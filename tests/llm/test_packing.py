"""Packed matrices must give back every document."""

import random
from collections import Counter

import numpy as np

from surfrank.llm.packing import END, PAD, best_fit_decreasing, pack_documents


def unpack(rows, length):
    """Documents from their segments; repeated ids give one entry per copy only if they are distinct."""
    pieces = {}
    for r in rows:
        flat = np.frombuffer(r.ids, "<u2")
        assert len(flat) == r.n_rows * length and r.cu_seqlens[0] == 0 and r.cu_seqlens[-1] == len(flat)
        end_of = dict(zip(r.cu_seqlens, r.cu_seqlens[1:]))
        assert all(b - a <= length for a, b in end_of.items())
        padding = set(end_of) - set(r.position_resets)
        assert all((flat[a : end_of[a]] == PAD).all() for a in padding)
        for at, doc, offset in zip(r.position_resets, r.segment_doc, r.segment_offset):
            pieces.setdefault(doc, []).append((offset, flat[at : end_of[at]]))
    return {d: np.concatenate([p for _, p in sorted(ps, key=lambda x: x[0])]) for d, ps in pieces.items()}


def test_round_trip(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abc äß€\n", k=rng.choice([0, 1, 30, 63, 64, 300, 5000]))) for _ in range(200)] + [None, ""]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    back = unpack(pack_documents(frame, length=64, window_ids=4000, matrix_rows=5).collect(), 64)
    assert set(back) == set(range(len(texts)))
    for i, text in enumerate(texts):
        assert back[i][-1] == END and bytes(back[i][:-1].astype(np.uint8)).decode() == (text or "")


def test_repeated_rows_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "same"), (1, "same"), (None, "x")], "doc_id long, text string").coalesce(1)
    (row,) = pack_documents(frame, length=64).collect()
    assert Counter(row.segment_doc) == {1: 2, None: 1}
    assert pack_documents(frame.limit(0)).count() == 0


def test_each_piece_takes_the_tightest_gap():
    lengths = np.array([3, 7, 5, 5, 2, 10, 8])
    rows = best_fit_decreasing(lengths, 10)
    assert sorted(p for row in rows for p in row) == list(range(7))
    assert [sorted(lengths[row].tolist()) for row in rows] == [[10], [2, 8], [3, 7], [5, 5]]
