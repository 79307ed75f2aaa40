"""Shards must be contiguous, gapless and nearly equal in bytes."""

import random

from surfrank.llm.sharding import shard_by_bytes

SCHEMA = "doc_id long, size long, shard string, row string, part int"


def test_every_row_gets_one_place_and_shards_are_balanced(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 16, 500, 4000]), "old", f"r{i}", 7) for i in range(3000)]
    rows += [(5, 16, "old", "copy", 7)] * 3 + [(None, 40, "old", "no id", 7), (9000, None, "old", "no size", 7)]
    out = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), "size", ["doc_id"], 10)
    assert out.columns == ["doc_id", "size", "row", "part", "shard", "slot"]
    got = sorted(out.collect(), key=lambda r: (r.shard, r.slot))
    assert sorted((r.row, r.size) for r in got if r.size is not None) == sorted((r[3], r[1]) for r in rows if r[1] is not None)
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    total = sum(r.size or 0 for r in got)
    for shard in range(10):
        held = [r for r in got if r.shard == shard]
        assert [r.slot for r in held] == list(range(len(held)))
        assert abs(sum(r.size or 0 for r in held) - total / 10) <= 4000


def test_a_row_larger_than_a_shard_leaves_others_empty(spark):
    rows = [(1, 10, "", "", 0), (2, 10_000, "", "", 0), (3, 10, "", "", 0)]
    got = {r.doc_id: r.shard for r in shard_by_bytes(spark.createDataFrame(rows, SCHEMA), "size", ["doc_id"], 4).collect()}
    assert got == {1: 0, 2: 2, 3: 3}


def test_empty_table_and_rows_without_bytes(spark):
    assert shard_by_bytes(spark.createDataFrame([], SCHEMA), "size", ["doc_id"], 4).count() == 0
    rows = [(i, 0, "", "", 0) for i in range(4)]
    got = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), "size", ["doc_id"], 4).collect()
    assert {r.shard for r in got} == {0} and sorted(r.slot for r in got) == [0, 1, 2, 3]
