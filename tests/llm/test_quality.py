"""The quality network on made-up good and poor texts."""

import random

from pyspark.sql import functions as F

from surfrank.llm.quality import drop_low_quality, is_held_out, learn_quality, score_quality

GOOD = "the river runs past old mills and quiet gardens where people walk in the evening light".split()
POOR = "CLICK!!! $$$ w1n >>> FREE### buy-now 0ff3r xXx @@@ !!!1".split()


def tables(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(GOOD if i % 2 else POOR, k=rng.choice([8, 60, 900]))), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(1, None), (None, 1), (7777, 1)], "doc_id long, quality int")
    return docs, labels


def test_held_out_texts_are_told_apart(spark):
    docs, labels = tables(spark)
    held = score_quality(docs, learn_quality(docs, labels)).filter(is_held_out(F.col("doc_id"))).collect()
    assert len(held) > 80
    right = sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in held)
    assert right >= 0.97 * len(held)


def test_one_poor_part_anywhere_in_a_long_text_is_learned(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        words = rng.choices(GOOD, k=700)
        if i % 2 == 0:
            at = rng.randrange(670)
            words[at : at + 25] = rng.choices(POOR, k=25)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    held = score_quality(docs, learn_quality(docs, labels)).filter(is_held_out(F.col("doc_id"))).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in held) >= 0.95 * len(held)


def test_only_good_texts_stay(spark):
    docs, labels = tables(spark)
    odd = spark.createDataFrame([(9001, None, "x"), (9002, "", "x"), (9003, "a", "x"), (None, " ".join(GOOD * 3), "x")], docs.schema)
    kept = drop_low_quality(docs.unionByName(odd), labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert None in ids and sum(i % 2 for i in ids if i is not None and i < 600) >= 290 and sum(1 for i in ids if i is not None and i < 600 and i % 2 == 0) <= 10


def test_without_labels_or_documents(spark):
    docs, labels = tables(spark)
    scores = {r.score for r in score_quality(docs, learn_quality(docs, labels.limit(0))).collect()}
    assert scores == {0.5}
    assert drop_low_quality(docs.limit(0), labels).count() == 0
