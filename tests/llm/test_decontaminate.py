"""Benchmark passages in documents, compared with a word-by-word search."""

import random
import re

from surfrank.llm.decontaminate import contamination, drop_contaminated

DOCS = "doc_id long, text string, window string, words string"
ITEMS = "item_id string, text string, doc_id int"


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, span=10):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        width = min(span, len(item))
        windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} if item else set()
        for at in range(len(doc) - width + 1):
            if tuple(doc[at : at + width]) in windows:
                hit.update(range(at, at + width))
                found.add(item_id)
    return len(doc), len(hit), sorted(i for i in found if i is not None)


def samples():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ärger", "ÉTÉ", "x-ray"]
    items = [(f"i{n}", " ".join(rng.choices(vocabulary, k=rng.choice([11, 15, 40])))) for n in range(30)]
    items += [("short", "alpha beta gamma"), ("one", "zeta"), ("ten", " ".join("abcdefghij")), ("i0", items[0][1])]
    items += [("same", "ha " * 25), ("blank", " .,- "), ("null", None), (None, items[1][1])]
    texts = []
    for _ in range(120):
        body = rng.choices(vocabulary, k=rng.choice([0, 5, 60, 300]))
        passage = (rng.choice(items)[1] or "").split()
        a = rng.randrange(len(passage) + 1)
        at = rng.randrange(len(body) + 1)
        texts.append(" ".join(body[:at] + passage[a : a + rng.choice([3, 9, 10, 12, 40])] + body[at:]))
    texts += ["Alpha, BETA: gamma!", "alpha beta", "zeta zeta", "ha " * 60, "a b c d e f g h i", "a b c d e f g h i j", "", None]
    return list(enumerate(texts)), items


def test_hits_equal_a_plain_search(spark):
    docs, items = samples()
    docs += [docs[0], (None, docs[1][1])]
    found = contamination(
        spark.createDataFrame([(i, t, "w", "v") for i, t in docs], DOCS), spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS)
    ).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found)
    wanted = [(-1 if i is None else i, *brute_force(t, items)) for i, t in docs]
    assert got == sorted((i, n, hit, names, hit > 0) for i, n, hit, names in wanted)


def test_only_documents_without_hits_stay(spark):
    docs, items = samples()
    frame = spark.createDataFrame([(i, t, "w", "v") for i, t in docs], DOCS)
    kept = drop_contaminated(frame, spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in docs if not brute_force(t, items)[1]]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "")], DOCS), spark.createDataFrame([], ITEMS)
    assert [(r.n_words, r.n_hit, r.contaminated) for r in contamination(docs, items).collect()] == [(2, 0, False)]
    assert drop_contaminated(docs, items).count() == 1
    assert contamination(docs.limit(0), spark.createDataFrame([("i", "a b", 0)], ITEMS)).count() == 0
