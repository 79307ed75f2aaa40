"""Language scores of made-up texts with a strong word order."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from surfrank.llm import language_model
from surfrank.llm.language_model import build_vocabulary, count_words, learn_language, score_language

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def sample_rows():
    rng = random.Random(10)
    order = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(300):
        at = rng.randrange(40)
        rows.append((i, " ".join(order[(at + k) % 40] for k in range(rng.choice([5, 40, 200]))) + f" Rare{i} ÄÖ", "x"))
    return rows + [(900, None, "x"), (901, "", "x"), (902, "  never\tSEEN before ", "x"), rows[0], (None, "w1 w2", "x")]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


@pytest.mark.parametrize("limit", [1_000_000, 45])
def test_base_counts_and_gain_of_the_model(spark, limit):
    rows = [r for r in sample_rows() if r[0] is not None]
    counts = Counter(t for i, text, _ in rows if not held_out(i) for t in tokens(text))
    n, distinct = sum(counts.values()), len(counts)
    got = score_language(spark.createDataFrame(rows, SCHEMA), limit).collect()
    assert len(got) == len(rows)
    texts = {i: tokens(t) for i, t, _ in rows}
    for r in got:
        mine = texts[r.doc_id]
        base = sum(math.log10((counts[t] + 1) / (n + distinct + 1)) for t in mine)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id), len(mine), sum(counts[t] > 0 for t in mine), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


def test_word_order_late_in_long_texts_is_learned(spark):
    rng = random.Random(7)
    order = [f"w{i}" for i in range(30)]

    def text():
        at = rng.randrange(30)
        return " ".join([*rng.choices(order, k=3000), *[order[(at + k) % 30] for k in range(9000)]])

    docs = spark.createDataFrame([(text(),) for _ in range(80)], "text string").coalesce(2)
    vocabulary = build_vocabulary(count_words(docs))
    model = learn_language(docs, vocabulary, start_rows=0, block_bytes=200_000)
    late = language_model.text_blocks(language_model.pa.array([" ".join(order * 10)]))
    ((_, offsets, data),) = late
    words, shapes, borders = language_model.document_tokens(offsets, data)
    token, *_ = language_model._model_tokens(vocabulary, words, shapes)
    (score,) = language_model.score_documents(model, token, borders, language_model._end_number(vocabulary))
    assert score > 0.6 * 300 * math.log10(1 / 30)


def test_rows_without_id_and_empty_table(spark):
    got = score_language(spark.createDataFrame([(None, "a b", "x"), (1, "a b", "x")], SCHEMA)).collect()
    assert len(got) == 2 and all(r.n_tokens == 3 and math.isfinite(r.score) for r in got)
    assert score_language(spark.createDataFrame([], SCHEMA)).count() == 0
