"""Personal data in made-up texts; all names, numbers and keys here are invented."""

import random
import re
import time

from surfrank.llm.personal_data import candidates, find_personal_data, learn_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, body):
    digits = [int(c) for c in body if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in body.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force(text):
    found = [(m.start(), n, m.end(), kind) for n, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if passes(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_shaped_spans_equal_plain_patterns():
    rng = random.Random(9)
    parts = ["a", "Z9", "@", ".", "-", " ", "+", "(", ")", "1", "25", "255", "256", "007", "4111 1111 1111 1111", "+49 30 1234567", "x.y@z-1.org", "10.0.0.1", "é", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert [(s.kind, s.start, s.end) for s in candidates(text)[0]] == brute_force(text), text


def test_looser_shapes_are_added_and_strict_ones_stay(spark):
    texts = [f"Please contact me: name{i}@mail{i}.example.com or call +44 20 7946 {1000 + i}" for i in range(60)]
    texts += [f"contact: jo{i} (at) mail{i} (dot) com" for i in range(20)] + [None, "", "é😀 é a@b.co", "no data here"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "a@b.co", "x")], "doc_id long, text string, spans string")
    rows = find_personal_data(docs, learn_personal_data(docs)).collect()
    assert len(rows) == len(texts) + 2
    got = {r.doc_id: r for r in rows}
    assert all(got[i].base == ",".join(f"{k}:{a}:{b}" for k, a, b in brute_force(t or "")) for i, t in enumerate(texts))
    assert all(set(r.base.split(",")) - {""} <= set(r.spans.split(",")) for r in rows)
    assert all("spelled_email:9:" in got[i].spans for i in range(60, 80))
    assert got[80].spans == got[81].spans == got[83].spans == "" and got[82].base == "email:5:11"


def test_assigned_and_marked_secrets_are_added(spark):
    # Invented credentials, made up for this test.
    texts = [f"word then password={i:x}f7ab90c51d2 and more" for i in range(5000, 5040)]
    texts += ["word AKIA" + "Z1Y2X3W4V5U6T7S8 more", "the password: changeme!!", "a ratio of 3:1 = little, password = short"]
    texts += [f"mail name{i}@site{i}.example.com today" for i in range(40)] + [f"no. {i}234567812345678 sold" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(docs, learn_personal_data(docs)).collect()}
    assert all(got[i] == f"secret:19:{texts[i].index(' and more')}" for i in range(40))
    assert got[40] == "secret:5:25" and got[42] == ""


def test_time_grows_with_the_text():
    # Checking every candidate against every passed span would take minutes here.
    text = "a1@b.co 555 123-4567 " * 40_000
    start = time.monotonic()
    strict, others = candidates(text)
    assert len(strict) == len(others) == 40_000 and time.monotonic() - start < 30


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs, learn_personal_data(docs)).count() == 0
