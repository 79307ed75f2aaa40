"""Rearranged texts against a plain version, on made-up texts with odd characters and marks."""

import hashlib
import random
import re
from collections import Counter

import zstandard

from surfrank.llm.fill_middle import fill_in_middle, restore, with_digests
from surfrank.llm.text_frames import frame_texts


def plainly(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def sample_rows():
    rng = random.Random(2)
    bits = ["word", "Ab", " ", "\n", "ä", "€", "😀", "9", "<", "P>", "<P", "x" * 40]
    texts = ["".join(rng.choices(bits, k=rng.choice([1, 2, 5, 60, 700]))) for _ in range(300)]
    texts += [None, "", "a", "é", "<P>", "in <M> the middle", "y" * 5000, "<" * 300, "one two " * 30000]
    return [*enumerate(texts), (None, "no id here"), (3, texts[3]), (3, "same id, other text")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_equals_plain_version(spark):
    rows = sample_rows()
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string")
    expected = [plainly(i, t) for i, t in rows]
    # Small frames put the cuts in, between and at the ends of many frames.
    for frame_bytes in (16, 1 << 16):
        outputs = fill_in_middle(frame_texts(frame, frame_bytes))
        got = Counter((*r[:5], zstandard.ZstdDecompressor().stream_reader(b"".join(r.output), read_across_frames=True).read().decode()) for r in outputs.collect())
        assert got == Counter(expected)
        digests = Counter(tuple(r) for r in with_digests(outputs).collect())
        assert digests == Counter((*e[:5], sha(e[5]), sha(t or "")) for e, (_, t) in zip(expected, rows))


def test_marks_that_cross_frames_are_found():
    frames = [zstandard.compress(x) for x in (b"<", b"P", b">ab<S>c<M", b">d")]
    assert b"".join(restore("psm", frames)) == b"abdc"


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert with_digests(fill_in_middle(frame_texts(frame))).count() == 0
