"""Dropped lines against a plain version, on made-up documents with shared lines."""

import random
import re
from collections import Counter, defaultdict

from surfrank.llm.common_lines import drop_common_lines

EDGE = re.compile(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z")


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), EDGE.sub("", line))


def plainly(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = []
        for line in lines:
            k = key_of(line)
            if len(k) < 20 or len(holders[k]) < 3 or i == max(holders[k], key=lambda x: (x is not None, x or 0)):
                stay.append(line)
        out.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return Counter(out)


def sample_rows():
    rng = random.Random(4)
    shared = [f"Shared Line number {i} of the SET {'ä' * i}" for i in range(12)] + ["exactly twenty chars", "only nineteen chars", "É accented LINE in capitals"]
    rows = []
    for i in range(120):
        lines = [rng.choice(["", " ", "short", f"a line that only document {i} has"]) for _ in range(rng.randrange(6))]
        for line in rng.sample(shared, rng.randrange(6)):
            lines.insert(rng.randrange(len(lines) + 1), rng.choice([line, line.upper(), f"\t {line} \v\r", line + "\x1c"]))
        rows.append((i - 40, "\n".join(lines)))
    rows += [(500, "twice in one document only\n" * 3), (501, "twice in one document only"), (502, None), (503, ""), (504, "\n\n")]
    rows += [rows[3], rows[3], (7, shared[1]), (None, shared[2] + "\nrest"), (None, shared[2]), (505, "\n".join([shared[0]] * 20000 + ["end"]))]
    return rows


def test_equals_plain_version(spark):
    rows = sample_rows()
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_lines int")
    got = drop_common_lines(frame)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert Counter(tuple(r) for r in got.collect()) == plainly(rows)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
