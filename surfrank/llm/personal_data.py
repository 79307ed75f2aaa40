"""Find personal data with labelers whose votes are weighed without hand labels."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds with a fixed shape and check, then the looser ones that only the classifier can add.
KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = {"email": "spelled_email", "phone": "local_phone", "secret": "secret"}
MODEL_KINDS = (*KINDS, "secret")

EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser shapes of the same kinds, found only where the strict ones miss.
LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}\s?[(\[]\s?at\s?[)\]]\s?[\w-]{1,63}(?:\s?(?:\.|[(\[]\s?dot\s?[)\]])\s?[\w-]{2,63}){1,4}"),
    "phone": re.compile(r"(?<![\w.+(-])(?:\([0-9]{3}\)\s?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"),
}
SPELLED_AT = re.compile(r"[(\[]\s?at\s?[)\]]")

# A value assigned to a name that announces a credential.
ASSIGNED = re.compile(r"[:=](?=\s?[\"']?([^\s\"',;]{8,}))")
SECRET_NAME = re.compile(r"(?:password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key)[\"']?\s?\Z", re.I)
# Keys that services mark with a prefix of their own, and the first line of private key files.
KEY_MARKS = ("AKIA", "ASIA", "gho_", "ghp_", "ghr_", "ghs_", "ghu_", "glpat-", "xox", "sk-", "sk_", "AIza", "-----BEGIN ")
MARKED_KEY = re.compile(
    r"\b(?:A[KS]IA[A-Z0-9]{16}\b|gh[oprsu]_[A-Za-z0-9]{36}|glpat-[\w-]{20}|xox[abprs]-[\w-]{10,}|sk[-_][\w-]{20,}|AIza[\w-]{35})"
    r"|-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"
)

# Gazetteers: common top-level domains and words that announce or rule out a kind.
TOP_DOMAINS = frozenset("com org net edu gov int info io co de fr es it nl eu uk us ca au ch at be pl se no dk fi pt br mx in jp cn".split())
CONTACT = re.compile(r"\b(?:e-?mail|contact|call|phone|tel|mobile|fax|write to|reach|card|visa|paid with|ip|host|address|server)\b", re.I)
OTHER = re.compile(r"\b(?:order|invoice|version|isbn|issn|doi|page|serial|part no|build|release|token|hash|commit)\b", re.I)
CREDENTIAL = re.compile(r"(?:password|passwd|pwd|secret|token|key|credential|login)", re.I)
PLACEHOLDER = re.compile(r"\b(?:example|placeholder|changeme|dummy|checksum|commit)\b", re.I)
NEAR = 40


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        # The name is the run of name characters before the sign, after the last match.
        name = at
        while name > done and EMAIL_NAME.match(text[name - 1]):
            name -= 1
        host = EMAIL_HOST.match(text, at + 1) if name < at else None
        done = host.end() if host else at + 1
        if host:
            yield Span(name, done, "email")
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def shaped_spans(text: str) -> list[tuple[Span, bool]]:
    """Leftmost, non-overlapping matches of each kind, and whether they pass its check."""
    found = [(span, True) for span in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        found.append((Span(*m.span(), "ip"), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits):
                found.append((Span(*m.span(), "card"), len(digits) <= 19 and _passes_luhn(digits)))
    if "+" in text:
        for m in PHONE.finditer(text):
            found.append((Span(*m.span(), "phone"), 10 <= sum(c.isdigit() for c in m[0]) <= 15))
    return sorted(found, key=lambda s: (s[0].start, KINDS.index(s[0].kind)))


def _secrets(text: str) -> list[Span]:
    """Values assigned to names of credentials, and marked keys, where they don't overlap."""
    found = [m.span(1) for m in ASSIGNED.finditer(text) if SECRET_NAME.search(text, max(0, m.start() - 16), m.start())]
    if any(mark in text for mark in KEY_MARKS):
        found += [m.span() for m in MARKED_KEY.finditer(text)]
    spans, done = [], 0
    for start, end in sorted(found):
        if start >= done:
            spans.append(Span(start, end, "secret"))
            done = end
    return spans


def candidates(text: str) -> tuple[list[Span], list[tuple[Span, int]]]:
    """The spans that pass their kind's check, and other candidates with its vote.

    Other candidates are matches that fail the check (-1) and looser shapes, of
    which it has no opinion (0).  They touch no span that passes.
    """
    shaped = shaped_spans(text)
    strict = [span for span, passes in shaped if passes]
    others = [(span, -1) for span, passes in shaped if not passes]
    for kind, pattern in LOOSE.items():
        if kind != "email" or SPELLED_AT.search(text):
            others += [(Span(*m.span(), kind), 0) for m in pattern.finditer(text)]
    others += [(span, 0) for span in _secrets(text)]
    free = _outside(strict)
    return strict, [(s, vote) for s, vote in others if free(s)]


def _outside(spans: list[Span]) -> Callable[[Span], bool]:
    """A test whether a span touches none of ``spans``, which are sorted by start."""
    starts, ends = [], []
    for s in spans:
        if ends and s.start < ends[-1]:
            ends[-1] = max(ends[-1], s.end)
        else:
            starts.append(s.start)
            ends.append(s.end)

    def free(span: Span) -> bool:
        before = bisect_left(starts, span.end)
        return not before or ends[before - 1] <= span.start

    return free


def votes(text: str, span: Span, check: int) -> tuple[int, ...]:
    """The labelers' votes on a span: 1 personal, -1 not, 0 no opinion.

    In order: the check of its kind, the gazetteer of its kind, words that
    announce personal data nearby, words that announce other numbers, and
    whether the span stands free of surrounding letters and digits.
    """
    body = text[span.start : span.end]
    if span.kind == "email":
        known = 1 if re.split(r"\W+", body.rstrip(")]. ").lower())[-1] in TOP_DOMAINS else -1
    elif span.kind == "ip":
        known = -1 if body.startswith(("0.", "127.", "255.")) else 1
    elif span.kind == "card":
        known = 1 if body[0] in "3456" else -1
    elif span.kind == "secret":
        mixed = re.search(r"[0-9]", body) and re.search(r"[A-Za-z]", body)
        known = 1 if MARKED_KEY.match(body) or (mixed and len(set(body)) >= 6) else -1
    else:
        digits = re.sub(r"\D", "", body)
        known = -1 if len(set(digits)) < 3 else 1
    before = text[max(0, span.start - NEAR) : span.start]
    announces, denies = (CREDENTIAL, PLACEHOLDER) if span.kind == "secret" else (CONTACT, OTHER)
    joined = text[span.start - 1 : span.start].isalnum() or text[span.end : span.end + 1].isalnum()
    return (
        check,
        known,
        1 if announces.search(before) else 0,
        -1 if denies.search(before) else 0,
        -1 if joined else 0,
    )


class SpanModel(NamedTuple):
    """Logistic weights over a candidate's kind and votes."""

    weights: np.ndarray

    def accepts(self, kind: str, vote: tuple[int, ...]) -> bool:
        return bool(_inputs([(kind, *vote)]) @ self.weights > 0)


def _inputs(patterns: list[tuple]) -> np.ndarray:
    """One column per kind, then one per labeler and kind of vote."""
    rows = [[1.0 * (p[0] == k) for k in MODEL_KINDS] + [1.0 * (v == s) for v in p[1:] for s in (1, -1)] for p in patterns]
    return np.array(rows).reshape(len(patterns), len(MODEL_KINDS) + 10)


def weigh_labelers(patterns: list[tuple], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that candidates of each vote pattern are personal data.

    Expectation-maximisation: given each candidate's probability, estimate how
    often every labeler gives each vote on personal data and on the rest; given
    those rates, estimate the probabilities again.  It starts from the majority.
    """
    ballots = np.array([p[1:] for p in patterns]).reshape(len(patterns), -1)
    belief = 1 / (1 + np.exp(-ballots.sum(axis=1, dtype=float)))
    for _ in range(rounds):
        logit = np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1))
        total = np.full(len(patterns), logit)
        for j in range(ballots.shape[1]):
            # Looser shapes have no check, so the check's silence is no evidence.
            opinions = (1, 0, -1) if j else (1, -1)
            heard = np.isin(ballots[:, j], opinions)
            yes_all, no_all = (counts * belief)[heard].sum(), (counts * (1 - belief))[heard].sum()
            for vote in opinions:
                cast = ballots[:, j] == vote
                yes = ((counts * belief)[cast].sum() + 1) / (yes_all + len(opinions))
                no = ((counts * (1 - belief))[cast].sum() + 1) / (no_all + len(opinions))
                total[cast] += np.log(yes / no)
        belief = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return belief


def train_span_model(patterns: list[tuple], counts: np.ndarray, steps: int = 2000) -> SpanModel:
    """Fit the final classifier to the weighed votes by gradient descent."""
    x = _inputs(patterns)
    weights = np.zeros(len(MODEL_KINDS) + 10)
    if not len(patterns):
        return SpanModel(weights)
    share = np.log1p(counts) / np.log1p(counts).sum()
    belief = weigh_labelers(patterns, counts)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ weights))) - belief
        weights -= 1.0 * (x.T @ (share * error) + 1e-4 * weights)
    return SpanModel(weights)


def learn_personal_data(docs: DataFrame) -> SpanModel:
    """Count the vote patterns of all candidates in all texts and train on them.

    A pattern is a kind and five votes of at most three values, so however many
    documents there are, fewer than a thousand counts reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                strict, others = candidates(text)
                seen.update((s.kind, *votes(text, s, 1)) for s in strict)
                seen.update((s.kind, *votes(text, s, check)) for s, check in others)
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(map(str, k)) for k in seen], pa.list_(pa.string())), pa.array(list(seen.values()), pa.int64())],
            names=["pattern", "n"],
        )

    rows = docs.select("text").mapInArrow(count, "pattern array<string>, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    rows = sorted((r.pattern[0], *map(int, r.pattern[1:]), r.n) for r in rows)
    return train_span_model([r[:-1] for r in rows], np.array([r[-1] for r in rows], float))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans of personal data in each whole text.

    Matches that pass their kind's check always count.  Looser shapes are added
    as ``spelled_email``, ``local_phone`` and ``secret`` (passwords, tokens and
    keys) where the trained classifier accepts their votes; matches that fail the check only serve it as evidence.

    Returns ``doc_id``, ``base`` (checked matches) and ``spans`` (all), as
    ``kind:start:end`` joined by commas in order of start and kind; offsets are
    code points, the end exclusive.  Null and empty texts have none.
    """

    order = [*KINDS, *LOOSE_KINDS.values()]

    def label(spans: list[Span]) -> str:
        return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, order.index(s.kind))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, every = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                strict, others = candidates(text)
                added = [s._replace(kind=LOOSE_KINDS[s.kind]) for s, check in others if check == 0 and model.accepts(s.kind, votes(text, s, check))]
                base.append(label(strict))
                every.append(label(strict + added))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, pa.string()), pa.array(every, pa.string())], names=["doc_id", "base", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, base string, spans string")
