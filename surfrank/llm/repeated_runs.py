"""Find and collapse stretches of text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from surfrank.llm.words import BLOCK_BYTES, IS_SPACE, Words, mix64, split_words, text_blocks

MIN_WORDS = 24
MIN_REPEATS = 3
SHORT = 32
SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "strongest struct<start: long, length: long, period: long>, text string"
)

_EXACT = np.arange(256, dtype=np.uint8)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_STEP_BACK = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def _slide(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` over every ``width`` neighbouring values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def _gram_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on."""
    powers = np.full(len(words) + 1, _STEP)
    powers[0] = 1
    sums = np.r_[np.uint64(0), np.cumsum(words * np.cumprod(powers)[:-1])]
    powers[1:] = _STEP_BACK
    return mix64((sums[size:] - sums[:-size]) * np.cumprod(powers)[: len(words) - size + 1])


def _seeds(words: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Pairs of a lag and a position from which ``high`` words come again that much later.

    A run of at least three periods, each from ``low`` to ``high`` words, holds
    two windows one period apart that lie wholly inside it.  Equal windows have
    their smallest keys at the same place, so that place comes again after one
    period; as a key covers a full period, it does not come earlier.
    """
    window = 2 * low - high + 1
    if len(words) < high + window:
        return
    keys = _gram_keys(words, high)
    lowest = np.pad(_slide(keys, window, np.minimum), window - 1)
    at = np.flatnonzero(_slide(lowest, window, np.maximum) == keys)
    at = at[np.argsort(keys[at], kind="stable")]
    lag = np.diff(at)
    found = np.flatnonzero((keys[at[1:]] == keys[at[:-1]]) & (lag >= low) & (lag <= high))
    order = np.lexsort((at[found], lag[found]))
    yield from zip(lag[found][order].tolist(), at[found][order].tolist())


def _matching(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How far from ``at`` words equal those ``lag`` later, going by ``step`` (1 or -1)."""
    matched, size = 0, 256
    here, there = (words[at:], words[at + lag :]) if step > 0 else (words[:at][::-1], words[: at + lag][::-1])
    limit = min(len(here), len(there))
    while matched < limit:
        upto = min(matched + size, limit)
        unlike = np.flatnonzero(here[matched:upto] != there[matched:upto])
        if len(unlike):
            return matched + int(unlike[0])
        matched, size = upto, 2 * size
    return limit


def _short_runs(words: np.ndarray, min_words: int) -> Iterator[tuple[int, int, int]]:
    for lag in range(1, min(SHORT, len(words) // MIN_REPEATS) + 1):
        same = np.flatnonzero(words[lag:] == words[:-lag])
        if len(same):
            breaks = np.flatnonzero(np.diff(same) != 1)
            start, end = same[np.r_[0, breaks + 1]], same[np.r_[breaks, len(same) - 1]] + 1 + lag
            for i in np.flatnonzero(end - start >= max(min_words, MIN_REPEATS * lag)).tolist():
                yield int(start[i]), int(end[i]), lag


def _long_runs(words: np.ndarray, low: int, high: int, min_words: int) -> Iterator[tuple[int, int, int]]:
    last_lag, last_end = 0, 0
    for lag, at in _seeds(words, low, high):
        if lag == last_lag and at + lag < last_end:
            continue
        start, end = at - _matching(words, at, lag, -1), at + lag + _matching(words, at, lag, 1)
        last_lag, last_end = lag, end
        if end - start >= max(min_words, MIN_REPEATS * lag):
            yield start, end, lag


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of several texts: rows of start, end and smallest period, sorted.

    ``words`` holds the word hashes of all texts and ``first`` where each text
    begins, and the end.  A run has at least three periods and ``min_words``
    words, and no neighbouring word continues it.  Periods up to ``SHORT`` are
    looked for directly; longer ones scale by scale, each half as long again.
    """
    sizes = np.diff(first)
    # A word of its own after each text keeps runs from crossing into the next one.
    marks = mix64(np.arange(len(sizes), dtype=np.uint64) + np.uint64(1 << 60))
    line = np.insert(words, first[1:], marks)
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    found = {(start, end): lag for start, end, lag in reversed(list(_short_runs(line, min_words)))}
    low = SHORT + 1
    while MIN_REPEATS * low <= sizes.max(initial=0):
        high = 3 * low // 2
        place = np.flatnonzero((sizes >= MIN_REPEATS * low)[text])
        for start, end, lag in _long_runs(line[place], low, high, min_words):
            found.setdefault((int(place[start]), int(place[end - 1]) + 1), lag)
        low = high + 1
    runs = np.array([(start, end, lag) for (start, end), lag in found.items()], np.int64).reshape(-1, 3)
    runs[:, :2] -= text[runs[:, :1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined_words(words: Words, stay: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Each text's staying words with one space between them."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))[stay]
    start, end = words.start[stay], words.end[stay]
    # The byte after a word is white space if another word of the text follows.
    spaces = end[:-1][text[1:] == text[:-1]]
    steps = np.zeros(len(data) + 1, np.int8)
    steps[start] += 1
    np.subtract.at(steps, end, 1)
    taken = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    taken[spaces] = True
    out = np.where(IS_SPACE[data], np.uint8(0x20), data)[taken]
    borders = np.r_[0, np.cumsum(taken)][offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())


def _run_array(runs: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=["start", "length", "period"])


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find the runs of every whole text and keep one period of each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out, and
    every row is handled by itself, repeated or not.  Words lie between ASCII
    white space and are compared exactly.  A run is a stretch of at least three
    periods and ``min_words`` words that no neighbouring word continues; runs
    may overlap.

    Returns ``doc_id``, ``n_words``, ``runs`` (word number of the start, length
    and smallest period, sorted), ``strongest`` (the run with most periods; of
    equal ones the first, then the shortest period; null without runs) and
    ``text``: the words outside all runs or in the first period of every run
    they are in, joined by single spaces.  Null texts are empty.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in text_blocks(batch.column("text"), BLOCK_BYTES):
                words = split_words(offsets, data, _EXACT)
                runs = find_runs(words.hash, words.first, min_words)
                stay = np.ones(len(words.hash), bool)
                for start, end, period in runs.tolist():
                    stay[start + period : end] = False
                text = np.searchsorted(words.first, runs[:, 0], side="right") - 1
                runs[:, 1] -= runs[:, 0]
                runs[:, 0] -= words.first[text]
                n = len(offsets) - 1
                strongest: list[dict | None] = [None] * n
                for t, (start, length, period) in zip(text.tolist(), runs.tolist()):
                    best = strongest[t]
                    if best is None or Fraction(length, period) > Fraction(best["length"], best["period"]):
                        strongest[t] = {"start": start, "length": length, "period": period}
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, n),
                        pa.array(np.diff(words.first)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), _run_array(runs)),
                        pa.array(strongest, _run_array(runs).type),
                        _joined_words(words, stay, offsets, data),
                    ],
                    names=["doc_id", "n_words", "runs", "strongest", "text"],
                )

    return docs.select("doc_id", "text").mapInArrow(collapse, SCHEMA)
