"""Vectorised word hashing over Arrow text columns.

Arrow keeps a text column as one byte buffer plus offsets.  The helpers here
split that buffer into words and hash every word with a few array operations,
so no Python object is made per word.  Texts are handled whole; a block holds
complete documents and is closed once it reaches ``BLOCK_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_letters = np.arange(256)
LOWER = np.where((_letters >= 65) & (_letters <= 90), _letters + 32, _letters).astype(np.uint8)
IS_SPACE = np.isin(_letters, [0x20, *range(0x09, 0x0E)])


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
_powers = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, offsets, data)`` blocks of whole texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


class Words(NamedTuple):
    """Words of a block: byte spans, 64-bit hashes, and each text's first word index."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def split_words(offsets: np.ndarray, data: np.ndarray, letters: np.ndarray = LOWER) -> Words:
    """Split texts at ASCII white space and hash the words, by default after lower-casing A-Z.

    ``letters`` gives the byte that each byte counts as.
    """
    n = len(data)
    inside = ~IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:n]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[letters[data]] * _powers_of(_BASE, n + 1)[:n], out=prefix[1:])
    hashes = mix64((prefix[end] - prefix[start]) * _powers_of(_BASE_INVERSE, n + 1)[start])
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as a sorted array of hashes.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    h = words.hash
    rolled = np.zeros(len(h), np.uint64)
    sizes = np.diff(words.first)
    whole = []
    for k in range(width):
        left = max(0, len(h) - k)
        rolled[:left] = mix64(rolled[:left] + h[k:] + np.uint64(k + 1))
        whole.append(rolled.copy() if (sizes == k + 1).any() else rolled)
    out = []
    for a, n in zip(words.first[:-1].tolist(), sizes.tolist()):
        if n >= width:
            found = np.sort(rolled[a : a + n - width + 1])
            out.append(found[np.r_[True, found[1:] != found[:-1]]])
        else:
            out.append(whole[n - 1][a : a + 1] if n else rolled[:0])
    return out
