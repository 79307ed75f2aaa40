"""Texts as independent Zstandard frames that can be entered at any token.

A token is a run of the letters A-Z and a-z, or any other single character.
Frames end at token borders and know how many tokens and characters lie before
them, so a reader finds a token by decompressing one frame.  Frames joined in
order are an ordinary Zstandard stream of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from surfrank.llm.words import text_blocks

FRAME_BYTES = 1 << 16
SCHEMA = "doc_id long, frames array<binary>, tokens array<long>, chars array<long>"

_codes = np.arange(256)
IS_LETTER = ((_codes >= 65) & (_codes <= 90)) | ((_codes >= 97) & (_codes <= 122))
STARTS_CHAR = (_codes & 0xC0) != 0x80


def token_starts(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which the tokens of a UTF-8 text begin."""
    letter = IS_LETTER[data]
    starts = STARTS_CHAR[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


class FramedText(NamedTuple):
    """Frames of one text; ``tokens`` and ``chars`` count what lies before each frame, and in all."""

    frames: list[bytes]
    tokens: list[int]
    chars: list[int]


def frame_text(data: np.ndarray, packer: zstandard.ZstdCompressor, frame_bytes: int = FRAME_BYTES) -> FramedText:
    """Compress a text in frames of about ``frame_bytes`` that end between tokens."""
    starts = token_starts(data)
    cuts = np.searchsorted(starts, np.arange(0, len(data), frame_bytes))
    cuts = np.unique(cuts[cuts < len(starts)])
    edges = np.r_[starts[cuts], len(data)]
    frames = [packer.compress(data[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:])]
    chars = [0, *np.cumsum([np.count_nonzero(STARTS_CHAR[data[a:b]]) for a, b in zip(edges[:-1], edges[1:])]).tolist()]
    return FramedText(frames, [*cuts.tolist(), len(starts)], chars)


def split_frames(text: FramedText, token: int, packer: zstandard.ZstdCompressor) -> tuple[int, list[bytes], list[bytes], int]:
    """Enter a text at a token: the frame it lies in, that frame's two halves, and characters before it.

    Only that frame is decompressed.  A half without text has no frame.
    """
    at = int(np.searchsorted(text.tokens, token, side="right")) - 1
    if text.tokens[at] == token:
        return at, [], text.frames[at : at + 1], text.chars[at]
    whole = zstandard.decompress(text.frames[at])
    data = np.frombuffer(whole, np.uint8)
    cut = int(token_starts(data)[token - text.tokens[at]])
    before = text.chars[at] + np.count_nonzero(STARTS_CHAR[data[:cut]])
    return at, [packer.compress(whole[:cut])], [packer.compress(whole[cut:])], int(before)


def stream_frames(frames: list[bytes], start: int = 0, end: int | None = None) -> Iterator[bytes]:
    """The bytes from ``start`` to ``end``, a frame at a time; frames outside are skipped unread."""
    at = 0
    for frame in frames:
        size = zstandard.frame_content_size(frame)
        if at + size > start and (end is None or at < end):
            whole = zstandard.decompress(frame) if size else b""
            yield whole[max(0, start - at) : None if end is None else max(0, end - at)]
        at += size


def find_in_frames(frames: list[bytes], mark: bytes) -> int:
    """Byte offset of the first ``mark``, which may cross frames; -1 without one."""
    at, tail = 0, b""
    for piece in stream_frames(frames):
        found = (tail + piece).find(mark)
        if found >= 0:
            return at - len(tail) + found
        at += len(piece)
        tail = (tail + piece)[1 - len(mark) :]
    return -1


def frame_texts(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Store whole texts as frames: ``doc_id``, ``frames``, and ``tokens`` and ``chars`` before each.

    The two counts have one more entry, the text's total.  Null and empty texts
    have no frames.  ``docs`` needs ``doc_id`` and ``text``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column("text")):
                texts = [frame_text(data[a:b], packer, frame_bytes) for a, b in zip(offsets[:-1], offsets[1:])]
                frames, tokens, chars = zip(*texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array(frames, pa.list_(pa.binary())),
                        pa.array(tokens, pa.list_(pa.int64())),
                        pa.array(chars, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "frames", "tokens", "chars"],
                )

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
