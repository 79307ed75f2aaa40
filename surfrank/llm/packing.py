"""Pack token ids of documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from surfrank.llm.words import text_blocks

END, PAD = 256, 257
SCHEMA = (
    "n_rows int, ids binary, cu_seqlens array<int>, position_resets array<int>, "
    "segment_doc array<long>, segment_offset array<long>"
)


def byte_ids(texts: pa.Array) -> Iterator[np.ndarray]:
    """UTF-8 bytes as ids 0 to 255, with ``END`` after each text."""
    for _, offsets, data in text_blocks(texts):
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield np.append(data[a:b].astype(np.uint16), np.uint16(END))


class FitTree:
    """A segment tree over free capacities that finds the tightest open row."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._count(free, 1)

    def _count(self, free: int, change: int) -> None:
        at = free + self.leaves
        while at:
            self.open[at] += change
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (free, row) of the least free capacity that holds ``length``."""
        at = length + self.leaves
        while not self.open[at]:
            # Go up until a subtree of larger capacities opens to the right.
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        free = at - self.leaves
        self._count(free, -1)
        return free, self.rows[free].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Deal pieces of at most ``capacity`` into rows, longest first, each into the tightest gap."""
    tree, rows = FitTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        free, row = tree.take(length) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        tree.add(free - length, row)
    return rows


def pack_documents(
    docs: DataFrame,
    length: int = 2048,
    encode: Callable[[pa.Array], Iterator[np.ndarray]] = byte_ids,
    window_ids: int = 1 << 22,
    matrix_rows: int = 128,
    pad: int = PAD,
    dtype: str = "<u2",
) -> DataFrame:
    """Write all documents as packed id matrices of ``length`` columns.

    Each task packs its own documents, ``window_ids`` ids at a time, so nothing
    is shuffled and memory is bounded.  Documents longer than a row are cut into
    full rows and a rest; the pieces and all other documents are packed by
    best-fit decreasing.  ``encode`` turns a column of texts into ids; give a
    tokenizer's function, padding id and ``dtype`` to use other ids than bytes.

    Each result row is a matrix: ``ids`` (``n_rows`` x ``length``, row by row),
    ``cu_seqlens`` (segment borders in the flattened matrix, padding included as
    segments of its own), ``position_resets`` (where positions restart at 0 for
    a segment of text), and for those segments ``segment_doc`` and
    ``segment_offset``, the id's offset in its document.  Together they restore
    every document.  Null and empty texts are a single end mark; null document
    ids stay null.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
                if size >= window_ids:
                    yield from _matrices(doc_ids, texts, length, matrix_rows, pad, dtype)
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield from _matrices(doc_ids, texts, length, matrix_rows, pad, dtype)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _matrices(doc_ids: list, texts: list[np.ndarray], length: int, matrix_rows: int, pad: int, dtype: str) -> Iterator[pa.RecordBatch]:
    pieces = [(i, at) for i, ids in enumerate(texts) for at in range(0, len(ids), length)]
    lengths = np.array([min(length, len(texts[i]) - at) for i, at in pieces], np.int64)
    rows = best_fit_decreasing(lengths, length)
    for first in range(0, len(rows), matrix_rows):
        part = rows[first : first + matrix_rows]
        matrix = np.full((len(part), length), pad, dtype)
        borders, resets, docs, offsets = [0], [], [], []
        for r, row in enumerate(part):
            at = 0
            for piece in row:
                doc, offset = pieces[piece]
                n = int(lengths[piece])
                matrix[r, at : at + n] = texts[doc][offset : offset + n]
                resets.append(r * length + at)
                docs.append(doc_ids[doc])
                offsets.append(offset)
                at += n
                borders.append(r * length + at)
            if at < length:
                borders.append((r + 1) * length)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([len(part)], pa.int32()),
                pa.array([matrix.tobytes()], pa.binary()),
                pa.array([borders], pa.list_(pa.int32())),
                pa.array([resets], pa.list_(pa.int32())),
                pa.array([docs], pa.list_(pa.int64())),
                pa.array([offsets], pa.list_(pa.int64())),
            ],
            names=["n_rows", "ids", "cu_seqlens", "position_resets", "segment_doc", "segment_offset"],
        )
