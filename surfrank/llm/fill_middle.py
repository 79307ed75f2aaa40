"""Fill-in-the-middle training texts, cut from seekable frames."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from surfrank.llm.text_frames import FramedText, find_in_frames, split_frames, stream_frames

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)


def draws(doc_id: int | None, seed: int = 1) -> list[int]:
    """Four numbers that only the document's id and the seed decide."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]


def rearrange(text: FramedText, numbers: list[int], share: int, suffix_first: int, packer: zstandard.ZstdCompressor):
    """Form, output frames, and the characters of prefix and middle (none if plain)."""
    n = text.tokens[-1]
    if n == 0 or numbers[2] % 100 >= share or any(find_in_frames(text.frames, m) >= 0 for m in MARKS):
        return "plain", text.frames, None, None
    first, last = sorted(x % (n + 1) for x in numbers[:2])
    (a, head, start, before), (b, stop, tail, until) = (split_frames(text, k, packer) for k in (first, last))
    prefix, suffix = text.frames[:a] + head, tail + text.frames[b + 1 :]
    if a < b:
        middle = start + text.frames[a + 1 : b] + stop
    else:
        whole = b"".join(stream_frames(text.frames[a : a + 1]))
        size = sum(map(zstandard.frame_content_size, head))
        inner = whole[size : sum(map(zstandard.frame_content_size, stop))]
        middle = [packer.compress(inner)] if inner else []
    p, s, m = ([packer.compress(mark)] for mark in MARKS)
    if numbers[3] % 100 < suffix_first:
        return "spm", s + suffix + p + prefix + m + middle, before, until - before
    return "psm", p + prefix + s + suffix + m + middle, before, until - before


def restore(form: str, frames: list[bytes]) -> Iterator[bytes]:
    """The original text of an output, a frame at a time."""
    if form == "plain":
        yield from stream_frames(frames)
        return
    p, s, m = (find_in_frames(frames, mark) for mark in MARKS)
    size = len(PREFIX)
    yield from stream_frames(frames, p + size, s if p < s else m)
    yield from stream_frames(frames, m + size)
    yield from stream_frames(frames, s + size, m if p < s else p)


def fill_in_middle(framed: DataFrame, share: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Cut texts in three at random tokens and put the middle last.

    ``framed`` comes from ``frame_texts``.  ``share`` percent of the documents
    are rearranged: ``<P>prefix<S>suffix<M>middle``, or for ``suffix_first``
    percent of them ``<S>suffix<P>prefix<M>middle``.  Others stay plain, and so
    do empty texts and those that hold one of the marks.  An id always gets the
    same cuts in the same text; rows without an id share one draw.

    Returns ``doc_id``, ``n`` (tokens), ``form`` (``psm``, ``spm`` or
    ``plain``), ``prefix_chars``, ``middle_chars`` (null if plain) and
    ``output``: frames that, joined, are the Zstandard stream of the new text.
    Frames without a cut are taken over as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            ids, tokens = batch.column("doc_id").to_pylist(), batch.column("tokens").to_pylist()
            texts = map(FramedText, batch.column("frames").to_pylist(), tokens, batch.column("chars").to_pylist())
            rows = [rearrange(t, draws(i, seed), share, suffix_first, packer) for i, t in zip(ids, texts)]
            form, output, prefix, middle = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([t[-1] for t in tokens], pa.int64()),
                    pa.array(form, pa.string()),
                    pa.array(prefix, pa.int64()),
                    pa.array(middle, pa.int64()),
                    pa.array(output, pa.list_(pa.binary())),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return framed.select("doc_id", "frames", "tokens", "chars").mapInArrow(
        cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
    )


def with_digests(outputs: DataFrame) -> DataFrame:
    """Replace ``output`` by SHA-256 digests of the new text and of the original rebuilt from it."""

    def digest(chunks: Iterator[bytes]) -> str:
        seen = hashlib.sha256()
        for chunk in chunks:
            seen.update(chunk)
        return seen.hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = batch.column("output").to_pylist()
            restored = [digest(restore(form, frames)) for form, frames in zip(batch.column("form").to_pylist(), outputs)]
            arrays = [*batch.columns[:-1], pa.array([digest(stream_frames(o)) for o in outputs], pa.string()), pa.array(restored, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names[:-1], "output_sha256", "restored_sha256"])

    return outputs.mapInArrow(
        read, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    )
