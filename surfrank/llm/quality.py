"""A byte-level convolutional quality classifier in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surfrank.llm.words import text_blocks

WIDTH = 4
FILTERS = 16
CHUNK = 256
# Each byte scored at once takes 128 bytes of memory.
SCORE_BYTES = 1 << 18


class Network(NamedTuple):
    """``filters[j, byte]`` is what a byte at offset ``j`` adds to each filter."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray


def _responses(net: Network, data: np.ndarray) -> np.ndarray:
    """Every filter at every position where it fits."""
    n = max(0, len(data) - WIDTH + 1)
    out = np.take(net.filters[0], data[:n], axis=0)
    for j in range(1, WIDTH):
        out += np.take(net.filters[j], data[j : j + n], axis=0)
    return out


def _chunks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunk starts and ends in filter positions, and the text of each chunk.

    Chunks lie ``CHUNK`` positions apart and reach ``WIDTH - 1`` bytes into the
    next one, so no filter position of a text is skipped.
    """
    positions = np.maximum(np.diff(offsets) - WIDTH + 1, 0)
    counts = -(-positions // CHUNK)
    text = np.repeat(np.arange(len(positions)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[:-1][text] + nth * CHUNK
    return start, np.minimum(start + CHUNK, (offsets[:-1] + positions)[text]), text


def _pooled(responses: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The largest response of each filter in each chunk."""
    if not len(start):
        return np.empty((0, FILTERS), np.float32)
    edges = np.stack([start, end], 1).ravel()
    edges = edges[:-1] if edges[-1] >= len(responses) else edges
    return np.maximum.reduceat(responses, edges, axis=0)[::2]


def _features(net: Network, offsets: np.ndarray, data: np.ndarray):
    start, end, text = _chunks(offsets)
    responses = _responses(net, data)
    active = np.maximum(_pooled(responses, start, end) + net.bias, 0)
    counts = np.bincount(text, minlength=len(offsets) - 1)
    sums = np.zeros((len(counts), FILTERS), np.float32)
    if len(text):
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        sums[text[first]] = np.add.reduceat(active, first, axis=0)
    return sums / np.maximum(counts, 1)[:, None], (responses, start, end, text, active, counts)


def score_texts(net: Network, column: pa.Array) -> np.ndarray:
    """Probability of good quality for each text, from all of its bytes."""
    out = np.empty(len(column))
    for first, offsets, data in text_blocks(column, SCORE_BYTES):
        features, _ = _features(net, offsets, data)
        out[first : first + len(features)] = 1 / (1 + np.exp(-(features @ net.weights + net.intercept[0])))
    return out


def train(texts: list[str], labels: np.ndarray, steps: int = 900, batch: int = 32, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network with Adam; without both labels it returns the base rate."""
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.2, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.2, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    labels = np.asarray(labels, np.float32)
    if len(set(labels.tolist())) < 2:
        rate_of_good = (labels.sum() + 1) / (len(labels) + 2)
        return net._replace(weights=np.zeros(FILTERS, np.float32), intercept=np.log([rate_of_good / (1 - rate_of_good)]).astype(np.float32))
    means = [np.zeros_like(p) for p in net]
    squares = [np.zeros_like(p) for p in net]
    for step in range(1, steps + 1):
        picked = rng.integers(0, len(texts), batch)
        ((_, offsets, data),) = text_blocks(pa.array([texts[i] for i in picked]), 1 << 40)
        grads = _gradients(net, offsets, data, labels[picked])
        speed = rate * (1 - step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for p, g, m, v in zip(net, grads, means, squares):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= speed * m / (np.sqrt(v) + 1e-8)
    return net


def _gradients(net: Network, offsets: np.ndarray, data: np.ndarray, labels: np.ndarray) -> Network:
    features, (responses, start, end, text, active, counts) = _features(net, offsets, data)
    error = 1 / (1 + np.exp(-(features @ net.weights + net.intercept[0]))) - labels
    error /= len(labels)
    back = error[text, None] * net.weights / counts[text, None] * (active > 0)
    filters = np.zeros_like(net.filters)
    for chunk, (a, b) in enumerate(zip(start.tolist(), end.tolist())):
        best = a + responses[a:b].argmax(axis=0)
        for j in range(WIDTH):
            np.add.at(filters[j], (data[best + j], np.arange(FILTERS)), back[chunk])
    return Network(filters, back.sum(axis=0), features.T @ error, error.sum(keepdims=True))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by their id, never lends its labels."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 2400, max_bytes: int = 32 << 20) -> Network:
    """Train on whole texts of at most ``max_rows`` labelled documents, drawn by a hash of their id.

    The sample reaches the driver, so it ends before it exceeds ``max_bytes`` of
    text.  A text of more than a hundredth of that is never drawn, as it would
    take the place of many others.  Rows that repeat an id count once.
    """
    usable = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    drawn = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    size = F.octet_length("text")
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull() & (size <= max_bytes // 100)).join(F.broadcast(drawn), "doc_id")
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    # At most max_rows rows come together here.
    so_far = F.sum(size).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    rows = texts.withColumn("so_far", so_far).filter(F.col("so_far") <= max_bytes).drop("so_far").toPandas().sort_values("doc_id")
    return train(rows.text.tolist(), rows.quality.to_numpy())


def score_quality(docs: DataFrame, net: Network, name: str = "score") -> DataFrame:
    """Add each document's quality between 0 and 1 as the last column ``name``.

    A column of that name in the input is replaced.  Only ``text`` is read.
    Null, empty and very short texts have no filter position and get the
    network's score for no evidence.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(score_texts(net, pa.Array.from_pandas(text, type=pa.large_string())))

    kept = [F.col(f"`{c}`") for c in docs.columns if c != name]
    return docs.select(*kept, score("text").alias(name))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality reaches ``threshold``, all columns kept."""
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    scored = score_quality(packed, learn_quality(docs, labels))
    return scored.filter(F.col("score") >= threshold).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
