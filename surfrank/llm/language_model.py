"""Score whole documents with a small gated recurrent language model."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.llm.words import LOWER, split_words, text_blocks
from surfrank.session import cut_lineage

HIDDEN = 16
GROUP = 32
HEAD = GROUP * GROUP
SHAPES = 32
LANES = 256
WINDOW = 32
COMMON_WORDS = 1_000_000
END_WORD = np.uint64(0x0E0F)
# Tasks that add up trained models before the driver averages their sums.
MODEL_SUMS = 16


def _ending_groups() -> np.ndarray:
    """Sixteen groups of a word's last byte: letters by threes, marks, digits, the rest."""
    groups = np.full(256, 15, np.int16)
    groups[97:123] = np.arange(26) // 3
    groups[48:58] = 9
    groups[ord(",")], groups[ord(".")], groups[ord("|")] = 10, 11, 12
    groups[[ord(c) for c in "!#$%&*"]] = 13
    groups[128:] = 14
    return groups


_ENDINGS = _ending_groups()


def document_tokens(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and shapes with an end token after each text, and text borders.

    A shape tells a word's ending and whether it has non-ASCII letters; rare
    words are predicted by it.
    """
    words = split_words(offsets, data)
    wide = np.concatenate([[0], np.cumsum(data >= 128)])
    shape = _ENDINGS[LOWER[data[words.end - 1]]] + 16 * (wide[words.end] > wide[words.start])
    ends = words.first[1:]
    return (
        np.insert(words.hash, ends, END_WORD).view(np.int64),
        np.insert(shape, ends, 0),
        words.first + np.arange(len(offsets)),
    )


class Vocabulary(NamedTuple):
    """Counts of common words, sorted by hash, and sums over all training words."""

    words: np.ndarray
    log_counts: np.ndarray
    head: np.ndarray
    total: int
    distinct: int
    shape_mass: np.ndarray
    complete: bool

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return at, self.words[at] == tokens


class Model(NamedTuple):
    """A gated recurrent unit and a softmax over word classes, then words in a class.

    Frequent words fall into ``GROUP`` classes of ``GROUP`` words.  Each further
    class holds the other words of one shape, spread by their counts.
    """

    inputs: np.ndarray
    recur: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    within: np.ndarray
    within_bias: np.ndarray


def new_model(seed: int = 3) -> Model:
    rng = np.random.default_rng(seed)

    def normal(*shape):
        return rng.normal(0, 0.1, shape).astype(np.float32)

    return Model(
        normal(HEAD + SHAPES, 3 * HIDDEN),
        normal(HIDDEN, 3 * HIDDEN),
        normal(HIDDEN, GROUP + SHAPES),
        np.zeros(GROUP + SHAPES, np.float32),
        normal(GROUP, HIDDEN, GROUP),
        np.zeros((GROUP, GROUP), np.float32),
    )


def _step(m: Model, token: np.ndarray, h: np.ndarray):
    x, g = m.inputs[token], h @ m.recur
    gates = 0.5 + 0.5 * np.tanh(0.5 * (x[:, : 2 * HIDDEN] + g[:, : 2 * HIDDEN]))
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    fresh = np.tanh(x[:, 2 * HIDDEN :] + reset * g[:, 2 * HIDDEN :])
    return fresh + keep * (h - fresh), keep, reset, fresh, g[:, 2 * HIDDEN :]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x).sum(axis=1, keepdims=True))
    return x


def _word_classes(token: np.ndarray) -> np.ndarray:
    return np.where(token < HEAD, token // GROUP, token - HEAD + GROUP)


def _by_class(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the words of each frequent class."""
    order = np.argsort(classes.astype(np.int8), kind="stable")
    borders = np.searchsorted(classes[order], np.arange(GROUP + 1))
    for k in range(GROUP):
        if borders[k] < borders[k + 1]:
            yield k, order[borders[k] : borders[k + 1]]


def _log_probabilities(m: Model, h: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Natural log probability of each token's class, and of frequent words in it."""
    classes = _word_classes(token)
    out = _log_softmax(h @ m.classes + m.class_bias)[np.arange(len(h)), classes]
    for k, at in _by_class(classes):
        inner = _log_softmax(h[at] @ m.within[k] + m.within_bias[k])
        out[at] += inner[np.arange(len(at)), token[at] % GROUP]
    return out


def score_documents(m: Model, token: np.ndarray, borders: np.ndarray, end: int) -> np.ndarray:
    """Log10 probability of each document's tokens, state carried from first to last.

    Documents run side by side in lanes, one after the other in each lane.
    ``WINDOW`` steps at a time go through the output layer together; the state
    passes on to the next window and is cleared only where a document begins.
    """
    lengths = np.diff(borders)
    lanes: list[list[int]] = [[] for _ in range(min(LANES, len(lengths)))]
    load = np.zeros(len(lanes), np.int64)
    for doc in np.argsort(-lengths, kind="stable").tolist():
        lane = int(load.argmin())
        lanes[lane].append(doc)
        load[lane] += lengths[doc]
    order = np.argsort(-load, kind="stable")
    load = load[order]
    place = np.concatenate([np.arange(borders[d], borders[d + 1]) for lane in order for d in lanes[lane]])
    start = np.concatenate([[0], np.cumsum(load)[:-1]])
    before = np.concatenate([[end], token[:-1]])
    before[borders[:-1]] = end
    first = np.zeros(len(token), bool)
    first[borders[:-1]] = True
    gained = np.zeros(len(token), np.float32)
    h = np.zeros((len(lanes), HIDDEN), np.float32)
    for t in range(0, int(load[0]), WINDOW):
        states, places = [], []
        for s in range(t, min(t + WINDOW, int(load[0]))):
            active = int(np.searchsorted(-load, -s, side="left"))
            at = place[start[:active] + s]
            h = h[:active] * ~first[at][:, None]
            h = _step(m, before[at], h)[0]
            states.append(h)
            places.append(at)
        at = np.concatenate(places)
        gained[at] = _log_probabilities(m, np.concatenate(states), token[at])
    return np.add.reduceat(gained.astype(float), borders[:-1]) / np.log(10)


def train_model(
    token: np.ndarray, borders: np.ndarray, end: int, updates: int = 1500, lanes: int = 64, rate: float = 0.01, start: Model | None = None
) -> Model:
    """Fit a new model, or ``start``, by truncated backpropagation through windows of ``WINDOW`` steps."""
    m = Model(*[p.copy() for p in start]) if start else new_model()
    before = np.concatenate([[end], token[:-1]])
    first = np.zeros(len(token), bool)
    first[borders[:-1]] = True
    before[first] = end
    at = np.arange(lanes) * len(token) // lanes
    means, squares = [np.zeros_like(p) for p in m], [np.zeros_like(p) for p in m]
    h = np.zeros((lanes, HIDDEN), np.float32)
    for update in range(1, updates + 1):
        span = (at + np.arange(WINDOW)[:, None]) % len(token)
        at = (at + WINDOW) % len(token)
        grads, h = _window_gradients(m, before[span], token[span], first[span], h)
        speed = rate * (1 - update / (updates + 1)) * np.sqrt(1 - 0.99**update) / (1 - 0.9**update)
        for p, g, mean, square in zip(m, grads, means, squares):
            np.clip(g, -0.1, 0.1, out=g)
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= speed * mean / (np.sqrt(square) + 1e-6)
    return m


def _window_gradients(m: Model, before: np.ndarray, token: np.ndarray, first: np.ndarray, h: np.ndarray) -> tuple[Model, np.ndarray]:
    steps, lanes = token.shape
    kept, states = [], []
    for t in range(steps):
        h = h * ~first[t][:, None]
        after, *rest = _step(m, before[t], h)
        kept.append((h, *rest))
        states.append(after)
        h = after
    out, target = np.concatenate(states), token.ravel()
    grads = Model(*[np.zeros_like(p) for p in m])
    scale = np.float32(1 / len(target))
    classes = _word_classes(target)
    error = np.exp(_log_softmax(out @ m.classes + m.class_bias)) * scale
    error[np.arange(len(target)), classes] -= scale
    grads.classes[:] = out.T @ error
    grads.class_bias[:] = error.sum(axis=0)
    back = error @ m.classes.T
    for k, at in _by_class(classes):
        error = np.exp(_log_softmax(out[at] @ m.within[k] + m.within_bias[k])) * scale
        error[np.arange(len(at)), target[at] % GROUP] -= scale
        grads.within[k] = out[at].T @ error
        grads.within_bias[k] = error.sum(axis=0)
        back[at] += error @ m.within[k].T
    back = back.reshape(steps, lanes, HIDDEN)
    carried = np.zeros((lanes, HIDDEN), np.float32)
    inputs = np.empty((steps, lanes, 3 * HIDDEN), np.float32)
    for t in range(steps - 1, -1, -1):
        old, keep, reset, fresh, memory = kept[t]
        d = carried + back[t]
        d_fresh = d * (1 - keep) * (1 - fresh**2)
        d_keep = d * (old - fresh) * keep * (1 - keep)
        d_reset = d_fresh * memory * reset * (1 - reset)
        inputs[t] = np.concatenate([d_keep, d_reset, d_fresh], axis=1)
        through = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
        grads.recur[:] += old.T @ through
        carried = (d * keep + through @ m.recur.T) * ~first[t][:, None]
    order = np.argsort(before.ravel(), kind="stable")
    words, first_of = np.unique(before.ravel()[order], return_index=True)
    grads.inputs[words] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], first_of)
    return grads, h


def is_held_out(doc_id: Column) -> Column:
    """A seventh of the documents, chosen by their id, is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2


def count_words(docs: DataFrame) -> DataFrame:
    """Counts of all tokens of all texts: ``word`` (hash), ``shape`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_blocks(batch.column(0), 8 << 20):
                tokens, shapes, _ = document_tokens(offsets, data)
                words, at, n = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(shapes[at].astype(np.int32)), pa.array(n)], names=["word", "shape", "n"])

    return docs.select("text").mapInArrow(count, "word long, shape int, n long").groupBy("word").agg(F.max("shape").alias("shape"), F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, limit: int = COMMON_WORDS) -> Vocabulary:
    """Collect the most frequent words, at most ``limit``, and sums over all of them."""
    head = [r.word for r in counts.orderBy(F.desc("n"), "word").limit(HEAD).collect()]
    shapes = counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    # Whole frequency levels are taken from the top, eight to a doubling, while they fit.
    level = F.floor(F.log2(F.greatest("n", F.lit(1))) * 8)
    lowest, room, levels = None, limit, counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    for row in levels:
        if row["count"] > room:
            break
        lowest, room = row.level, room - row["count"]
    taken = F.lit(False) if lowest is None else level >= lowest
    common = counts.filter(taken | (F.col("word") == head[0])).select("word", "n", "shape").toArrow()
    words, n, shape = (common[c].to_numpy() for c in ("word", "n", "shape"))
    order = np.argsort(words)
    words, n, shape = words[order], n[order], shape[order]
    mass = np.zeros(SHAPES)
    for r in shapes:
        mass[r.shape] = r.n + r.words
    numbers = np.full(len(words), -1, np.int32)
    for number, word in enumerate(head):
        at = np.searchsorted(words, word)
        if at < len(words) and words[at] == word:
            numbers[at] = number
            mass[shape[at]] -= n[at] + 1
    return Vocabulary(
        words,
        np.log10(n + 1.0).astype(np.float64),
        numbers,
        sum(r.n for r in shapes),
        sum(r.words for r in shapes),
        mass + 1,
        lowest == levels[-1].level,
    )


def _model_tokens(v: Vocabulary, tokens: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, known = v.find(tokens)
    head = np.where(known, v.head[at], -1)
    return np.where(head >= 0, head, HEAD + shapes), at, known


def _first_model(docs: DataFrame, vocabulary: Vocabulary, max_rows: int, max_chars: int) -> Model:
    """A model to start from, trained on pieces of a few documents drawn by a hash of their text."""
    drawn = docs.select("text", F.xxhash64("text", F.lit(1)).alias("draw")).filter(F.length("text") > 0)
    begin = F.pmod("draw", F.greatest(F.length("text") - max_chars, F.lit(0)) + 1).cast("int") + 1
    n, size = docs.count(), 1 << 40
    share = min(size, -(-size * max_rows // max(n, 1)))
    rows = drawn.filter(F.pmod("draw", F.lit(size)) < share).select("draw", F.col("text").substr(begin, F.lit(max_chars)).alias("text"))
    texts = [r.text for r in rows.distinct().orderBy("draw").limit(max_rows).collect()] or [""]
    ((_, offsets, data),) = text_blocks(pa.array(texts), 1 << 40)
    tokens, shapes, borders = document_tokens(offsets, data)
    token, *_ = _model_tokens(vocabulary, tokens, shapes)
    return train_model(token, borders, _end_number(vocabulary))


def _weights(m: Model) -> np.ndarray:
    return np.concatenate([p.ravel() for p in m])


def _with_weights(weights: np.ndarray) -> Model:
    """The model whose flattened weights these are."""
    shapes = [p.shape for p in new_model()]
    parts = np.split(weights.astype(np.float32), np.cumsum([np.prod(x) for x in shapes])[:-1])
    return Model(*[p.reshape(x) for p, x in zip(parts, shapes)])


def _weighted_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the weights of several models, each times the tokens it has read."""
    total, tokens = None, 0
    for batch in batches:
        for weights, n, summed in zip(*[c.to_pylist() for c in batch.columns]):
            part = np.frombuffer(weights, np.float64) * (1 if summed else n)
            total, tokens = part if total is None else total + part, tokens + n
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([tokens]), pa.array([True])], names=["weights", "tokens", "summed"])


def learn_language(docs: DataFrame, vocabulary: Vocabulary, start_rows: int = 1500, start_chars: int = 8000, block_bytes: int = 8 << 20) -> Model:
    """Train on all words of all documents, each task on its own, and average the models.

    A first model, from pieces of at most ``start_rows`` documents, gives all
    tasks a common start.  Every task then reads its whole texts once and goes
    on training, ``block_bytes`` of text at a time; a model counts as much as
    the tokens it has read.
    """
    first = _first_model(docs, vocabulary, start_rows, start_chars) if start_rows else new_model()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, first))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, model = shared.value
        seen = 0
        for batch in batches:
            for _, offsets, data in text_blocks(batch.column(0), block_bytes):
                tokens, shapes, borders = document_tokens(offsets, data)
                token, *_ = _model_tokens(v, tokens, shapes)
                # Many lanes are faster; few give a short block enough updates.
                lanes = int(np.clip(len(token) // (60 * WINDOW), 16, 1024))
                updates = -(-len(token) // (lanes * WINDOW))
                model = train_model(token, borders, _end_number(v), updates, lanes, 0.004, model)
                seen += len(token)
        if seen:
            weights = _weights(model).astype(np.float64).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([weights]), pa.array([seen]), pa.array([False])], names=["weights", "tokens", "summed"])

    schema = "weights binary, tokens long, summed boolean"
    sums = docs.select("text").mapInArrow(learn, schema).repartition(MODEL_SUMS).mapInArrow(_weighted_sum, schema)
    rows = sums.collect()
    if not rows:
        return first
    return _with_weights(sum(np.frombuffer(r.weights) for r in rows) / sum(r.tokens for r in rows))


def _end_number(v: Vocabulary) -> int:
    at, known = v.find(np.array([END_WORD]).view(np.int64))
    return int(v.head[at[0]]) if known[0] and v.head[at[0]] >= 0 else HEAD


def score_language(docs: DataFrame, limit: int = COMMON_WORDS) -> DataFrame:
    """Log10 probability of every whole text under the model and a unigram base.

    ``docs`` needs ``doc_id`` and ``text``.  Documents that `is_held_out` marks
    are scored but not learned from.  The base gives a token seen ``c`` times in
    training ``(c + 1) / (N + V + 1)``.  The model predicts each token from all
    tokens before it; a rare word's probability is that of its shape times its
    share of the shape's counts.  Counts of the ``limit`` most frequent words go
    to every task; the other words' counts are joined.

    Repeated rows are learned from and scored each by itself; further columns
    are left out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.  Null and empty texts hold
    just the end token.
    """
    known_docs = docs.filter(~is_held_out(F.col("doc_id")))
    counts = cut_lineage(count_words(known_docs))
    if not counts.limit(1).count():
        counts = counts.sparkSession.createDataFrame([(int(END_WORD), 0, 0)], counts.schema)
    v = build_vocabulary(counts, limit)
    model = learn_language(known_docs, v)
    shared = docs.sparkSession.sparkContext.broadcast((v, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, model = shared.value
        end = _end_number(v)
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column("text"), 8 << 20):
                tokens, shapes, borders = document_tokens(offsets, data)
                token, at, known = _model_tokens(v, tokens, shapes)
                logs = np.where(known, v.log_counts[at], 0.0)
                tail = np.where(token >= HEAD, logs - np.log10(v.shape_mass)[shapes], 0.0)
                starts = borders[:-1]
                rare = np.flatnonzero(~known)
                rare_ends = np.searchsorted(rare, borders)
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, n),
                        pa.array(np.diff(borders)),
                        pa.array(np.add.reduceat((known & (logs > 0)).astype(np.int64), starts)),
                        pa.array(np.add.reduceat(logs, starts)),
                        pa.array(score_documents(model, token, borders, end) + np.add.reduceat(tail, starts)),
                        pa.ListArray.from_arrays(pa.array(rare_ends.astype(np.int32)), pa.array(tokens[rare])),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "base", "score", "rare"],
                )

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>")
    if v.complete:
        scored = scored.select("*", F.lit(0).alias("more"), F.lit(0.0).alias("logs"))
    else:
        scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
        # The common words are in the table above; only the others are joined.
        found = (
            scored.select("row", F.explode("rare").alias("word"))
            .join(counts.select("word", "n"), "word")
            .groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
        )
        scored = scored.drop("rare").join(found, "row", "left")
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + more).cast("long").alias("n_known"),
        F.lit(v.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(v.total + v.distinct + 1))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
