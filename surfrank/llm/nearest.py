"""Exact top-k search by inner product over sorted component lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def top_scores(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """The ``k`` best rows of each query by inner product, without reading all lists to the end.

    For each component the rows form a list sorted by value.  A query reads a
    list from the end that raises its score.  After ``depth`` entries of every
    list, a row's seen components are known, and each unseen one lies between
    the last entry read and the end of its list.  That bounds all scores.  Once
    the k-th best lower bound leaves few rows above it, only those are resolved
    exactly; otherwise reading goes on at twice the depth.

    All queries read side by side: ``max(rows, frontier)`` holds the seen values
    and the frontier for the unseen, so one product gives all upper bounds.
    Returns arrays ``query``, ``row`` and ``score`` of the exact survivors.
    """
    n = len(rows)
    ordered = np.sort(rows, axis=0).astype(float)
    values = rows.astype(float)
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    same = query_ids[:, None] == row_ids[None, :]
    waiting = np.arange(len(queries))
    found = []
    depth = max(1, n // 8)
    while len(waiting):
        last = depth >= n or n <= 4 * k
        if last:
            fits = ~same[waiting]
        else:
            top, bottom = ordered[n - depth], ordered[depth - 1]
            a, b = up[waiting], down[waiting]
            upper = a @ np.maximum(values, top).T + b @ np.minimum(values, bottom).T
            lower = a @ np.where(values >= top, values, ordered[0]).T + b @ np.where(values <= bottom, values, ordered[-1]).T
            lower[same[waiting]] = -np.inf
            bar = np.partition(lower, n - k, axis=1)[:, n - k, None]
            # The slack covers the rounding of very large scores.
            fits = (upper >= bar - 1e-9 * np.abs(bar)) & ~same[waiting]
        done = np.full(len(waiting), last) | (fits.sum(axis=1) <= max(4 * k, n // 8))
        which, row = np.nonzero(fits & done[:, None])
        if last:
            scores = (queries[waiting] @ rows.T)[which, row]
        else:
            scores = np.einsum("ij,ij->i", queries[waiting[which]], rows[row])
        found.append((waiting[which], row, scores))
        waiting = waiting[~done]
        depth *= 2
    query, row, score = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 3
    order = np.lexsort((row_ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    return query[best], row[best], score[best]


def usable(vector: Column) -> Column:
    """Whether a vector exists and has only finite components."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query row, the ``k`` other rows of highest inner product.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Components become
    ``floor(scale * x)`` and scores are exact integers.  Queries meet candidates
    in blocks of ``BLOCK`` rows each, dealt by a hash, so no task holds more
    however large either side is; the best of all blocks are ranked at the end.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id.  Vectors that are null or hold null or non-finite
    components take no part, rows with the query's own id are no candidates,
    and a query with fewer than ``k`` candidates returns all of them.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    ready = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"), is_query.alias("asks"))
    rows, asking = ready.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-rows // BLOCK) or 1, -(-asking // BLOCK) or 1

    def block(name: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(name)

    def every(name: str, blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)

    candidates = ready.select("vec_id", "vector", block("r", row_blocks), every("q", query_blocks))
    queries = ready.filter("asks").select("vec_id", "vector", block("q", query_blocks), every("r", row_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, row_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        if not len(query_ids) or not len(row_ids):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        a, b = _matrix(left["vector"]), _matrix(right["vector"])
        width = max(a.shape[1], b.shape[1])
        a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
        query, row, score = top_scores(a, query_ids, b, row_ids, k)
        return pa.table({"query_id": query_ids[query], "vec_id": row_ids[row], "score": score})

    best = queries.groupBy("q", "r").cogroup(candidates.groupBy("q", "r")).applyInArrow(search, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", ranked).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
