"""Contiguous shards of equal byte size from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surfrank.session import cut_lineage


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each row the bytes and rows that stand before it in its partition."""
    total = rows = 0
    for batch in batches:
        sizes = batch.column("bytes").to_numpy()
        ends = total + np.cumsum(sizes)
        at = rows + np.arange(len(sizes))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(ends - sizes), pa.array(at)],
            names=[*batch.schema.names, "bytes_before", "rows_before"],
        )
        if len(sizes):
            total, rows = int(ends[-1]), int(at[-1]) + 1


def shard_by_bytes(rows: DataFrame, size: str, order_by: Sequence[str], n_shards: int) -> DataFrame:
    """Put all rows into ``n_shards`` contiguous shards of nearly equal bytes.

    Rows are range-partitioned by ``order_by``.  Each partition sums its own
    bytes; the prefix sums of those totals place every row on one global byte
    line, which is cut at equal distances.  A row belongs to the shard that
    holds its middle byte, so a shard misses its target by less than its two
    border rows.

    Returns the given columns plus ``shard`` (int, from 0) and ``slot`` (long,
    gapless from 0 within the shard, in order).  Columns of those names in the
    input are replaced.  Null sizes count 0, null keys come first, repeated
    rows each get their own slot, and an empty input gives an empty result.  A
    row larger than a shard's target leaves the shards it covers empty.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keys = [F.col(f"row.`{c}`") for c in order_by]
    packed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)).alias("bytes"),
        F.monotonically_increasing_id().alias("tie"),
    )
    ranged = (
        packed.repartitionByRange(*keys, "tie")
        .sortWithinPartitions(*keys, "tie")
        .select("row", "bytes", F.spark_partition_id().alias("part"))
    )
    schema = T.StructType(
        [*ranged.schema.fields, T.StructField("bytes_before", T.LongType()), T.StructField("rows_before", T.LongType())]
    )
    # Range borders come from a sample, so the partitions are written once and reread.
    placed = cut_lineage(ranged.mapInArrow(_running_sums, schema))

    # One row per partition from here on, and one per shard below: both bounded.
    parts = placed.groupBy("part").agg(F.sum("bytes").alias("b"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("b").over(before), F.lit(0)).alias("part_bytes"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_rows"),
        F.sum("b").over(everything).alias("all_bytes"),
    )
    middle = (F.col("part_bytes") + F.col("bytes_before") + F.col("bytes") / 2) / F.greatest("all_bytes", F.lit(1))
    sharded = placed.join(F.broadcast(offsets), "part").select(
        "row",
        F.least(F.floor(middle * n_shards), F.lit(n_shards - 1)).cast("int").alias("shard"),
        (F.col("part_rows") + F.col("rows_before")).alias("position"),
    )
    first = sharded.groupBy("shard").agg(F.min("position").alias("first"))
    return sharded.join(F.broadcast(first), "shard").select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept], "shard", (F.col("position") - F.col("first")).alias("slot")
    )
