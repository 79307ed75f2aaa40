"""Joins whose small side is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, values: Column | None = None, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it has at most ``max_rows`` rows.

    For rows that hold arrays, ``values`` tells how many values each holds;
    then these are counted instead.  Larger tables are returned as they are, so
    Spark shuffles both sides and splits skewed keys at run time.
    """
    if values is None:
        size = df.limit(max_rows + 1).count()
    else:
        size = df.agg(F.sum(values)).first()[0] or 0
    return F.broadcast(df) if size <= max_rows else df
