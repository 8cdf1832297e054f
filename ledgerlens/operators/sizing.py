"""Size-checked broadcasting.

A table is broadcast to every task only after adding up the size of its values:
when they take at most ``max_bytes`` it is marked for a broadcast hash join,
otherwise it is returned unchanged and the planner uses a shuffle join (with
adaptive execution splitting skewed partitions).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest table (in bytes of its values) that is broadcast to every task.
BROADCAST_BYTES = 64 * 1024 * 1024

#: Room that a value takes in a row besides the bytes of a text.
FIXED_BYTES = 16


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes in memory."""
    texts = [F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)) for f in df.schema.fields
             if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    return reduce(Column.__add__, texts, F.lit(FIXED_BYTES * len(df.columns))).cast("bigint")


def broadcast_if_small(dim: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast when its values take at most ``max_bytes``."""
    size = dim.agg(F.sum(row_bytes(dim))).first()[0] or 0
    return F.broadcast(dim) if size <= max_bytes else dim
