"""Exact top-k search by inner product on a bit-sliced index.

The index holds vectors of whole numbers in blocks.  For each component of a
block it keeps bitmaps: the first says which vectors have the lowest bit set,
the next the second bit, and so on.  A query adds up these slices, shifted as
the bits of its own components ask, with bitmap arithmetic: each operation
handles 64 vectors at once.  The sum is again a list of slices, one for each bit of the
score.  Read from the most significant slice downward they part the best
vectors from the rest; vectors that tie at the boundary go by their id.

Every query meets every block, so work grows with the product of the two; what
tasks exchange is one copy of a block for each part of the queries, and a few
rows for each query and block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored

#: A block's slices stay in a core's cache while its queries are worked off.
BLOCK_VECTORS = 1 << 14
#: A block is copied once for so many queries.
QUERIES_AT_ONCE = 256

INDEX = "block int, ids array<long>, low array<long>, slices array<array<binary>>"


def whole_numbers(vectors: DataFrame, factor: float = 256) -> DataFrame:
    """``vec_id`` and ``parts``, each component times ``factor`` rounded down.

    Vectors that are null, or hold a null, NaN or infinite component, are left out.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(factor))))
    return vectors.where(F.coalesce(sound, F.lit(False))).select("vec_id", parts.alias("parts"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    ends = column.offsets.to_numpy()
    length = np.diff(ends)
    out = np.zeros((len(column), length.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < length[:, None]] = column.flatten().to_numpy()
    return out


def build_index(vectors: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Bit slices of ``parts``, a row for each block of about so many vectors."""
    blocks = max(1, -(-vectors.count() // block_vectors))

    def slice_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        parts = _matrix(table.column("parts"))
        low = parts.min(axis=0)
        width = [int(most).bit_length() for most in (parts - low).max(axis=0)]
        padded = np.zeros((parts.shape[1], -(-len(parts) // 64) * 64), np.int64)
        padded[:, :len(parts)] = (parts - low).T
        slices = [[np.packbits(component >> bit & 1, bitorder="little").tobytes() for bit in range(bits)]
                  for component, bits in zip(padded, width)]
        return pa.table({"block": pa.array([table.column("block")[0].as_py()], pa.int32()),
                         "ids": pa.array([table.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                         "low": pa.array([low.tolist()], pa.list_(pa.int64())),
                         "slices": pa.array([slices], pa.list_(pa.list_(pa.binary())))})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return vectors.withColumn("block", block).groupBy("block").applyInArrow(slice_up, INDEX)


def add_slices(columns: list[np.ndarray]) -> np.ndarray:
    """Add numbers given as bitmaps: each row of ``columns[i]`` counts 2**i.

    Full adders turn three bitmaps of one weight into one of that weight and one
    of the next, many at once, until each weight has a single bitmap left.
    """
    total, carried = [], columns[0][:0]
    while len(total) < len(columns) or len(carried):
        column = np.concatenate([carried, *columns[len(total):len(total) + 1]])
        carries = [column[:0]]
        while len(column) > 1:
            third = max(1, len(column) // 3)
            a, b, c = column[:third], column[third:2 * third], column[2 * third:3 * third]
            either, both = a ^ b, a & b
            if len(c):
                both |= either & c
                either ^= c
            carries.append(both)
            column = np.concatenate([either, column[3 * third:]])
        total.append(column[0] if len(column) else np.zeros(column.shape[1], np.uint64))
        carried = np.concatenate(carries)
    return np.array(total)


def largest(total: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
    """Positions of the ``k`` rows of ``allowed`` with the largest sums; of equal
    sums the lowest positions.  Fewer if there are not so many."""
    sure, tied = np.zeros_like(allowed), allowed
    for bits in total[::-1]:
        above = sure | tied & bits
        found = int(np.bitwise_count(above).sum())
        if found == k:
            return _positions(above)
        if found > k:
            tied = tied & bits
        else:
            sure, tied = above, tied & ~bits
    sure = _positions(sure)
    return np.concatenate([sure, _positions(tied)[:k - len(sure)]])


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def digits(factor: int) -> list[tuple[int, int]]:
    """``factor`` as few powers of two, added or taken off: (exponent, 1 or -1)."""
    out, exponent = [], 0
    while factor:
        if factor & 1:
            sign = 2 - (factor & 3)
            out.append((exponent, sign))
            factor -= sign
        factor >>= 1
        exponent += 1
    return out


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, slices: list[list[bytes]]):
        self.ids, self.low = ids, low
        self.width = [len(component) for component in slices]
        self.first = np.cumsum([0, *self.width])
        words = -(-len(ids) // 64)
        held = np.frombuffer(b"".join(bits for component in slices for bits in component), np.uint64).reshape(-1, words)
        self.slices = np.concatenate([held, ~held])
        every = np.zeros(words * 64, np.uint8)
        every[:len(ids)] = 1
        self.every = np.packbits(every, bitorder="little").view(np.uint64)

    def search(self, vec_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors with another id."""
        query = np.pad(query, (0, max(0, len(self.low) - len(query))))[:len(self.low)]
        # Slices hold x - low >= 0.  Where a power is taken off, the flipped slices
        # hold top - (x - low), so that only terms of 0 or more are added.
        offset = int(query @ self.low)
        columns: list[list[int]] = [[]]
        for factor, width, first in zip(query.tolist(), self.width, self.first.tolist()):
            for exponent, sign in digits(factor):
                columns += [[] for _ in range(exponent + width - len(columns))]
                if sign < 0:
                    offset -= (1 << width) - 1 << exponent
                for bit in range(width):
                    columns[exponent + bit].append(first + bit + (len(self.slices) // 2 if sign < 0 else 0))
        total = add_slices([self.slices[np.array(column, np.int64)] for column in columns])
        allowed = self.every.copy()
        for own in range(*np.searchsorted(self.ids, [vec_id, vec_id + 1])):
            allowed[own >> 6] &= ~np.uint64(1 << (own & 63))
        best = largest(total, k, allowed)
        bits = total[:, best >> 6] >> (best & 63).astype(np.uint64) & np.uint64(1)
        return self.ids[best], offset + (bits.astype(np.int64) << np.arange(len(total))[:, None]).sum(axis=0)


def top_matches(queries: DataFrame, index: DataFrame, k: int = 5) -> DataFrame:
    """For each query (``vec_id`` and ``parts``) the ``k`` vectors of the index
    with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors with the query's own id are no candidates.  Equal scores go to the
    smaller id.  A query meets fewer than ``k`` vectors only if there are no
    more.  Missing components count as 0.  Sums must fit 64 bits.
    """
    blocks = index.select("block")
    parts = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    asked = queries.select("vec_id", "parts", part.alias("part"))
    asked = asked.withColumn("block", F.explode(blocks.agg(F.sort_array(F.collect_set("block"))).scalar()))
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(some: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        for row in block.to_pylist() if len(some) else ():
            held = Block(np.array(row["ids"], np.int64), np.array(row["low"], np.int64), row["slices"])
            for vec_id, query in zip(some.column("vec_id").to_pylist(), _matrix(some.column("parts"))):
                ids, scores = held.search(vec_id, query, k)
                out.append(pd.DataFrame({"query_id": vec_id, "vec_id": ids, "score": scores}))
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        return pa.Table.from_pandas(pd.concat(out), schema, preserve_index=False) if out else schema.empty_table()

    found = (asked.groupBy("part", "block").cogroup(copies.groupBy("part", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "match"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("match.vec_id").alias("vec_id"),
                    (-F.col("match.below")).alias("score")))


def search_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The best matches of each vector whose id is divisible by ``every`` among all others."""
    numbers = stored(whole_numbers(vectors), "whole-vectors")
    return top_matches(numbers.where(F.col("vec_id") % every == 0), stored(build_index(numbers), "bit-slices"), k)
