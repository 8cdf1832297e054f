"""Encode texts chunk by chunk, remembering the ids of chunks seen before.

Most words repeat.  A tokenizer that never joins the characters on both sides
of certain places gives the same ids chunk by chunk as for the whole text.  The
caller marks these places in the bytes of the texts.  Known chunks are found
for a stretch of text at once, by array operations; only chunks not seen before
are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from ledgerlens.llm.texts import TextReader, pieces

KEPT_CHUNKS = 1_000_000
LONGEST_KEPT = 40
BYTES_AT_ONCE = 1 << 18
PLACE_BITS = 22


def stretches(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` to ``begin + length``, one stretch after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)


class Lists:
    """Up to ``most`` lists of numbers, one after the other; list 0 is empty."""

    def __init__(self, most: int, dtype: type):
        self.values = np.zeros(1, dtype)
        self.begin = np.zeros(most + 1, np.int32)
        self.length = np.zeros(most + 1, np.int32)
        self.used = 0

    def put(self, first: int, values: np.ndarray, length: np.ndarray) -> None:
        """Store lists number ``first`` and following."""
        end = self.used + len(values)
        if end > len(self.values):
            self.values = np.resize(self.values, 2 * end)
        self.values[self.used:end] = values
        self.begin[first:first + len(length)] = self.used + np.cumsum(length) - length
        self.length[first:first + len(length)] = length
        self.used = end


class KnownChunks:
    """The bytes and ids of chunks seen before, numbered from 1.

    A chunk's hash gives its place in ``numbers``.  The first chunk at a place
    keeps it, as common chunks come early.
    """

    def __init__(self):
        self.numbers = np.zeros(1 << PLACE_BITS, np.int32)
        self.count = 0
        self.text = Lists(KEPT_CHUNKS, np.uint8)
        self.ids = Lists(KEPT_CHUNKS, np.int32)

    def find(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The numbers of the chunks that make up ``data``, compared byte by byte; 0 for unknown ones."""
        number = self.numbers[place]
        number[self.text.length[number] != length] = 0
        at = np.repeat(self.text.begin[number] - begin.astype(np.int32), length) + np.arange(len(data), dtype=np.int32)
        same = self.text.values.take(at, mode="clip") == data
        return np.where(np.logical_and.reduceat(same, begin), number, 0) if len(begin) else number

    def add(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray, place: np.ndarray,
            ids: np.ndarray, size: np.ndarray) -> None:
        """Remember new chunks of ``data`` with their ids, while there is room."""
        free = (self.numbers[place] == 0) & (length <= LONGEST_KEPT)
        kept = np.flatnonzero(free)[:KEPT_CHUNKS - self.count]
        self.text.put(self.count + 1, data[stretches(begin[kept], length[kept])], length[kept])
        self.ids.put(self.count + 1, ids[stretches((np.cumsum(size) - size)[kept], size[kept])], size[kept])
        self.numbers[place[kept]] = np.arange(self.count + 1, self.count + 1 + len(kept))
        self.count += len(kept)


class ChunkEncoder:
    """``encode`` maps a list of distinct chunks to their lists of ids.  ``cuts``
    marks the bytes where a chunk may begin.  ``memory`` keeps the chunks seen
    before, up to a fixed number, for the next encoder that is given it."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], cuts: Callable[[np.ndarray], np.ndarray],
                 memory: dict[str, KnownChunks]):
        self.encode = encode
        self.cuts = cuts
        self.known = memory.setdefault("chunks", KnownChunks())
        self.reader = TextReader()

    def __call__(self, texts: pa.Array, end: int | None = None) -> pa.ListArray:
        """Each text's ids, and ``end`` after them; null counts as empty."""
        lengths, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for data, bounds in pieces(texts, BYTES_AT_ONCE):
            ids, first = self._piece(data, bounds)
            if end is not None:
                ids = np.insert(ids, first[1:], end)
                first = first + np.arange(len(first))
            found.append(ids)
            lengths.append(np.diff(first))
        ends = np.cumsum(np.concatenate([[0], *lengths])).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))

    def _piece(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive texts, and where each text begins in them."""
        begins = np.zeros(len(data) + 1, bool)
        begins[:-1] = self.cuts(data)
        begins[bounds] = True
        begin = np.flatnonzero(begins[:-1])
        end = np.append(begin[1:], len(data))
        length = end - begin
        place = (self.reader.spans(data, bounds, begin, end).hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
        number = self.known.find(data, begin, length, place)
        size = self.known.ids.length[number].astype(np.int64)

        new = np.flatnonzero(number == 0)
        raw, distinct = data.tobytes(), {}
        which = np.array([distinct.setdefault(raw[a:b], len(distinct))
                          for a, b in zip(begin[new].tolist(), end[new].tolist())], np.int64)
        lists = self.encode([chunk.decode() for chunk in distinct])
        new_ids = np.fromiter(chain.from_iterable(lists), np.int32)
        new_size = np.fromiter(map(len, lists), np.int64)
        size[new] = new_size[which]

        ends = np.cumsum(size)
        ids = self.known.ids.values.take(stretches(self.known.ids.begin[number], size), mode="clip")
        ids[stretches((ends - size)[new], size[new])] = new_ids[
            stretches((np.cumsum(new_size) - new_size)[which], size[new])]
        one = np.zeros(len(distinct), np.int64)
        one[which] = new
        self.known.add(data, begin[one], length[one], place[one], new_ids, new_size)
        return ids, np.append(0, ends)[np.searchsorted(begin, bounds)]


def worker_memory(spark: SparkSession) -> Broadcast:
    """A dictionary that each Python worker has of its own and keeps from task
    to task, as it keeps any broadcast value.  For what can be worked out again."""
    return spark.sparkContext.broadcast({})
