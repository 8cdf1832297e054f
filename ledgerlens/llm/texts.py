"""Words and n-grams of whole batches of texts, as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, unless other kinds of words are asked for.  Words are known by 64-bit hashes of their UTF-8
bytes.  All hashes are the same on every machine and in every run.

``TextReader`` takes an Arrow column apart in pieces of about a megabyte, so
that memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 20
ROWS_AT_ONCE = 1000
STEP = 0x9E3779B97F4A7C15
INVERSE_STEP = pow(STEP, -1, 1 << 64)

#: What each byte belongs to: 0 white space, else words.
PLAIN_WORDS = np.ones(256, np.uint8)
PLAIN_WORDS[list(b"\t\n\v\f\r ")] = 0
#: Letters and digits make one kind of word, ASCII symbols another.
SPLIT_SYMBOLS = PLAIN_WORDS.copy()
SPLIT_SYMBOLS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
#: Runs of letters and digits only.
LETTER_WORDS = SPLIT_SYMBOLS % 2
BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
#: As BYTE_CODES, with A-Z taken for a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run ``values[bounds[i]:bounds[i + 1]]``; 0 for an empty one."""
    out = np.zeros(len(bounds) - 1, np.int64)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full], dtype=np.int64)
    return out


@dataclass
class Words:
    """The words of consecutive texts: text i has words first[i] to first[i + 1]."""

    data: np.ndarray    # the UTF-8 bytes of all the texts
    bounds: np.ndarray  # where each text begins in data, and the end
    begin: np.ndarray   # where each word begins in data
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    prefix: np.ndarray  # running hash of data
    inverse: np.ndarray

    def span_hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``begin`` to ``end``."""
        return mix((self.prefix[end] - self.prefix[begin]) * self.inverse[begin])

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's runs of ``n`` words, and where each text begins
        in them.  A text with fewer words has one run of them all; one without
        words has none."""
        length = np.diff(self.first)
        count = np.where(length >= n, length - n + 1, np.minimum(length, 1))
        bounds = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], count)
        short = np.repeat(length < n, count)
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        out = np.zeros(len(at), np.uint64)
        last = np.repeat(self.first[1:], count)
        for k in range(n):
            word = padded[at + k]
            if short.any():
                word = np.where(at + k < last, word, np.uint64(0))
            out = out * np.uint64(STEP) + word
        return mix(out), bounds


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text bounds of consecutive texts, about ``size`` bytes at a time;
    a longer text comes alone.  Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, starts, data = texts.buffers()
    if not len(texts):
        return
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + size, "right")) - 1)
        yield data[starts[i]:starts[j]], starts[i:j + 1] - starts[i]
        i = j


class TextReader:
    """Finds and hashes words, the runs of bytes of one kind; ``fold`` takes A-Z for a-z."""

    def __init__(self, fold: bool = False, kinds: np.ndarray = PLAIN_WORDS):
        self.kinds = kinds
        self.codes = FOLDED_CODES if fold else BYTE_CODES
        self.powers = self.inverse = np.ones(1, np.uint64)

    def read(self, texts: pa.Array) -> Iterator[Words]:
        for data, bounds in pieces(texts):
            yield self.words(data, bounds)

    def words(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        kind = np.zeros(len(data) + 2, np.uint8)
        kind[1:-1] = self.kinds[data]
        edge = kind[1:] != kind[:-1]
        edge[bounds] = True
        begin = np.flatnonzero(edge & (kind[1:] != 0))
        end = np.flatnonzero(edge & (kind[:-1] != 0))
        return self.spans(data, bounds, begin, end)

    def spans(self, data: np.ndarray, bounds: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Words:
        """As ``words``, for words that begin and end at given bytes."""
        n = len(data)
        if n + 1 > len(self.powers):
            steps = np.full((2, max(n + 1, 2 * len(self.powers))), STEP, np.uint64)
            steps[1] = INVERSE_STEP
            steps[:, 0] = 1
            self.powers, self.inverse = np.multiply.accumulate(steps, axis=1)
        prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:n], out=prefix[1:])
        found = Words(data, bounds, begin, end, np.searchsorted(begin, bounds), None, prefix, self.inverse)
        found.hashes = found.span_hashes(begin, end)
        return found


def map_batches(df: DataFrame, schema: str, start: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """Map Arrow batches to columns.  ``start`` runs once for each task and
    returns the function that turns a batch into a dictionary of columns."""

    def run(batches):
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                columns = work(batch.slice(at, ROWS_AT_ONCE))
                yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})

    return df.mapInArrow(run, schema)
