"""Periodic runs: stretches of words that repeat the same few words over and over.

A run of period q holds, for the power of two from q up, a block of that many
words at a place that is a multiple of half its length.  The next occurrence of
such a block in the window after it lies exactly q words on.  So each text is
cut into these dyadic blocks, and each block asks for its next occurrence:

1. Sorting the places of a text by their first 1, 2, 4, 8, ... words gives a
   suffix array, in which the occurrences of any block lie side by side.
2. A wavelet tree over the suffix array finds the smallest place after the
   block's own among them (range successor).
3. The distance is the step of the progression that the block's occurrences
   form, and a candidate period.  Comparing blocks of falling size to both sides
   shows how far the text keeps it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.texts import TextReader, map_batches

LEAST_WORDS = 6
LEAST_PERIODS = 4


class Repeats:
    """Sorted places of symbols; equal words of different texts are different symbols."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        order = np.argsort(symbols, kind="stable")
        self.suffixes = order
        new = np.ones(n, bool)
        new[1:] = symbols[order[1:]] != symbols[order[:-1]]
        #: For each power of two: where the places with the same words from here on begin in the suffix array.
        self.classes = [np.empty(n, np.int64)]
        self.classes[0][order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        self.sizes = [np.bincount(self.classes[0], minlength=n)]
        while True:
            length, rank, size = 1 << len(self.classes) - 1, self.classes[-1], self.sizes[-1]
            shared = np.flatnonzero(size[rank] > 1)
            if not len(shared) or length > n:
                break
            following = np.where(shared + length < n, rank[np.minimum(shared + length, n - 1)], -1)
            turn = np.lexsort((following, rank[shared]))
            places, following = shared[turn], following[turn]
            own = rank[places]
            first = np.ones(len(places), bool)
            first[1:] = own[1:] != own[:-1]
            slots = own + np.arange(len(places)) - np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
            self.suffixes[slots] = places
            first[1:] |= following[1:] != following[:-1]
            finer = rank.copy()
            finer[places] = slots[first][np.cumsum(first) - 1]
            self.classes.append(finer)
            self.sizes.append(np.bincount(finer, minlength=n))

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols from ``a`` on (before ``a`` for a ``step`` of -1) equal those at ``b``."""
        n, total = len(self.suffixes), np.zeros(len(a), np.int64)
        for level in [len(self.classes) - 1, *range(len(self.classes) - 1, -1, -1)]:
            while True:
                shift = total if step > 0 else -total - (1 << level)
                x, y = a + shift, b + shift
                inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
                equal = inside & (self.classes[level][np.where(inside, x, 0)] == self.classes[level][np.where(inside, y, 0)])
                equal &= np.maximum(x, y) + (1 << level) <= n
                total[equal] += 1 << level
                if level < len(self.classes) - 1 or not equal.any():
                    break
        return total


class WaveletTree:
    """Answers, for many ranges of a sequence at once, which value comes next above a bound."""

    def __init__(self, values: np.ndarray):
        self.bits = int(values.max(initial=0)).bit_length()
        self.ones, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            one = values >> bit & 1
            self.ones.append(np.concatenate([[0], np.cumsum(one)]))
            self.zeros.append(len(one) - int(one.sum()))
            values = np.concatenate([values[one == 0], values[one == 1]])

    def _descend(self, begin, end, choose):
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            below, above = ones[begin], ones[end]
            right = choose(self.bits - 1 - level, (end - begin) - (above - below))
            begin = np.where(right, zeros + below, begin - below)
            end = np.where(right, zeros + above, end - above)

    def successor(self, begin: np.ndarray, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest value above ``bound`` between ``begin`` and ``end``, or -1."""
        upto = np.zeros(len(begin), np.int64)  # how many values are below bound + 1

        def follow_bound(bit, left):
            right = (bound + 1) >> bit & 1 == 1
            upto[right] += left[right]
            return right

        beyond = (bound + 1) >> self.bits > 0
        self._descend(begin, end, follow_bound)
        found = ~beyond & (upto < end - begin)
        wanted, value = np.where(found, upto, 0), np.zeros(len(begin), np.int64)

        def follow_rank(bit, left):
            right = wanted >= left
            wanted[right] -= left[right]
            value[right] |= 1 << bit
            return right

        self._descend(begin, end, follow_rank)
        return np.where(found, value, -1)


def find_runs(symbols: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Start, length and smallest period of every run of ``periods`` periods (4 or
    more) and ``least`` symbols at least, by start and then period."""
    repeats = Repeats(symbols)
    tree = WaveletTree(repeats.suffixes)
    found = [np.zeros((0, 3), np.int64)]
    for level, (rank, size) in enumerate(zip(repeats.classes, repeats.sizes)):
        length = 1 << level
        at = np.arange(0, len(symbols), max(1, length // 2))
        at = at[size[rank[at]] > 1]
        following = tree.successor(rank[at], rank[at] + size[rank[at]], at)
        period = following - at
        near = (following >= 0) & (period <= length) & (2 * period > length)
        at, following, period = at[near], following[near], period[near]
        begin = at - repeats.common(at, following, -1)
        total = following + repeats.common(at, following, 1) - begin
        long = total >= np.maximum(least, periods * period)
        found.append(np.column_stack([begin, total, period])[long])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


@dataclass
class TextRuns:
    """The words of a text and its runs: start, length and period."""

    words: list[bytes]
    runs: np.ndarray

    def collapsed(self) -> list[bytes]:
        """The words without those that only repeat a run's first period."""
        if not len(self.runs):
            return self.words
        change = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(change, self.runs[:, 0] + self.runs[:, 2], 1)
        np.add.at(change, self.runs[:, 0] + self.runs[:, 1], -1)
        return [self.words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def text_runs(texts: pa.Array) -> Iterator[TextRuns]:
    """The words and runs of each text."""
    for words in TextReader().read(texts):
        data, runs = words.data.tobytes(), np.zeros((0, 3), np.int64)
        if len(words.hashes):
            _, names = np.unique(words.hashes, return_inverse=True)
            runs = find_runs(words.text_of_word * (names.max() + 1) + names)
        bounds = np.searchsorted(runs[:, 0], words.first)
        for i, first in enumerate(words.first[:-1]):
            own = data[words.bounds[i]:words.bounds[i + 1]].split()
            yield TextRuns(own, runs[bounds[i]:bounds[i + 1]] - [first, 0, 0])


RUNS = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
        "runs_sha256 string, collapsed_sha256 string, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text without their repetitions.

    Words are numbered from 0.  ``runs`` lists start, length and smallest period
    of each run by start and period; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (1000 lengths a period, rounded down) describe the longest,
    ties to the smallest start and period.  ``collapsed`` joins by single spaces
    the words left when each run keeps only its first period.  The digests are
    SHA-256 of the runs, a line each, and of ``collapsed``.

    Null and empty texts have no runs and an empty ``collapsed``.  Repeated rows
    each get a row.  A text must fit in a task's memory some 100 times over.
    """
    run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            columns = {c: [] for c in ("n_runs", "longest", "listed", "runs", "collapsed")}
            for text in text_runs(batch.column("text")):
                runs = text.runs.tolist()
                columns["n_runs"].append(len(runs))
                columns["longest"].append(min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3))
                columns["listed"].append("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode())
                columns["runs"].append([dict(zip(("start", "length", "period"), r)) for r in runs])
                columns["collapsed"].append(b" ".join(text.collapsed()))
            longest = dict(zip(("start", "length", "period"), zip(*columns["longest"])))
            return ({"doc_id": batch.column("doc_id"), "n_runs": columns["n_runs"]}
                    | {c: pa.array(values, pa.int64()) for c, values in longest.items()}
                    | {"exponent_milli": pa.array([b and 1000 * a // b for a, b in zip(longest["length"], longest["period"])], pa.int64())}
                    | {f"{new}_sha256": [hashlib.sha256(x).hexdigest() for x in columns[c]] for c, new in (("listed", "runs"), ("collapsed", "collapsed"))}
                    | {"runs": pa.array(columns["runs"], pa.list_(run)), "collapsed": pa.array(columns["collapsed"]).cast(pa.string())})

        return work

    return map_batches(documents.select("doc_id", "text"), RUNS, start)
