"""Keep or drop texts by short rules learned from labelled examples.

Statistics of a text (its words, symbols, repeated lines and so on) are what the
rules are about.  Sequential covering learns them one at a time: a rule grows by
the threshold that gains most, is pruned on examples kept aside, and takes the
examples it covers with it.  The outcome is an ordered list of conditions that
people can read and Spark evaluates as one expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.learning import learning_sample
from ledgerlens.llm.texts import PLAIN_WORDS, TextReader, Words, map_batches, sums

LEARNING_ROWS = 20_000
THRESHOLDS = 40
MOST_CONDITIONS = 3
MOST_RULES = 12
#: Share of low quality among what a rule drops, at least.
PRECISION = 0.9
LEAST_COVERED = 5

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]

#: What the rules may ask, as shares and means that do not follow the length.
RATIOS = {
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "chars_per_word": "word_chars / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}


def _byte_set(characters: str) -> np.ndarray:
    held = np.zeros(256, bool)
    held[list(characters.encode())] = True
    return held


SYMBOLS = _byte_set("#*$%&|<>")
MARKS = _byte_set("!?")
CAPITALS = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Bytes that begin a character of a word.
CHARACTERS = (PLAIN_WORDS == 1) & ((np.arange(256) & 0xC0) != 0x80)


def _repeated_words(words: Words) -> np.ndarray:
    """Words in runs of three that come twice or more in their text."""
    owner, h = words.text_of_word, words.hashes
    out = np.zeros(len(h), bool)
    if len(h) > 2:
        first = np.flatnonzero(owner[2:] == owner[:-2])
        step = np.uint64(0x9E3779B97F4A7C15)
        runs = ((h[first] * step + h[first + 1]) * step + h[first + 2]) * step + owner[first].astype(np.uint64)
        _, which, uses = np.unique(runs, return_inverse=True, return_counts=True)
        again = first[uses[which] > 1]
        for k in range(3):
            out[again + k] = True
    return sums(out, words.first)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and how many of them equal an earlier line of the text."""
    breaks = np.flatnonzero(words.data == 10)
    owner = words.text_of_word
    after = np.searchsorted(breaks, words.begin)
    begin = np.maximum(words.bounds[owner], np.concatenate([[0], breaks + 1])[after])
    end = np.minimum(words.bounds[owner + 1], np.append(breaks, len(words.data))[after])
    new = np.ones(len(begin), bool)
    new[1:] = begin[1:] != begin[:-1]
    begin, end, owner = begin[new], end[new], owner[new]
    texts = len(words.first) - 1
    lines = np.bincount(owner, minlength=texts)
    keys = words.span_hashes(begin, end) + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    distinct = np.bincount(owner[np.unique(keys, return_index=True)[1]], minlength=texts)
    return lines, lines - distinct


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the numbers named in COUNTS; null and empty texts have 0 of everything."""

    def start():
        reader = TextReader()

        def work(batch: pa.RecordBatch) -> dict:
            found = []
            for words in reader.read(batch.column("text")):
                of = lambda held: sums(held[words.data], words.bounds)
                lines, repeated = _lines(words)
                found.append([np.diff(words.first), of(CHARACTERS), of(SYMBOLS), repeated,
                              _repeated_words(words), of(CAPITALS), of(MARKS), lines])
            columns = np.concatenate([np.array(x, np.int64) for x in found], axis=1)
            return {"doc_id": batch.column("doc_id")} | dict(zip(COUNTS, columns))

        return work

    return map_batches(documents.select("doc_id", "text"), "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS), start)


def base_failed() -> Column:
    return F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.name] > self.threshold if self.above else rows[self.name] <= self.threshold

    def column(self) -> Column:
        value = F.expr(RATIOS[self.name])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(rows) for c in rule), np.ones(len(next(iter(rows.values()))), bool))


def _grow(rows: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """Add the condition with the most information gain (as FOIL counts it) until only low quality is left."""
    rule, inside = (), np.ones(len(low), bool)
    while len(rule) < MOST_CONDITIONS and low[inside].any() and not low[inside].all():
        before, best = np.log2(low[inside].mean()), (0.0, None, None)
        for name in RATIOS:
            for threshold in np.unique(np.quantile(rows[name][inside], np.linspace(0, 1, THRESHOLDS), method="lower")):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    held = inside & condition.holds(rows)
                    hits = (held & low).sum()
                    if hits and hits * (np.log2(hits / held.sum()) - before) > best[0]:
                        best = hits * (np.log2(hits / held.sum()) - before), condition, held
        if best[1] is None:
            break
        rule, inside = (*rule, best[1]), best[2]
    return rule


def _prune(rule: Rule, rows: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """Cut last conditions as long as that does not worsen (hits - misses) / covered."""

    def worth(r: Rule) -> float:
        held = _covered(r, rows)
        return (2 * (held & low).sum() - held.sum()) / max(held.sum(), 1)

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(rows: dict[str, np.ndarray], low: np.ndarray, seed: int = 5) -> list[Rule]:
    """Rules in the order in which they apply; each says that a text is of low quality."""
    rules: list[Rule] = []
    aside = np.random.default_rng(seed).random(len(low)) < 1 / 3
    left = np.ones(len(low), bool)
    part = lambda held: ({name: x[held] for name, x in rows.items()}, low[held])
    while len(rules) < MOST_RULES and (left & low).any():
        rule = _prune(_grow(*part(left & ~aside)), *part(left & aside))
        held = left & _covered(rule, rows)
        if not rule or held.sum() < LEAST_COVERED or low[held].mean() < PRECISION:
            break
        rules.append(rule)
        left &= ~held
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(reduce(Column.__and__, (c.column() for c in rule)), i).otherwise(out)
    return out


def judge_quality(statistics: DataFrame, labels: DataFrame, most: int = LEARNING_ROWS) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the first learned rule that holds) and ``kept``.

    Rules are learned from those of at most so many labelled rows that pass the
    base rules and are not held out; ``labels`` has ``doc_id`` and ``quality`` (0
    or 1, or null).
    """
    marked = learning_sample(labels.where("quality IS NOT NULL").select("doc_id", "quality"), most)
    sample = (statistics.join(marked, "doc_id").where(~base_failed()).orderBy(F.xxhash64("doc_id"), "doc_id")
              .select("quality", *(F.expr(e).alias(name) for name, e in RATIOS.items())).toPandas())
    rules = learn_rules({name: sample[name].to_numpy(float) for name in RATIOS}, sample["quality"].to_numpy() == 0)
    rule = F.when(~base_failed(), rule_number(rules))
    return (statistics.withColumn("base_failed", base_failed()).withColumn("rule", rule)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
