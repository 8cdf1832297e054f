"""Phrases whose words stand together more often than chance would have it.

Finding the frequent phrases follows Toivonen's method.  A sample of all places
in the corpus proposes phrases.  A full pass counts these and their negative
border exactly: the phrases that were not proposed though both their parts, all
words but the last and all but the first, were.  If one of the border turns out to be
frequent, phrases around it may have been missed, so it joins the proposed ones
and another pass counts the new border, until nothing new is found.  The result
is complete whatever the sample holds; a good sample saves passes.

Proposed phrases are known to tasks by a Bloom filter of fixed size.  What it
lets through by mistake is counted in vain and does no harm.  Passes count
64-bit hashes of phrases; the last one reads the words of each frequent phrase from a
text that was seen to have it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored
from ledgerlens.llm.texts import ROWS_AT_ONCE, STEP, TextReader, Words, mix
from ledgerlens.operators.sizing import broadcast_if_small

LONGEST = 5
LEAST = 100
SAMPLE = 0.2
TOP = 2000

#: Places are proposed from this share of the count expected in the sample on.
CAUTION = 0.25

#: Words of 64 bits in the filter: 8 MB, for some five million phrases.
FILTER_WORDS = 1 << 20
KEYS_AT_ONCE = 1 << 20

ENDS = b".,;:!?\n\v\f\r"
PHRASE_WORDS = np.ones(256, np.uint8)
PHRASE_WORDS[list(b" \t" + ENDS)] = 0
ENDS_PIECE = np.zeros(256, np.int64)
ENDS_PIECE[list(ENDS)] = 1


# ------------------------------------------------------------------ phrases of a text

def phrase_keys(words: Words, salts: np.ndarray, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: the hash of the phrase that begins at each
    word, and whether there is one.  ``salts`` sets the texts' languages apart."""
    piece = np.cumsum(ENDS_PIECE[words.data])[words.begin] + words.text_of_word
    salt, total, out = salts[words.text_of_word], np.zeros(len(piece), np.uint64), []
    for n in range(longest):
        whole = np.zeros(len(piece), bool)
        whole[:len(piece) - n] = piece[n:] == piece[:len(piece) - n]
        total = total * np.uint64(STEP)
        total[:len(piece) - n] += words.hashes[n:]
        out.append((mix(total ^ salt), whole))
    return out


def _places(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter's word for each key, and the three bits that it sets there."""
    one, low = np.uint64(1), key & np.uint64(0x3FFFF)
    bits = [one << (low >> np.uint64(shift) & np.uint64(63)) for shift in (0, 6, 12)]
    return (key >> np.uint64(64 - FILTER_WORDS.bit_length() + 1)).astype(np.int64), bits[0] | bits[1] | bits[2]


def known(phrases: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether the filter holds each key; sometimes true by mistake, never false."""
    at, bits = _places(key)
    return phrases[at] & bits == bits


def build_filter(keys: DataFrame) -> np.ndarray:
    """A filter of all ``key``; what reaches the driver is at most the filter itself."""
    bit = "shiftleft(1L, cast(shiftright(key, {}) & 63 AS int))"
    bits = F.expr(" | ".join(bit.format(shift) for shift in (0, 6, 12)))
    place = F.shiftrightunsigned("key", 64 - FILTER_WORDS.bit_length() + 1)
    rows = keys.groupBy(place.alias("at")).agg(F.bit_or(bits).alias("bits")).toArrow()
    out = np.zeros(FILTER_WORDS, np.uint64)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def proposed_or_border(keys: list[tuple[np.ndarray, np.ndarray]], phrases: np.ndarray) -> list[np.ndarray]:
    """Which phrases the filter holds, or both whose parts it holds; single words always count."""
    held = [whole & known(phrases, key) for key, whole in keys]
    border = [held[n - 1][:-1] & held[n - 1][1:] for n in range(1, len(keys))]
    return [keys[0][1]] + [held[n] | keys[n][1] & np.append(both, False) for n, both in enumerate(border, 1)]


# ------------------------------------------------------------------ passes over all texts

def _texts(documents: DataFrame) -> DataFrame:
    lang = F.coalesce("lang", F.lit("und"))
    return documents.select("text", lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.xxhash64("doc_id", "text").alias("seed"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.RecordBatch]]:
    """The words of about a megabyte of text at a time, with the rows they come from."""
    reader = TextReader(fold=True, kinds=PHRASE_WORDS)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            seen = at
            for words in reader.read(batch.column("text").slice(at, ROWS_AT_ONCE)):
                texts = len(words.first) - 1
                if len(words.hashes):
                    yield words, batch.slice(seen, texts)
                seen += texts


def _column(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows.column(name).to_numpy().view(np.uint64)


def _marks(rows: pa.RecordBatch, words: Words) -> np.ndarray:
    """32 bits that tell the text of each word from most others."""
    return (_column(rows, "seed") >> np.uint64(32)).astype(np.uint32)[words.text_of_word]


def _at_text(key, mark):
    """A key for a phrase in one text, of columns or arrays."""
    if isinstance(mark, Column):
        return key.bitwiseXOR(F.shiftleft(mark.cast("long"), 32))
    return key ^ mark.astype(np.uint64) << np.uint64(32)


def count_keys(texts: DataFrame, longest: int, choose: Callable) -> DataFrame:
    """``key``, ``n`` and ``mark`` of the phrases that ``choose`` picks from
    ``(keys, words, rows)``: how often they occur, and one text that has them."""

    def run(batches):
        waiting, size = [], 0

        def counted():
            keys, marks = (np.concatenate(column) for column in zip(*waiting))
            keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
            return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": counts, "mark": marks[first].view(np.int32)})

        for words, rows in _pieces(batches):
            keys, marks = phrase_keys(words, _column(rows, "salt"), longest), _marks(rows, words)
            waiting += [(key[chosen], marks[chosen]) for (key, _), chosen in zip(keys, choose(keys, words, rows))]
            size += sum(len(key) for key, _ in waiting[-longest:])
            if size > KEYS_AT_ONCE:
                yield counted()
                waiting, size = [], 0
        if waiting:
            yield counted()

    return texts.mapInArrow(run, "key long, n long, mark int").groupBy("key").agg(F.sum("n").alias("n"), F.min("mark").alias("mark"))


def frequent_keys(texts: DataFrame, longest: int, least: int, sample: float) -> DataFrame:
    """``key``, ``n`` and ``mark`` of all phrases that occur ``least`` times or more."""
    context = texts.sparkSession.sparkContext

    def drawn(keys, words, rows):
        place = np.arange(len(words.hashes)) - words.first[words.text_of_word]
        draw = mix(_column(rows, "seed")[words.text_of_word] + place.astype(np.uint64) * np.uint64(STEP))
        return [whole & (draw < np.uint64(min(int(sample * 2**64), 2**64 - 1))) for _, whole in keys]

    sampled = count_keys(texts, longest, drawn)
    phrases = build_filter(sampled.where(F.col("n") >= max(1, int(CAUTION * sample * least))).select("key"))
    before, found = None, None
    while True:
        shared = context.broadcast((phrases, before))

        def border(keys, words, rows, shared=shared):
            now, counted = shared.value
            chosen = proposed_or_border(keys, now)
            done = [~whole for _, whole in keys] if counted is None else proposed_or_border(keys, counted)
            return [new & ~old for new, old in zip(chosen, done)]

        counts = stored(count_keys(texts, longest, border).where(F.col("n") >= least), "frequent-phrases")
        found = counts if found is None else found.union(counts)
        grown = phrases | build_filter(counts)
        if (grown == phrases).all():
            return found
        phrases, before = grown, phrases


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, sample: float = SAMPLE) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of all phrases of up to ``longest`` words that
    occur ``least`` times or more in a language.  ``n`` counts all its words."""
    texts = _texts(documents)
    frequent = frequent_keys(texts, longest, least, sample)
    filters = [build_filter(frequent.select(key.alias("key"))) for key in (F.col("key"), _at_text(F.col("key"), F.col("mark")))]
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def run(batches):
        total = Counter()
        for words, rows in _pieces(batches):
            phrases, named = shared.value
            data, langs, marks = words.data.tobytes().lower(), rows.column("lang").to_pylist(), _marks(rows, words)
            for lang, n in zip(langs, np.diff(words.first).tolist()):
                total[lang] += n
            text, found = words.text_of_word, []
            for n, (key, whole) in enumerate(phrase_keys(words, _column(rows, "salt"), longest)):
                at = np.flatnonzero(whole & known(phrases, key))
                at = at[known(named, _at_text(key[at], marks[at]))]
                keys, first = np.unique(key[at], return_index=True)
                found += [(key, langs[text[i]], b" ".join(data[words.begin[i]:words.end[i + n]].split()), None)
                          for key, i in zip(keys.view(np.int64).tolist(), at[first].tolist())]
            yield named_rows(found)
        yield named_rows([(None, lang, None, n) for lang, n in total.items()])

    def named_rows(rows):
        key, lang, phrase, n = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_pydict({
            "key": pa.array(key, pa.int64()), "lang": pa.array(lang, pa.string()),
            "phrase": pa.array(phrase, pa.binary()).cast(pa.string()), "n": pa.array(n, pa.int64())})

    rows = stored(texts.mapInArrow(run, "key long, lang string, phrase string, n long"), "phrase-names")
    names = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
    totals = rows.where("key IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    return frequent.select("key", F.col("n").alias("f")).join(names, "key").join(broadcast_if_small(totals), "lang").drop("key")


# ------------------------------------------------------------------ collocations

def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(documents: DataFrame, top: int = TOP, longest: int = LONGEST, least: int = LEAST,
                 sample: float = SAMPLE) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, per language.

    A phrase cut in two has the score 1000 * a * n / (l * r), rounded down: how many
    thousandths more often it occurs (a) than its parts (l and r) would side by side
    among n words by chance.  Its weakest cut counts, ties to the first.  Phrases
    that always occur inside one longer phrase are left out.  Each language's
    ``top`` phrases are ranked by score, then a, then their bytes.

    Words end at spaces and tabs; phrases don't cross punctuation or line ends;
    A-Z count as a-z.  Null texts are empty, a null language is ``und``.
    """
    frequent = stored(frequent_phrases(documents, longest, least, sample), "frequent")
    size = F.size("words")
    candidates = frequent.withColumn("words", F.split("phrase", " ")).where(size > 1)
    inner = (candidates.where(size > 2)
             .select("lang", "f", "words", size.alias("n"), F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
             .select("lang", "f", "words", "length", F.explode(F.sequence(F.lit(1), F.col("n") - F.col("length") + 1)).alias("at"))
             .groupBy("lang", _part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("f").alias("_outer")))
    apart = candidates.join(inner, ["lang", "phrase"], "left").where("_outer IS NULL OR _outer < f")
    cuts = apart.select("lang", "phrase", "n", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"_left": _part(F.lit(1), F.col("k")), "_right": _part(F.col("k") + 1, F.size("words"))}).drop("words")
    for side, name in (("_left", "l"), ("_right", "r")):
        parts = frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
        cuts = cuts.join(parts, ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    score = F.call_function("div", F.lit(1000) * wide["a"] * wide["n"], wide["l"] * wide["r"])
    weakest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
