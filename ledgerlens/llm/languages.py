"""Identify languages by which n-grams they use.

Each language's common byte n-grams go into one Bloom filter whose slots hold a
bit for every language.  The AND of an n-gram's slots names all languages that
use it.  A text's language is the one that knows most of its n-grams, after
taking off the hits that the filter's fill alone would give.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.learning import is_held_out
from ledgerlens.llm.stored import stored
from ledgerlens.llm.texts import map_batches, mix, pieces, sums

GRAM_BYTES = 4
PROBES = 3
#: An n-gram is common from this share of a language's n-grams, which bounds
#: the common ones of a language to 20,000.
COMMON_SHARE = 1 / 20_000
SLOTS = 1 << 18
LEARNING_TEXTS = 20_000  # of each language
NO_LANGUAGE = "und"


def byte_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's runs of GRAM_BYTES bytes as numbers, and where each text begins in them."""
    count = np.maximum(np.diff(bounds) - GRAM_BYTES + 1, 0)
    grams = np.zeros(max(len(data) - GRAM_BYTES + 1, 0), np.uint64)
    for k in range(GRAM_BYTES if len(grams) else 0):
        grams = grams * np.uint64(256) + data[k:k + len(grams)]
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, bounds[:-1][count > 0], 1)
    np.add.at(inside, (bounds[:-1] + count)[count > 0], -1)
    return grams[np.cumsum(inside)[:len(grams)].astype(bool)], np.concatenate([[0], np.cumsum(count)])


def slots_of(grams: np.ndarray) -> list[np.ndarray]:
    hashes = mix(grams)
    return [(hashes >> np.uint64(20 * k)) % np.uint64(SLOTS) for k in range(PROBES)]


@dataclass
class LanguageFilter:
    """``slots[g, s]`` holds the bits of languages 64 g to 64 g + 63 in slot s."""

    languages: list[str]  # the most frequent first, which wins ties
    slots: np.ndarray

    def coverage(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The share of each text's n-grams that each language uses, 0 for texts without any."""
        grams, starts = byte_grams(data, bounds)
        probes = slots_of(grams)
        count = np.maximum(np.diff(starts), 1)
        out = np.zeros((len(self.languages), len(count)))
        for group, slots in enumerate(self.slots):
            users = slots[probes[0]] & slots[probes[1]] & slots[probes[2]]
            for bit in range(min(64, len(self.languages) - 64 * group)):
                has = np.uint64(bit)
                by_chance = ((slots >> has) & np.uint64(1)).mean() ** PROBES
                hits = sums((users >> has) & np.uint64(1), starts) / count
                out[64 * group + bit] = np.clip((hits - by_chance) / (1 - by_chance), 0, 1)
        return out


def learn_languages(labelled: DataFrame, most: int = LEARNING_TEXTS) -> LanguageFilter:
    """Learn from ``doc_id``, ``text`` and ``lang`` of rows that are not held out.

    Of a language with more than ``most`` rows, about so many are drawn by the hash
    of ``doc_id``; a rarer one gives all.  Rows without a language teach nothing.
    """
    taught = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL").where(~is_held_out())
    sizes = stored(taught.groupBy("lang").agg(F.count("*").alias("size")), "languages")
    languages = [row.lang for row in sizes.orderBy(F.desc("size"), "lang").collect()]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    texts = (taught.join(F.broadcast(sizes), "lang").where(place * F.col("size") < most)
             .select("lang", F.lower("text").alias("text")))

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            rows = {"lang": [], "gram": [], "n": []}
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                own = batch.column("text").filter(pa.array(langs == lang))
                found = [byte_grams(*piece)[0] for piece in pieces(own)]
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                rows["lang"] += [lang] * len(gram)
                rows["gram"].append(gram)
                rows["n"].append(n)
            return {k: v if k == "lang" else np.concatenate(v).astype(np.int64) for k, v in rows.items()}

        return work

    counts = map_batches(texts, "lang string, gram long, n long", start)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .join(totals, "lang").where(F.col("n") >= F.col("total") * COMMON_SHARE)
              .groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect())
    slots = np.zeros((len(languages) // 64 + 1, SLOTS), np.uint64)
    number = {lang: i for i, lang in enumerate(languages)}
    for row in common:
        i = number[row.lang]
        for probe in slots_of(np.array(row.grams, np.int64).astype(np.uint64)):
            np.bitwise_or.at(slots[i // 64], probe.astype(np.int64), np.uint64(1 << i % 64))
    return LanguageFilter(languages, slots)


def has_letter() -> Column:
    """False for null texts too."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify_languages(documents: DataFrame, learned: LanguageFilter, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carried``, ``lang_pred`` and ``score``, the share of the text's
    n-grams that the language uses.

    Null texts and texts without a letter get ``und`` and 0.  So does every text
    if no language was learned.  A text too short for an n-gram gets the most
    frequent language and 0.  To carry columns with names of its own, such as
    ``score``, put them into a struct.
    """
    languages = learned.languages

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            best, score = [], []
            for data, bounds in pieces(batch.column("_text")):
                known = learned.coverage(data, bounds)
                best.append(known.argmax(axis=0))
                score.append(known.max(axis=0))
            lettered = batch.column("_lettered").to_numpy(zero_copy_only=False).astype(bool)
            best = np.array(languages, object)[np.concatenate(best)]
            return {c: batch.column(c) for c in carried} | {
                "lang_pred": pa.array(np.where(lettered, best, NO_LANGUAGE), pa.string()),
                "score": np.where(lettered, np.concatenate(score), 0.0)}

        return work

    if not languages:
        return documents.select(*carried, F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
    return map_batches(documents.select(*carried, F.lower("text").alias("_text"), has_letter().alias("_lettered")),
                       documents.select(*carried).schema.add("lang_pred", "string").add("score", "double"), start)
