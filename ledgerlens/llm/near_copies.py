"""Join documents whose sets of word n-grams are alike (Jaccard similarity).

1. MinHash signatures of all documents are cut into bands.  The number of bands
   and of rows in each is chosen so that a pair at the threshold shares a band
   with the target probability.
2. Documents with the same words form one class and go on as one representative.
3. A shuffle on band hashes brings likely partners together.  Each links to the
   smallest one of its band only, so a crowded band yields no pairs.
4. Linked documents form candidate groups.  Texts from one template may form a
   large one although hardly any two are alike.  So groups beyond a block's size
   are parted again by rare n-grams: of two texts at the threshold, each has one
   that both hold among its rarest.
5. Every pair inside a group is checked on its full n-gram sets, by matrix
   products inside the tasks.  Groups still beyond a block's size are dealt out
   as pairs of blocks.  Tasks return a row for each document: the number of its
   partners and the smallest document it leads to.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.stored import stored
from ledgerlens.llm.texts import TextReader, Words, map_batches, mix

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9999
MOST_HASHES = 160
BLOCK_TEXTS = 512
BLOCK_CHARACTERS = 8 << 20
GRAMS_AT_ONCE = 4096


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands, and rows in each, with the most rows (so the fewest chance
    partners) that still find a pair of this similarity with probability
    ``recall`` on at most so many hashes."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-min(similarity**rows, 1 - 1e-12))))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{most_hashes} hashes cannot reach a recall of {recall} at similarity {similarity}")
    return best


def signatures(documents: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """For each document the digest of its words and its band hashes; none for
    a text without words.  A-Z count as a-z."""

    def start():
        reader = TextReader(fold=True)
        draws = np.random.default_rng(11).integers(0, 1 << 64, (bands * rows, 2), dtype=np.uint64)

        def work(batch: pa.RecordBatch) -> dict:
            digests, keys = [], []
            for words in reader.read(batch.column("text")):
                grams, bounds = words.ngrams(n)
                full = np.flatnonzero(np.diff(bounds))
                least = np.zeros((len(full), bands, rows), np.uint64)
                for k, (flip, factor) in enumerate(draws) if len(full) else ():
                    least[:, k // rows, k % rows] = np.minimum.reduceat((grams ^ flip) * (factor | np.uint64(1)), bounds[full])
                key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(full), bands))
                for k in range(rows):
                    key = mix(key ^ least[:, :, k])
                own = dict(zip(full.tolist(), key.view(np.int64)))
                keys += [own.get(i) for i in range(len(bounds) - 1)]
                digests += [hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest()
                            for a, b in zip(words.first[:-1], words.first[1:])]
            return {"doc_id": batch.column("doc_id"), "digest": pa.array(digests, pa.binary()),
                    "bands": pa.array(keys, pa.list_(pa.int64()))}

        return work

    return map_batches(documents.select("doc_id", "text"), "doc_id long, digest binary, bands array<long>", start)


def shared_grams(owners: np.ndarray, grams: np.ndarray, texts: int) -> np.ndarray:
    """How many n-grams each two texts share; ``owners`` names the text of each n-gram."""
    _, column, uses = np.unique(grams, return_inverse=True, return_counts=True)
    often = uses > 1
    column = np.where(often, np.cumsum(often) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0):]
    column, owners = column[order], owners[order]
    common = np.zeros((texts, texts), np.float32)
    for at in range(0, int(often.sum()), GRAMS_AT_ONCE):
        a, b = np.searchsorted(column, [at, at + GRAMS_AT_ONCE])
        has = np.zeros((texts, min(GRAMS_AT_ONCE, int(often.sum()) - at)), np.float32)
        has[owners[a:b], column[a:b] - at] = 1
        common += has @ has.T
    return common


def _distinct_grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different n-grams in ascending order, and the text of each."""
    gram, bounds = words.ngrams(n)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((gram, texts))
    gram, texts = gram[order], texts[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (texts[1:] != texts[:-1])
    return gram[new], texts[new]


def _to_lowest(keyed: DataFrame, *keys: str) -> DataFrame:
    """Link each ``rep`` to the smallest one with the same keys."""
    crowded = keyed.groupBy(*keys).agg(F.min("rep").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(crowded, list(keys)).where("rep != lowest").select("rep", "lowest")


def rare_links(texts: DataFrame, n: int, similarity: float) -> DataFrame:
    """Links (``rep``, ``lowest``) that connect all texts of a ``group`` at this similarity.

    Two such texts share at least ``similarity`` of the n-grams of either.  With
    the n-grams of a group in one order, rarest first, both therefore hold a
    shared one before the last ``similarity`` of their own begin.
    """

    def start():
        reader = TextReader(fold=True)

        def work(batch: pa.RecordBatch) -> dict:
            grams = []
            for words in reader.read(batch.column("text")):
                gram, owners = _distinct_grams(words, n)
                grams += np.split(gram.view(np.int64), np.searchsorted(owners, np.arange(1, len(words.bounds) - 1)))
            return {"group": batch.column("group"), "rep": batch.column("rep"), "grams": pa.array(grams, pa.list_(pa.int64()))}

        return work

    held = stored(map_batches(texts.select("group", "rep", "text"), "group long, rep long, grams array<long>", start), "grams")
    each = held.select("group", "rep", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    shared = each.groupBy("group", "gram").agg(F.count("*").alias("uses")).where("uses > 1")
    # N-grams of one text only are its rarest, and can't link it.
    rarest = F.size("shared") - F.ceil(F.col("size") * F.lit(similarity) - 1e-6).cast("int") + 1
    first = (each.join(shared, ["group", "gram"]).groupBy("group", "rep", "size")
             .agg(F.sort_array(F.collect_list(F.struct("uses", "gram"))).alias("shared"))
             .select("group", "rep", F.explode(F.slice("shared", F.lit(1), F.greatest(rarest, F.lit(0)))["gram"]).alias("gram")))
    return _to_lowest(first, "group", "gram")


def _blocks(candidates: DataFrame) -> DataFrame:
    """How many ``blocks`` each group's texts fill."""
    return candidates.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.length("text")) / BLOCK_CHARACTERS)).alias("blocks"))


def part_groups(candidates: DataFrame, n: int, similarity: float) -> DataFrame:
    """Part the groups beyond a block's size by the rare n-grams that their texts share.

    Texts of such groups that share none have no partner, and are left out.
    """
    crowded = stored(_blocks(candidates).where("blocks > 1").select("group"), "crowded")
    if crowded.isEmpty():
        return candidates
    large = candidates.join(crowded, "group", "left_semi")
    parts = components(rare_links(large, n, similarity)).select(F.col("node").alias("rep"), F.col("component").alias("part"))
    parted = large.join(parts, "rep").select("rep", "text", "copies", F.col("part").alias("group"))
    return stored(candidates.join(crowded, "group", "left_anti").unionByName(parted), "parted")


def _check_group(n: int, similarity: float):
    """Check the pairs of a group's texts, or those between its two blocks."""
    reader = TextReader(fold=True)

    def check(table: pa.Table) -> pa.Table:
        ids = table.column("rep").to_numpy()
        copies = table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        owners, grams, sizes, seen = [], [], [], 0
        for words in reader.read(table.column("text").combine_chunks()):
            gram, texts = _distinct_grams(words, n)
            owners.append(texts + seen)
            grams.append(gram)
            sizes.append(np.bincount(texts, minlength=len(words.bounds) - 1))
            seen += len(words.bounds) - 1
        size = np.concatenate(sizes)
        common = shared_grams(np.concatenate(owners), np.concatenate(grams), seen)
        alike = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-6
        np.fill_diagonal(alike, False)
        if table.column("pair").to_numpy()[0]:
            alike &= block[:, None] != block[None, :]
        found = alike.any(axis=1)
        links = alike @ copies
        np.fill_diagonal(alike, True)
        lowest, before = ids, None
        while before is None or (lowest != before).any():
            before = lowest
            lowest = np.where(alike, before[None, :], np.iinfo(np.int64).max).min(axis=1)
        return pa.table({"rep": ids[found], "partner": lowest[found], "links": links[found]})

    return check


def similar_documents(documents: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY,
                      recall: float = RECALL) -> DataFrame:
    """For each row of ``documents``: ``doc_id``, ``class_id`` and ``links``.

    ``links`` counts the other documents at this similarity or above, copies
    included.  ``class_id`` is the smallest ``doc_id`` among all documents that
    such links connect, or the document's own.  Texts of fewer than ``n`` words
    are compared as one n-gram.  Null texts and those without words have no
    links.  ``doc_id`` must be unique.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = stored(signatures(documents, n, bands, rows), "signatures")
    classes = stored(
        signed.where("bands IS NOT NULL").groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "classes")

    band = classes.select("rep", F.explode("bands").alias("band"))
    near = components(_to_lowest(band, "band"))

    groups = (near.join(classes.select("rep", "copies"), F.col("node") == F.col("rep"))
              .select("rep", "copies", F.col("component").alias("group")))
    texts = documents.select(F.col("doc_id").alias("rep"), "text").join(groups, "rep")
    candidates = part_groups(stored(texts, "candidates"), n, similarity)
    dealt = (candidates.join(_blocks(candidates), "group")
             .withColumn("block", F.pmod(F.xxhash64("rep"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     (F.col("block") != F.col("other")).alias("pair"), "rep", "copies", "block", "text"))
    return _classes(signed, classes, dealt, n, similarity)


def _classes(signed: DataFrame, classes: DataFrame, dealt: DataFrame, n: int, similarity: float) -> DataFrame:
    found = stored(dealt.groupBy("group", "low", "high").applyInArrow(
        _check_group(n, similarity), "rep long, partner long, links long"), "links")
    links = found.groupBy("rep").agg(F.sum("links").alias("partners"))
    members = components(found.select("rep", "partner")).withColumnRenamed("node", "rep")
    classes = (classes.drop("bands").join(links, "rep", "left").join(members, "rep", "left")
               .select("digest", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links"),
                       F.coalesce("component", "rep").alias("class_id")))
    worded = signed.where("bands IS NOT NULL").select("doc_id", "digest").join(classes, "digest")
    empty = signed.where("bands IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return worded.select("doc_id", "class_id", "links").union(empty)
