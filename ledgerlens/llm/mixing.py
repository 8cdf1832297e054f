"""Mix sources of text to target weights.

The mix is made of equal blocks of words.  Sources get blocks by the
Sainte-Laguë method: block after block goes to the source with the highest
quotient target / (2 x blocks so far + 1).  A source's blocks are then dealt to
its shards in proportion to their words.  A shard puts its documents in a seeded
order and takes its quota as one run of blocks from a seeded start, going through
all of them before any repeats.  So only documents at the ends of a run are cut.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored
from ledgerlens.llm.texts import TextReader, map_batches

BLOCK_WORDS = 64
SHARD_TEXTS = 20_000
MOST_REPEATS = 3
DIVISORS_AT_ONCE = 200
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words; null counts as empty."""

    def start():
        reader = TextReader()

        def work(batch: pa.RecordBatch) -> dict:
            sizes = [np.diff(words.first) for words in reader.read(batch.column("text"))]
            return {"doc_id": batch.column("doc_id"), "source": batch.column("source"), "size": np.concatenate(sizes)}

        return work

    return map_batches(documents.select("doc_id", "source", "text"), "doc_id long, source string, size long", start)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words.

    Sources in the order of their code points, null last, weigh 1, 2, 3 and so
    on in turn.  Together they get as many words as there are, but none more
    than three times its own; what is over goes to the others by weight.  With
    sources ordered by that limit for each unit of weight, those before some
    point get their limit and the rest share what is left.  Both orders are
    windows over one row for each source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", (F.row_number().over(ordered) - 1) % 3 + 1)
               .withColumn("limit", F.col("source_size") * MOST_REPEATS))
    every = Window.partitionBy()
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = sources.withColumn("level", left / weights)
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(every)
    return level.withColumn("common", free["level"]).select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target"))


def highest_quotients(targets: DataFrame, blocks: int) -> DataFrame:
    """Add ``quota``: how many of ``blocks`` each source gets by Sainte-Laguë.

    floor(target / d + 1/2) of a source's quotients are above d.  Each pass
    counts those of all sources for many divisors d and keeps the two next to
    the wanted number.  Sources that tie for the last blocks get them in the
    order of their code points.
    """
    total, n = targets.agg(F.sum("target"), F.count("*")).first()
    if not blocks or not total:
        return targets.withColumn("quota", F.lit(0).cast("long"))

    def above(divisor: float):
        return F.floor(F.col("target") / F.lit(float(divisor)) + 0.5)

    low, high, given = total / (blocks + n), 2 * total + 1, 0
    while high / low > 1 + 1e-12:
        tried = np.geomspace(low, high, DIVISORS_AT_ONCE)
        tried[0], tried[-1] = low, high
        counts = targets.agg(*(F.sum(above(d)).alias(f"c{i}") for i, d in enumerate(tried))).first()
        at = max(i for i, count in enumerate(counts) if count >= blocks)
        if counts[at] == blocks:
            return targets.withColumn("quota", above(tried[at]))
        low, high, given = tried[at], tried[at + 1], counts[at + 1]
    tied = (targets.where(above(low) > above(high)).orderBy(F.col("source").asc_nulls_last()).limit(blocks - given)
            .select(F.col("source").alias("winner"), F.lit(1).alias("more")))
    return (targets.join(tied, F.col("source").eqNullSafe(F.col("winner")), "left")
            .select(*targets.columns, (above(high) + F.coalesce("more", F.lit(0))).alias("quota")))


def plan_mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of each document.

    Returns doc_id, source, size, source_size, target (of the source), taken,
    and what ``mixed_texts`` needs to find the taken blocks.  ``taken`` counts
    words, repeats included, and never exceeds three times ``size``.  The same
    documents and seed give the same mix.  Null and empty texts have size 0, and
    nothing is taken of them.  ``doc_id`` must be unique.
    """
    sizes = stored(text_sizes(documents), "sizes")
    targets = stored(source_targets(sizes), "targets")
    total = targets.agg(F.sum("target")).first()[0] or 0
    quotas = highest_quotients(targets, round(total / BLOCK_WORDS))
    texts = sizes.groupBy("source").agg((F.floor(F.count("*") / SHARD_TEXTS) + 1).alias("shards"))
    quotas = stored(quotas.alias("q").join(texts.alias("t"), F.expr("q.source <=> t.source")).select("q.*", "shards"), "quotas")

    dealt = (sizes.alias("d").join(quotas.alias("q"), F.expr("d.source <=> q.source"))
             .select("d.*", "source_size", "target", "quota", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards").alias("shard")))
    so_far = Window.partitionBy("source").orderBy("shard")
    share = lambda words: F.round(F.col("quota") * words / F.col("source_size")).cast("long")
    shards = (dealt.groupBy("source", "shard", "quota", "source_size").agg(F.sum("size").alias("words"))
              .withColumn("until", F.sum("words").over(so_far))
              .withColumn("blocks", F.ceil(F.col("words") / BLOCK_WORDS))
              .where("blocks > 0")
              .select(F.col("source").alias("of"), F.col("shard").alias("in_shard"), "blocks",
                      F.least(share(F.col("until")) - share(F.col("until") - F.col("words")),
                              F.col("blocks") * MOST_REPEATS).alias("takes"),
                      F.pmod(F.xxhash64("source", "shard", F.lit(seed)), "blocks").alias("shift")))
    drawn = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    placed = dealt.withColumn("start", F.sum("size").over(drawn) - F.col("size"))
    return (placed.join(shards, F.expr("source <=> of AND shard = in_shard"), "left")
            .withColumn("taken", F.coalesce(_taken_before(F.col("start") + F.col("size")) - _taken_before(F.col("start")), F.lit(0)))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "start", "blocks", "takes", "shift"))


def _taken_before(word):
    """Words taken of a shard before its word number ``word``.

    Every block is taken takes div blocks times.  Those left over are one run of
    blocks from number ``shift`` on, which goes on at the first after the last.
    """
    block = F.floor(word / BLOCK_WORDS)
    blocks, shift = F.col("blocks"), F.col("shift")
    more = F.col("takes") % blocks
    takes = lambda b: (b * F.floor(F.col("takes") / blocks) + F.least(F.greatest(b - shift, F.lit(0)), more)
                       + F.least(b, F.greatest(shift + more - blocks, F.lit(0))))
    return takes(block) * BLOCK_WORDS + (word - block * BLOCK_WORDS) * (takes(block + 1) - takes(block))


def mixed_texts(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents of the mix, with the columns of ``documents``.

    A document comes whole as often as every block of it is taken.  What is taken
    once more of a document at the end of a run is a row of its own, an unbroken
    part of the text.  ``n_chars``, if there, follows the text.
    """
    names = documents.columns
    wanted = plan.where("taken > 0").select("doc_id", "start", "size", "blocks", "takes", "shift")
    joined = documents.select("doc_id", F.struct(*names).alias("row")).join(wanted, "doc_id")

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            numbers = [batch.column(c).to_pylist() for c in ("start", "size", "blocks", "takes", "shift")]
            documents = pa.RecordBatch.from_struct_array(batch.column("row"))
            rows, texts = [], []
            for i, plan_of in enumerate(zip(*numbers)):
                for text in taken_texts(documents.column("text")[i].as_py(), *plan_of):
                    rows.append(i)
                    texts.append(text)
            taken = documents.take(pa.array(rows, pa.int64()))
            out = {c: taken.column(c) for c in names} | {"text": pa.array(texts, pa.string())}
            if "n_chars" in names:
                out["n_chars"] = pa.array([len(x) for x in texts]).cast(taken.column("n_chars").type)
            return out

        return work

    return map_batches(joined, documents.schema, start)


def taken_texts(text: str, start: int, size: int, blocks: int, takes: int, shift: int) -> list[str]:
    """The texts that the mix has of one document, whole ones first."""
    first, last = start // BLOCK_WORDS, (start + size - 1) // BLOCK_WORDS
    more = [(b - shift) % blocks < takes % blocks for b in range(first, last + 1)]
    out = [text] * (takes // blocks + all(more))
    if any(more) and not all(more):
        begins = [m.start() for m in WORD.finditer(text)] + [len(text)]
        cuts = [max(0, b * BLOCK_WORDS - start) for b in range(first, last + 1)] + [size]
        edges = [i for i, (a, b) in enumerate(zip([False, *more], [*more, False])) if a != b]
        out += [text[begins[cuts[a]]:begins[cuts[b]]] for a, b in zip(edges[::2], edges[1::2])]
    return out
