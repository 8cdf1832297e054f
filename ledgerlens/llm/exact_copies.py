"""Find documents with equal texts as batches arrive.

Each batch of documents that was taken in is an immutable snapshot: its texts'
SHA-256 digests, dealt into buckets, with a binary fuse filter for each bucket.
A new batch is first grouped by digest on its own.  The filters then tell which
of its digests are surely new.  Only the others are joined with the snapshot's
exact buckets, and the bytes of their texts are compared.

Texts are equal when they are identical after A-Z became a-z.  Null counts as
an empty text.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.fuse_filter import FuseFilter
from ledgerlens.llm.stored import stored
from ledgerlens.llm.texts import map_batches

BUCKET_DIGESTS = 100_000
MASKS = 1 << 17  # of 64 bits


@dataclass
class Snapshot:
    """``groups``: digest, keep_id, group_size.  ``filters``: bucket, filter."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def text_digests(documents: DataFrame, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carried`` and ``digest``, the 32 bytes of the lower-cased text's."""

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            texts = batch.column("_text").cast(pa.binary())
            digests = [hashlib.sha256((x.as_py() or b"").lower()).digest() for x in texts]
            return {c: batch.column(c) for c in carried} | {"digest": pa.array(digests, pa.binary())}

        return work

    return map_batches(documents.select(*carried, F.col("text").alias("_text")),
                       documents.select(*carried).schema.add("digest", "binary"), start)


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py()[:8] for x in digests), "<u8")


def take_snapshot(groups: DataFrame) -> Snapshot:
    """Build the filters over the digests of ``groups``."""
    buckets = groups.count() // BUCKET_DIGESTS + 1

    def build(key: tuple, table: pa.Table) -> pa.Table:
        made = FuseFilter.build(_keys(table.column("digest"))).to_bytes()
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int64()), "filter": pa.array([made], pa.binary())})

    filters = (groups.select("digest", _bucket(buckets)).groupBy("bucket")
               .applyInArrow(build, "bucket long, filter binary"))
    return Snapshot(groups, stored(filters, "filters"), buckets)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``maybe_known``: false only for digests that the snapshot surely lacks."""
    slices = groups.count() // (snapshot.buckets * BUCKET_DIGESTS) + 1

    def probe(new: pa.Table, filters: pa.Table) -> pa.Table:
        maybe = np.zeros(new.num_rows, bool)
        if new.num_rows and filters.num_rows:
            maybe = FuseFilter.from_bytes(filters.column("filter")[0].as_py()).may_hold(_keys(new.column("digest")))
        return new.select(["digest", "keep_id", "group_size"]).append_column("maybe_known", pa.array(maybe))

    new = groups.select("*", _bucket(snapshot.buckets), F.pmod(_known_as("keep_id"), F.lit(slices)).alias("slice"))
    filters = snapshot.filters.select("*", F.explode(F.expr(f"sequence(0L, {slices - 1}L)")).alias("slice"))
    return new.groupBy("bucket", "slice").cogroup(filters.groupBy("bucket", "slice")).applyInArrow(
        probe, "digest binary, keep_id long, group_size long, maybe_known boolean")


def _known_as(doc_id: str):
    """An id to join by.  Null may meet id 0, so the digests must be equal too."""
    return F.coalesce(doc_id, F.lit(0))


def _likely(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` may be in ``wanted``, by a bit set of fixed size.

    It spares most texts a shuffle as long as few are wanted, and is a table of
    MASKS rows at most, so it can always be broadcast.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MASKS))
    word, bit = F.floor(place / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    masks = wanted.groupBy(word).agg(F.bit_or(bit).alias("mask"))
    return (documents.select("*", word, bit.alias("bit")).join(F.broadcast(masks), "word")
            .where(F.col("mask").bitwiseAND(F.col("bit")) != 0).select(documents.columns))


def _compare_bytes(matches: DataFrame, documents: DataFrame) -> None:
    """Stop if two texts of one digest differ."""
    wanted = matches.select("digest", F.explode(F.array(_known_as("keep_id"), _known_as("known_id"))).alias("doc_id"))
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    likely = (_likely(documents.select(_known_as("doc_id").alias("doc_id"), "text"), wanted)
              .select("doc_id", lower.alias("lower")).withColumn("digest", F.unhex(F.sha2("lower", 256))))
    differing = (likely.join(wanted, ["doc_id", "digest"]).groupBy("digest")
                 .agg(F.min("lower").alias("a"), F.max("lower").alias("b")).where("a != b"))
    if not differing.isEmpty():
        raise ValueError("different texts have the same SHA-256 digest")


def exact_copies(documents: DataFrame, batches: list) -> DataFrame:
    """For each row of ``documents``: doc_id, keep_id, group_size, kept and text_sha256.

    ``batches`` are conditions that part ``documents`` into the batches in which
    they arrived; each is held against the snapshots before it.  Of equal texts
    the one with the largest ``doc_id`` stays, null being the smallest.  Of rows
    that repeat both id and text, one is kept at most.
    """
    digests = stored(text_digests(documents), "digests")
    snapshots: list[Snapshot] = []
    for batch in batches:
        groups = stored(digests.where(batch).groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
        for known in snapshots:
            screened = stored(screen(groups, known), "screened")
            held = known.groups.select("digest", F.col("keep_id").alias("known_id"), F.col("group_size").alias("known_size"))
            matches = stored(screened.where("maybe_known").join(held, "digest"), "matches")
            _compare_bytes(matches, documents)
            # What both hold goes on in the new batch only.
            groups = groups.join(matches.select("digest", "known_id", "known_size"), "digest", "left").select(
                "digest", F.greatest("keep_id", "known_id").alias("keep_id"),
                (F.col("group_size") + F.coalesce("known_size", F.lit(0))).alias("group_size"))
            known.groups = known.groups.join(matches, "digest", "left_anti")
        snapshots.append(take_snapshot(stored(groups, "groups")) if batch is not batches[-1] else Snapshot(groups, None, 0))
    groups = snapshots[0].groups
    for more in snapshots[1:]:
        groups = groups.union(more.groups)
    repeats = digests.groupBy("digest", "doc_id").agg(F.count("*").alias("repeats"))
    return (repeats.join(groups, "digest").withColumn("repeat", F.explode(F.expr("sequence(1L, repeats)")))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def distinct_texts(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """One row of ``documents`` for each text, that which ``copies`` keeps.

    Each has a ``doc_id`` of its own: where there is none, or another text has the
    same, it is a number below zero made from the text's digest.
    """
    kept = stored(copies.where("kept").select("doc_id", F.unhex("text_sha256").alias("digest")), "kept")
    owners = kept.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("digest").alias("digest"))
    made = F.xxhash64("digest").bitwiseOR(F.lit(-1 << 63))
    named = kept.join(owners.select("digest", F.col("doc_id").alias("own_id")), "digest", "left").select(
        "digest", _known_as("doc_id").alias("known_as"), F.coalesce("own_id", made).alias("own_id"))
    whole = documents.select("doc_id", "text", F.struct(*documents.columns).alias("row"))
    rows = text_digests(whole, ["doc_id", "row"]).select("digest", _known_as("doc_id").alias("known_as"), "row")
    found = rows.join(named, ["digest", "known_as"]).groupBy("digest", "known_as").agg(
        F.min("row").alias("row"), F.min("own_id").alias("own_id"))
    return found.select(*(F.col("own_id" if c == "doc_id" else f"row.{c}").alias(c) for c in documents.columns))
