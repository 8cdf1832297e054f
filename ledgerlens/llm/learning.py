"""Which rows models learn from, and held-out rows to judge them by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def learning_sample(labelled: DataFrame, most: int) -> DataFrame:
    """At most so many rows that are not held out: those with the lowest hashes of ``doc_id``.

    Rows with hashes too high to be among them go before the sort, so that what
    the tasks hand on doesn't grow with the table.
    """
    taught = labelled.where(~is_held_out())
    share = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    return taught.where(share * taught.count() < 1.1 * most + 100).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
