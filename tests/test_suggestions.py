"""Suggested labels and categories, segments, the cleaning round trip and indexed lookups."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import queries as Q
from ledgerlens.functions import labels as L
from ledgerlens.operators import segments, suggestions
from ledgerlens.operators.synthetic import DEFECT_RATES
from ledgerlens.plans import indexed, round_trip
from ledgerlens.schemas import EXPORT_COLUMNS
from ledgerlens.sources.tables import read_table
from tests import brute as B
from tests.conftest import normalise, scale_dir


def rows_of(df):
    return normalise([tuple(r) for r in df.collect()])


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_suggestions(raw, branches):
    cities = {b["city"] for b in branches if b["city"]}
    known = {"category": {*L.CATEGORY_MAP, "uncategorized"}, "city": {*L.CITY_MAP, *(c.lower() for c in cities)}}
    out = []
    for column, labels in (("category", L.CATEGORIES), ("city", cities)):
        for s, n in Counter(r[column].strip().lower() for r in raw if not B.blank(r[column])).items():
            if s not in known[column]:
                d, label = min((edit_distance(s, x.lower()), x.encode()) for x in labels)
                out.append((column, s, n, *((label.decode(), d) if d <= 2 else (None, None))))
    return normalise(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_aliases_equal_brute_force(spark, scale):
    folder = scale_dir(scale)
    expected = brute_suggestions(*(B.read_rows(f"{folder}/{t}.parquet") for t in ("txn_raw", "branches")))
    assert rows_of(Q.q_suggest_label_aliases(spark, folder)) == expected


def test_aliases_with_ties_distances_and_long_texts(spark):
    # Invented spellings: between two cities, at distances 1 to 3, padded, one letter, and a note.
    spellings = ["dinin", "rnt", "ren", "tra", "travelled", "\tSALARYY ", "x", "abb", "saalaaryy", "refund for " * 40]
    raw = spark.createDataFrame([(s, s) for s in spellings], "category string, city string")
    branches = spark.createDataFrame([("Abc",), ("Abd",), ("Rent",), (None,)], "city string")
    expected = brute_suggestions([{"category": s, "city": s} for s in spellings], [{"city": c} for c in ("Abc", "Abd", "Rent")])
    assert rows_of(suggestions.suggest_label_aliases(raw, branches)) == expected


def test_categories_beat_the_plain_rule_and_know_their_chance(spark):
    tx = read_table(spark, scale_dir("sf0.1"), "txn_posted")
    labelled = ~(F.coalesce(F.trim("category"), F.lit("")).isin("", L.UNCATEGORIZED))
    hide = labelled & (F.pmod(F.xxhash64("transaction_id"), F.lit(10)) == 0)
    truth = {r[0]: r[1] for r in tx.where(hide).select("transaction_id", "category").collect()}
    got = suggestions.suggest_categories(tx.withColumn("category", F.when(hide, L.UNCATEGORIZED).otherwise(F.col("category"))))
    tried = [r for r in got.collect() if r.transaction_id in truth]
    right = np.mean([truth[r.transaction_id] == r.suggested_category for r in tried])
    assert len(tried) == len(truth) >= 5000
    group = F.struct("transaction_type", "payment_mode", F.when(F.col("amount") >= 1, F.floor(F.log2("amount"))))
    votes = {}
    for r in tx.where(labelled & ~hide).groupBy(group.alias("g"), "category").count().collect():
        votes[r.g] = max(votes.get(r.g, (0, "")), (r["count"], r.category))
    plain = np.mean([votes.get(r.g, (0, None))[1] == r.category for r in tx.where(hide).select(group.alias("g"), "category").collect()])
    assert right >= plain - 0.03
    assert abs(np.mean([r.confidence for r in tried]) - right) < 0.05


def test_categories_without_any_labelled(spark):
    tx = read_table(spark, scale_dir("sf0.001"), "txn_posted").limit(20).withColumn("category", F.lit(" "))
    assert {tuple(r)[1:] for r in suggestions.suggest_categories(tx).collect()} == {(None, None)}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_segments_are_tight_and_full(spark, scale):
    tx = read_table(spark, scale_dir(scale), "txn_posted")
    rows = segments.customer_segments(tx).collect()
    x, own = np.array([r.profile for r in rows]), np.array([r.segment for r in rows])
    assert np.allclose(x.sum(1), 1) and set(own) == set(range(5))
    spend = {r[0]: r[1] for r in tx.where("transaction_type = 'Debit' AND is_outlier = 0").groupBy("customer_id").agg(F.sum("amount")).collect()}
    assert {r.customer_id: r.total_spend for r in rows} == {k: v for k, v in spend.items() if v}
    means = np.array([x[own == s].mean(0) for s in range(5)])
    away = ((x[:, None] - means) ** 2).sum(2)
    assert (away.argmin(1) == own).mean() >= 0.99
    best = min(((x[:, None] - segments.starting_centres(x, 5, 100 + t)) ** 2).sum(2).min(1).sum() for t in range(10))
    assert away[np.arange(len(x)), own].sum() <= 1.2 * best


def test_segments_of_few_profiles(spark):
    rows = [(f"C{i}", "Debit", 0, c, 5) for i, c in enumerate("aaabbbcccdddee")] + [("C99", "Debit", 0, None, 0), ("C98", "Credit", 0, "a", 5)]
    tx = spark.createDataFrame(rows, "customer_id string, transaction_type string, is_outlier int, category string, amount int")
    got = segments.customer_segments(tx.withColumn("amount", F.col("amount").cast("decimal(12,2)"))).collect()
    assert len(got) == 14 and len({(r.segment, tuple(r.profile)) for r in got}) == 5 == len({r.segment for r in got})
    assert segments.customer_segments(tx.where("amount < 0")).count() == 0


@pytest.mark.parametrize("scale,rates,copies", [
    ("sf0.01", {}, 25), ("sf0.01", dict.fromkeys(DEFECT_RATES, 0), 0),
    ("odd", dict.fromkeys(DEFECT_RATES, 90) | {"blank_amount": 400}, 300)])
def test_round_trip_is_never_wrong(spark, scale, rates, copies):
    tx = read_table(spark, scale_dir(scale), "txn_posted")
    got = {r.column_name: r for r in round_trip.cleaning_round_trip(tx, tempfile.mkdtemp(), rates, copies).collect()}
    rows = B.read_rows(f"{scale_dir(scale)}/txn_posted.parquet")
    assert set(got) == set(EXPORT_COLUMNS) - {"transaction_id"}
    rates = DEFECT_RATES | round_trip.ROUND_TRIP_RATES | rates
    for column, r in got.items():
        assert r.rows == len(rows) == r.quarantined + r.blanked + r.restored and r.wrong == 0
        empty = sum(row[column] is None or not str(row[column]).strip() for row in rows)
        rate = rates.get(f"blank_{column}", 0) / 1000
        n = len(rows) - empty - r.quarantined
        assert abs(r.blanked - empty - rate * n) <= 5 * (rate * n) ** 0.5 + 1 + r.quarantined * (empty > 0)


def test_lookups_read_part_of_one_copy(spark):
    tx = read_table(spark, scale_dir("sf0.1"), "txn_posted").crossJoin(spark.range(9).select(F.col("id").alias("copy")))
    tx = tx.withColumn("transaction_id", F.concat("transaction_id", F.lit("-"), "copy")).drop("copy")
    path = tempfile.mkdtemp() + "/t"
    stored = indexed.publish_indexed_transactions(tx, path)
    total = tx.count()
    assert stored.count() == total
    for c, value in [("transaction_date", "2023-07-04"), ("customer_id", "C0000001"), ("customer_id", "C0002000"),
                     ("category", "Groceries"), ("category", "Cash Deposit")]:
        found = stored.where(F.col(c) == value)
        assert found.count() == tx.where(F.col(c) == value).count() > 0
        assert rows_read(found.select(c, "amount")) <= total / 2, (c, value)


def rows_read(df) -> int:
    """How many rows the scan of ``df`` hands on."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    leaf = plan.collectLeaves().head()
    return int(re.sub(r"\D", "", str(leaf.metrics().apply("numOutputRows").value())))


def test_indexed_table_keeps_every_value(spark):
    tx = read_table(spark, scale_dir("odd"), "txn_posted")
    assert rows_of(indexed.publish_indexed_transactions(tx, os.path.join(tempfile.mkdtemp(), "t"))) == rows_of(tx)
