"""Ledger replay, synthetic test data, sketches and the forecast, against
brute-force versions and hand-worked cases built in the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.draws import draw_py
from ledgerlens.operators import analyses, cleaning, ledger, reports, sketches, synthetic
from ledgerlens.operators.medians import exact_median
from ledgerlens.operators.sizing import broadcast_if_small
from ledgerlens.sources.tables import read_table
from tests import brute as B
from tests.conftest import normalise, scale_dir

TX_SCHEMA = ("transaction_id string, customer_id string, customer_name string, account_type string, "
             "transaction_date date, transaction_time string, transaction_type string, category string, "
             "amount decimal(12,2), balance_after_transaction decimal(12,2), city string, "
             "payment_mode string, status string, is_outlier int")
CUST_SCHEMA = ("customer_id string, customer_name string, age smallint, gender string, city string, "
               "branch_code string, account_type string, opening_balance decimal(12,2)")


def tx_row(tid, cust, day, time, ttype, amount, status, outlier=0):
    return (tid, cust, "Asha Rao", "Savings", dt.date(2024, 1, day), time, ttype, "Groceries",
            None if amount is None else Decimal(amount), None, "Kelmora", "UPI", status, outlier)


def test_ledger_hand_worked_case(spark):
    # Made-up account: Savings, opening 1000, floor 500.
    cust = spark.createDataFrame([("U1", "Asha Rao", 30, "F", "Kelmora", "BR001", "Savings",
                                   Decimal("1000.00"))], CUST_SCHEMA)
    tx = spark.createDataFrame([
        tx_row("T1", "U1", 1, "09:00:00", "Debit", "400.00", "Success"),
        tx_row("T2", "U1", 2, "09:00:00", "Debit", "200.00", "Success"),
        tx_row("T3", "U1", 3, "09:00:00", "Withdrawal", "100.00", "Success"),
        tx_row("T4", "U1", 4, "09:00:00", "Credit", "300.00", "Pending"),
        tx_row("T5", "U1", 5, None, "Deposit", "50.00", "Success"),
        tx_row("T6", "U1", 5, "08:00:00", "Debit", None, "Success"),
        tx_row("T7", "U1", 6, "08:00:00", "Debit", "99999999.00", "Success", outlier=1),
        tx_row("T8", "U9", 6, "08:00:00", "Debit", "1.00", "Success"),
    ], TX_SCHEMA)
    got = {r[0]: (r[2], r[3]) for r in ledger.ledger_replay(tx, cust).collect()}
    assert got == {"T1": ("Success", Decimal("600.00")), "T2": ("Failed", Decimal("600.00")),
                   "T3": ("Success", Decimal("500.00")), "T4": ("Pending", Decimal("500.00")),
                   "T5": ("Success", Decimal("550.00")), "T6": ("Success", Decimal("550.00"))}


def test_ledger_without_opening_balance(spark):
    # Made-up account: Savings, no opening balance, floor 500.
    cust = spark.createDataFrame([("U1", "Asha Rao", 30, "F", "Kelmora", "BR001", "Savings", None)], CUST_SCHEMA)
    tx = spark.createDataFrame([tx_row("T1", "U1", 1, "09:00:00", "Credit", "700.00", "Success"),
                                tx_row("T2", "U1", 2, "09:00:00", "Debit", "300.00", "Success")], TX_SCHEMA)
    got = {r[0]: (r[2], r[3]) for r in ledger.ledger_replay(tx, cust).collect()}
    assert got == {"T1": ("Success", Decimal("700.00")), "T2": ("Failed", Decimal("700.00"))}


def test_ledger_never_posts_below_floor(spark):
    folder = scale_dir("sf0.01")
    cust = read_table(spark, folder, "customers")
    replayed = ledger.ledger_replay(read_table(spark, folder, "txn_posted"), cust)
    floors = cust.select("customer_id", F.when(F.col("account_type") == "Savings", 500)
                         .when(F.col("account_type") == "Current", -10000).otherwise(0).alias("floor"))
    posted = read_table(spark, folder, "txn_posted").select("transaction_id", F.col("status").alias("s0"))
    joined = replayed.join(floors, "customer_id").join(posted, "transaction_id")
    assert joined.where((F.col("status") == "Success") & (F.col("s0") == "Success")
                        & (F.col("balance") < F.col("floor"))).count() == 0
    assert joined.where((F.col("status") != F.col("s0")) & (F.col("status") != "Failed")).count() == 0


def test_inject_duplicates_brute_force(spark):
    folder = scale_dir("sf0.01")
    rows = B.read_rows(os.path.join(folder, "txn_raw.parquet"))
    expected = []
    for r in rows:
        t = (r["transaction_id"] or "").strip()
        copies = 1
        if t[:1] == "T" and t[1:].isdigit() and t[1:].isascii():
            k = int(t[1:])
            if draw_py(k, 14) < 25:
                copies += 1 + (draw_py(k, 15) < 100)
        expected += [tuple(r.values())] * copies
    got = synthetic.inject_duplicates(read_table(spark, folder, "txn_raw"))
    assert normalise([tuple(x) for x in got.collect()]) == normalise(expected)


def test_inject_outliers_brute_force(spark):
    folder = scale_dir("sf0.01")
    rows = B.read_rows(os.path.join(folder, "txn_posted.parquet"))
    keyed = sorted((draw_py(int(r["transaction_id"][1:]), 11), int(r["transaction_id"][1:]), r) for r in rows)
    top = max(int(r["transaction_id"][1:]) for r in rows)
    got = synthetic.inject_outliers(read_table(spark, folder, "txn_posted"))
    new = {r["transaction_id"]: r for r in got.where("is_outlier = 1 AND amount = 99999999.00 "
                                                     "AND transaction_id > 'T%09d'" % top).collect()}
    assert got.count() == len(rows) + 20 and len(new) == 20
    for i, (_, k, r) in enumerate(keyed[:20], start=1):
        row = new["T%09d" % (top + i)]
        assert row["customer_id"] == r["customer_id"]
        assert row["category"] == ["Shopping", "Travel", "Investment"][draw_py(k, 12) % 3]
        assert row["payment_mode"] == ("Card" if draw_py(k, 13) < 500 else "Net Banking")


def _landed(dirty):
    """Made-up landing columns for a corrupted export."""
    return dirty.withColumns({"source_file": F.lit("made_up.csv"), "received_at": F.lit(None).cast("timestamp_ntz")})


def test_corruption_is_repaired_or_quarantined(spark):
    tx = read_table(spark, scale_dir("sf0.01"), "txn_posted")
    dirty = synthetic.corrupt_transactions(tx, {"impossible_date": 20, "unreadable_amount": 20})
    cleaned = cleaning.clean_transactions(_landed(dirty))
    beyond_repair = dirty.where("transaction_date LIKE '31/02/%' OR amount = 'n/a'").count()
    assert beyond_repair > 0
    assert cleaned.where("quarantine_reason IS NOT NULL").count() == beyond_repair
    pairs = cleaned.where("quarantine_reason IS NULL").alias("c").join(tx.alias("t"), "transaction_id")
    assert pairs.count() == tx.count() - beyond_repair
    for c in ["customer_id", "account_type", "transaction_date", "transaction_type", "city"]:
        assert pairs.where(~F.col(f"c.{c}").eqNullSafe(F.col(f"t.{c}"))).count() == 0, c
    category = cleaning.category_label(F.col("t.category"))
    assert pairs.where((F.col("c.category") != category) & (F.col("c.category") != "Uncategorized")).count() == 0
    assert pairs.where(~F.col("c.amount_imputed") & (F.col("c.amount") != F.col("t.amount"))).count() == 0
    for defect in ["amount LIKE '₹%'", "amount = ''", "category = ''", "city LIKE '\t%'", "account_type = 'cc'",
                   "transaction_date RLIKE '[A-Z]'"]:
        assert dirty.where(defect).count() > 0, defect


def test_corruption_at_rate_zero_changes_nothing(spark):
    tx = read_table(spark, scale_dir("sf0.001"), "txn_posted")
    dirty = synthetic.corrupt_transactions(tx, dict.fromkeys(synthetic.DEFECT_RATES, 0))
    assert dirty.exceptAll(tx.select(*(F.col(c).cast("string") for c in dirty.columns))).count() == 0
    with pytest.raises(ValueError):
        synthetic.corrupt_labels(tx, {"no such defect": 1})


def test_percentages_round_once_and_never_stop_the_query(spark):
    rows = spark.createDataFrame([(5001, 10001), (1, 3), (-1, 3), (-5, 1000), (1, 0), (2 * 10**12, 1)], "n long, d long")
    got = [r[0] for r in rows.select(reports.pct_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal(x) if x else None for x in ("50.00", "33.33", "-33.33", "-0.50", None, None)]


def test_replay_of_a_hot_account_survives_skew_splitting(spark):
    """Made-up account with most rows; small thresholds make Spark split any join on it."""
    customers = spark.createDataFrame([("C1", "Savings", 1000), ("C2", "Savings", 1000)],
                                      "customer_id string, account_type string, opening_balance int")
    n = 20000
    tx = spark.range(n + 20).select(
        F.format_string("T%09d", "id").alias("transaction_id"), F.when(F.col("id") < n, "C1").when(F.col("id") < n + 10, "C2").otherwise("C9").alias("customer_id"),
        F.expr("date'2024-01-01' + cast(id div 100 as int)").alias("transaction_date"), F.lit("12:00:00").alias("transaction_time"),
        F.when(F.col("id") % 2 == 0, "Debit").otherwise("Credit").alias("transaction_type"), F.lit("Success").alias("status"),
        F.lit(1).cast("decimal(12,2)").alias("amount"), F.lit(0).alias("is_outlier"))
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        got = ledger.ledger_replay(tx, customers).groupBy("customer_id").agg(
            F.count("*"), F.min("balance"), F.max("balance")).orderBy("customer_id").collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert [tuple(r) for r in got] == [("C1", n, 999, 1000), ("C2", 10, 999, 1000)]


def test_approx_medians_within_rank_bound(spark):
    folder = scale_dir("sf0.01")
    rows = B.read_rows(os.path.join(folder, "txn_raw.parquet"))
    groups: dict = {}
    for r in rows:
        v, _ = B.parse_amount(r["amount"])
        if v is not None:
            groups.setdefault(B.category_label(r["category"]), []).append(v)
            groups.setdefault(None, []).append(v)
    got = sketches.approx_category_median(read_table(spark, folder, "txn_raw")).collect()
    assert {r[0] for r in got} == set(groups)
    for cat, m, n in got:
        values = sorted(groups[cat])
        assert n == len(values)
        lo = sum(v < m for v in values)
        hi = sum(v <= m for v in values) - 1
        target = n // 2
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_within_two_percent(spark):
    folder = scale_dir("sf0.01")
    tx = read_table(spark, folder, "txn_posted")
    exact = {r[0]: r[1] for r in tx.groupBy(F.date_format("transaction_date", "yyyy-MM"))
             .agg(F.count_distinct("customer_id")).collect()}
    for month, active, _ in sketches.approx_distinct_customers_monthly(tx).collect():
        assert abs(active - exact[month]) <= 0.02 * exact[month]


def test_forecast_matches_least_squares(spark):
    folder = scale_dir("sf0.01")
    tx = read_table(spark, folder, "txn_posted")
    months = tx.where("transaction_type = 'Debit' AND is_outlier = 0").groupBy(
        F.date_format("transaction_date", "yyyy-MM").alias("m")).agg(F.sum("amount").alias("s")).collect()
    x = np.array([int(m[:4]) * 12 + int(m[5:]) - 1 for m, _ in months], dtype=float)
    y = np.array([float(s) for _, s in months])
    b, a = np.polyfit(x, y, 1)
    got = analyses.spend_forecast(tx, horizon=3).orderBy("month").collect()
    assert len(got) == 3
    last = int(x.max())
    for i, r in enumerate(got, start=1):
        xi = last + i
        assert r["month"] == f"{xi // 12:04d}-{xi % 12 + 1:02d}"
        assert float(r["trend_spend"]) == pytest.approx(a + b * xi, rel=1e-6)


def test_forecast_of_gaps_part_filled_months_and_falling_spend(spark):
    def forecast(*spent):
        rows = [(dt.date(2024, month, day), "Debit", Decimal(amount), 0) for month, day, amount in spent]
        tx = spark.createDataFrame(rows, "transaction_date date, transaction_type string, amount decimal(12,2), is_outlier int")
        found = analyses.spend_forecast(tx, horizon=2).orderBy("month").collect()
        return [(r.month, float(r.forecast_spend)) for r in found]

    assert forecast((1, 5, 100), (3, 20, 300), (4, 10, 7)) == [("2024-05", 433.33), ("2024-06", 533.33)]
    assert forecast((1, 5, 900), (2, 29, 100)) == [("2024-03", 0), ("2024-04", 0)]
    assert forecast((1, 5, 900)) == [("2024-02", 900), ("2024-03", 900)]
    assert forecast() == []


def test_ledger_direction_column(spark):
    # Made-up account: Current, opening 0, floor -10000; one incoming transfer.
    cust = spark.createDataFrame([("U1", "Asha Rao", 30, "F", "Kelmora", "BR001", "Current",
                                   Decimal("0.00"))], CUST_SCHEMA)
    rows = [tx_row("T1", "U1", 1, "09:00:00", "Transfer", "700.00", "Success"),
            tx_row("T2", "U1", 2, "09:00:00", "Transfer", "200.00", "Success")]
    tx = spark.createDataFrame(rows, TX_SCHEMA).withColumn(
        "dir", F.when(F.col("transaction_id") == "T1", 1).otherwise(-1))
    got = {r[0]: r[3] for r in ledger.ledger_replay(tx, cust, direction="dir").collect()}
    assert got == {"T1": Decimal("700.00"), "T2": Decimal("500.00")}
    signed = {r[0]: r[3] for r in ledger.ledger_replay(tx, cust).collect()}
    assert signed == {"T1": Decimal("-700.00"), "T2": Decimal("-900.00")}


def test_approx_percentiles_within_rank_bound(spark):
    folder = scale_dir("sf0.01")
    rows = B.read_rows(os.path.join(folder, "txn_posted.parquet"))
    groups: dict = {}
    for r in rows:
        if r["transaction_type"] == "Debit" and r["is_outlier"] == 0 and r["amount"] is not None:
            groups.setdefault(r["category"], []).append(r["amount"])
    got = sketches.approx_amount_percentiles(read_table(spark, folder, "txn_posted")).collect()
    assert {r["category"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["category"]])
        n = len(values)
        assert r["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[name]
            first = sum(x < v for x in values) + 1
            last = sum(x <= v for x in values)
            target = -(-q * n // 1)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (r["category"], name)


def test_injected_copies_are_removed_by_exact_dedup(spark):
    raw = read_table(spark, scale_dir("sf0.01"), "txn_raw")
    padded = synthetic.inject_duplicates(raw)
    assert padded.count() > raw.count()
    before = cleaning.clean_dedup_exact(raw)
    after = cleaning.clean_dedup_exact(padded)
    assert normalise([tuple(r) for r in after.collect()]) == normalise([tuple(r) for r in before.collect()])
    stats_before = cleaning.clean_stats(raw).first()
    stats_after = cleaning.clean_stats(padded).first()
    assert stats_after["duplicates_removed"] - stats_before["duplicates_removed"] == \
        padded.count() - raw.count()


def test_injected_outliers_are_flagged_after_cleaning(spark):
    tx = read_table(spark, scale_dir("sf0.01"), "txn_posted")
    dirty = synthetic.corrupt_transactions(synthetic.inject_outliers(tx), {"impossible_date": 0})
    clean = cleaning.clean_transactions(_landed(dirty)).where("quarantine_reason IS NULL")
    readable = dirty.where(F.translate("amount", "₹,", "").try_cast("double") > 1_000_000).count()
    assert clean.where("is_outlier = 1").count() == readable
    assert readable >= 20 * 0.8


def test_median_over_a_wide_range_of_amounts(spark):
    values = [Decimal(n) * Decimal("98765.43") - 5000 for n in range(-300, 900, 7)] + [Decimal("0.01")] * 40
    rows = [(g, v) for g in ("a", None) for v in (values if g else values[:50])] + [("b", None)]
    frame = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    for side in ("upper", "lower"):
        found = {r.g: (r["median"], r.value_count) for r in exact_median(frame, ["g"], "v", side).collect()}
        pick = lambda x: (sorted(x)[len(x) // 2 if side == "upper" else (len(x) - 1) // 2], len(x))
        assert found == {"a": pick(values), None: pick(values[:50])}


def test_broadcast_goes_by_bytes(spark):
    texts = spark.createDataFrame([("x" * 500,)] * 10 + [(None,)], "t string")
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(broadcast_if_small(texts, 6000)) and not hinted(broadcast_if_small(texts, 5000))
