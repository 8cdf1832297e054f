"""Merging corrections into the warehouse, and the summary kept beside it."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import restatements, views
from ledgerlens.plans import corrections, warehouse
from ledgerlens.schemas import EXPORT_COLUMNS, TRANSACTION_COLUMNS
from ledgerlens.sources.tables import read_table
from tests import brute as B
from tests.conftest import normalise, scale_dir


def rows_of(df):
    return normalise([tuple(r) for r in df.collect()])


def newest(rows):
    """The row received last of each trimmed id, as a list of (id, row)."""
    def rank(r):
        return (r["received_at"], r["source_file"], [(r[c] is not None, (r[c] or "").encode()) for c in EXPORT_COLUMNS])
    best = {}
    for r in rows:
        if not B.blank(r["transaction_id"]):
            key = r["transaction_id"].strip()
            if key not in best or rank(r) > rank(best[key]):
                best[key] = r
    return best


def merged_table(posted, raw):
    medians = B.category_medians(raw)
    table = {r["transaction_id"]: tuple(r[c] for c in TRANSACTION_COLUMNS) for r in posted}
    for key, r in newest([r for r in raw if B.clean_row(r, medians)[3] is None]).items():
        row, old = list(B.clean_row(r, medians)[0]), table.get(key)
        for i, c in enumerate(EXPORT_COLUMNS):
            if old and B.blank(r[c]) and old[i] is not None:
                row[i] = old[i]
        row[-1] = int(row[TRANSACTION_COLUMNS.index("amount")] is not None and row[TRANSACTION_COLUMNS.index("amount")] > 1_000_000)
        table[key] = tuple(row)
    return normalise(list(table.values()))


@pytest.fixture
def place():
    out = tempfile.mkdtemp(prefix="merge-")
    return f"{out}/warehouse", f"{out}/journal"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_equals_brute_force_and_repeats(spark, place, scale):
    path, journal = place
    folder = scale_dir(scale)
    raw = read_table(spark, folder, "txn_raw")
    warehouse.write_warehouse(read_table(spark, folder, "txn_posted"), path)
    assert corrections.merge_export_corrections(raw, path, journal) > 0
    expected = merged_table(B.read_rows(f"{folder}/txn_posted.parquet"), B.read_rows(f"{folder}/txn_raw.parquet"))
    assert rows_of(warehouse.read_warehouse(spark, path)) == expected
    unread = spark.read.parquet(f"{journal}/quarantine/merge=1").groupBy("quarantine_reason").count()
    assert {"transaction_date", "amount"} <= {r[0] for r in unread.collect()}
    assert corrections.merge_export_corrections(raw, path, journal) == 0
    assert rows_of(warehouse.read_warehouse(spark, path)) == expected


def export(spark, rows):
    """Made-up export rows: id, date, amount, category, and the day they arrived."""
    texts = {c: "''" for c in EXPORT_COLUMNS} | {
        "transaction_id": "id", "customer_id": "'C0000001'", "transaction_date": "day", "amount": "amount",
        "category": "category", "balance_after_transaction": "'10'", "transaction_type": "'debit'"}
    frame = spark.createDataFrame(rows, "id string, day string, amount string, category string, arrived string")
    return frame.selectExpr(*[f"{v} AS {k}" for k, v in texts.items()], "'f.csv' AS source_file",
                            "cast(arrived AS timestamp_ntz) AS received_at")


def test_only_touched_months_are_rewritten_and_emptied(spark, place):
    path, journal = place
    first = export(spark, [("T1", "2024-01-05", "5", "Rent", "2024-01-06"), ("T2", "2024-02-05", "7", "Rent", "2024-02-06"),
                           ("T3", "2024-03-05", "9", "Rent", "2024-03-06")])
    warehouse.write_warehouse(read_table(spark, scale_dir("sf0.001"), "txn_posted").limit(0), path)
    assert corrections.merge_export_corrections(first, path, journal) == 3
    files = {d: sorted(os.listdir(f"{path}/month={d}")) for d in ("2024-01", "2024-02", "2024-03")}
    moved = export(spark, [("T2", "2024-03-09", "", "", "2024-04-01"), ("T3", "2024-03-05", "9.00", "rent", "2024-04-01")])
    assert corrections.merge_export_corrections(moved, path, journal) == 1
    got = warehouse.read_warehouse(spark, path).select("transaction_id", F.date_format("transaction_date", "MM-dd"), "amount", "category")
    assert rows_of(got) == normalise([("T1", "01-05", 5, "Rent"), ("T2", "03-09", 7, "Rent"), ("T3", "03-05", 9, "Rent")])
    assert sorted(os.listdir(f"{path}/month=2024-01")) == files["2024-01"]
    assert sorted(os.listdir(f"{path}/month=2024-03")) != files["2024-03"]


@pytest.mark.parametrize("stop", ["before", "between"])
def test_stopped_merge_is_finished_by_the_next(spark, place, monkeypatch, stop):
    path, journal = place
    folder = scale_dir("sf0.001")
    raw, posted = read_table(spark, folder, "txn_raw"), read_table(spark, folder, "txn_posted")
    warehouse.write_warehouse(posted, path)
    write = corrections.write_by_month

    def stopping(rows, *args, **kwargs):
        if stop == "between":
            write(rows.where("month < '2024-01'"), *args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(corrections, "write_by_month", stopping)
    with pytest.raises(InterruptedError):
        corrections.merge_export_corrections(raw, path, journal)
    monkeypatch.undo()
    assert corrections.merge_export_corrections(raw, path, journal) == 0
    expected = merged_table(B.read_rows(f"{folder}/txn_posted.parquet"), B.read_rows(f"{folder}/txn_raw.parquet"))
    assert rows_of(warehouse.read_warehouse(spark, path)) == expected


def test_summary_follows_a_series_of_merges(spark, place):
    path, journal = place
    folder = scale_dir("odd")
    customers, branches = (read_table(spark, folder, t) for t in ("customers", "branches"))
    raw = read_table(spark, folder, "txn_raw")
    warehouse.write_warehouse(read_table(spark, folder, "txn_posted"), path)
    corrections.start_summary(path, journal, customers, branches)
    for part in (F.month("received_at") <= 8, F.month("received_at") > 8):
        corrections.merge_export_corrections(raw.where(part), path, journal)
        summary = corrections.update_monthly_summary(customers, branches, journal)
        afresh = views.v_monthly_summary(warehouse.read_warehouse(spark, path), customers, branches, register=False)
        assert rows_of(summary) == rows_of(afresh)
    assert rows_of(corrections.update_monthly_summary(customers, branches, journal)) == rows_of(summary)


def test_summary_cells_move_vanish_and_keep_null_sums(spark, place):
    path, journal = place
    customers = read_table(spark, scale_dir("sf0.001"), "customers").where("customer_id = 'C0000001'")
    branches = read_table(spark, scale_dir("sf0.001"), "branches")
    warehouse.write_warehouse(read_table(spark, scale_dir("sf0.001"), "txn_posted").limit(0), path)
    corrections.start_summary(path, journal, customers, branches)
    for rows, expected in [
            ([("T1", "2024-01-05", "", "Rent", "2024-01-06")], [("2024-01", "Rent", 1, None)]),
            ([("T1", "2024-02-05", "4", "Dining", "2024-02-06")], [("2024-02", "Dining", 1, 4)])]:
        corrections.merge_export_corrections(export(spark, rows), path, journal)
        got = corrections.update_monthly_summary(customers, branches, journal)
        assert rows_of(got.drop("region")) == normalise(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restatements_equal_reports_taken_month_by_month(spark, scale):
    folder = scale_dir(scale)
    raw = B.read_rows(f"{folder}/txn_raw.parquet")
    reports = sorted({r["received_at"].strftime("%Y-%m") for r in raw})
    first, last = (int(m[:4]) * 12 + int(m[5:]) - 1 for m in (reports[0], reports[-1]))
    expected, before = [], {}
    for month in (f"{n // 12}-{n % 12 + 1:02}" for n in range(first, last + 1)):
        cells = dict.fromkeys(before, (0, 0))
        for r in newest([r for r in raw if r["received_at"].strftime("%Y-%m") <= month]).values():
            date, (amount, _) = B.parse_date(r["transaction_date"]), B.parse_amount(r["amount"])
            if (r["transaction_type"] or "").strip().lower() == "debit" and date and amount is not None and amount <= 1_000_000:
                n, total = cells.get(date.strftime("%Y-%m"), (0, 0))
                cells[date.strftime("%Y-%m")] = n + 1, total + amount
        expected += [(month, spend, n, total, total - before.get(spend, (0, 0))[1]) for spend, (n, total) in cells.items()]
        before = cells
    assert rows_of(restatements.monthly_report_restatements(read_table(spark, folder, "txn_raw"))) == normalise(expected)
