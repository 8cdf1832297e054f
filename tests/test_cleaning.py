"""The cleaning queries against the brute-force row-by-row rules, on the
sf0.01 tables and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerlens import queries as Q
from tests import brute as B
from tests.conftest import normalise, scale_dir

SCALES = ["sf0.01", "odd"]
LANDING = ["source_file", "received_at"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = scale_dir(request.param)
    return folder, B.read_rows(os.path.join(folder, "txn_raw.parquet"))


def rows_of(df):
    return normalise([tuple(r) for r in df.collect()])


def expect(rows):
    return normalise(rows)


def raw_with(rows, column, fn):
    return [tuple(fn(r) if c == column else r[c] for c in B.EXPORT + LANDING) for r in rows]


@pytest.mark.parametrize("name,column,fn", [
    ("clean_account_type", "account_type", lambda r: B.canon(r["account_type"], B.ACCOUNT, "")),
    ("clean_category", "category", lambda r: B.category_label(r["category"])),
    ("clean_city", "city", lambda r: B.canon(r["city"], B.CITY, "")),
    ("clean_payment_mode", "payment_mode", lambda r: B.canon(r["payment_mode"], B.MODE, "Unknown")),
    ("clean_status", "status", lambda r: B.canon(r["status"], B.STATUS, "Unknown")),
    ("clean_dates", "transaction_date", lambda r: B.parse_date(r["transaction_date"])),
    ("clean_customer_name", "customer_name",
     lambda r: None if r["customer_name"] is None else B.title(" ".join(r["customer_name"].split()))),
])
def test_single_column_steps(spark, case, name, column, fn):
    folder, rows = case
    got = getattr(Q, f"q_{name}")(spark, folder)
    assert rows_of(got) == expect(raw_with(rows, column, fn))


def test_clean_text(spark, case):
    folder, rows = case
    out = []
    for r in rows:
        v = dict(r)
        for c in ("transaction_id", "customer_id", "transaction_time"):
            v[c] = B.trim(r[c])
        v["transaction_type"] = None if r["transaction_type"] is None else B.title(r["transaction_type"].strip())
        out.append(tuple(v[c] for c in B.EXPORT + LANDING))
    assert rows_of(Q.q_clean_text(spark, folder)) == expect(out)


def test_clean_amounts(spark, case):
    folder, rows = case
    out = [raw_with([r], "amount", lambda x: B.parse_amount(x["amount"])[0])[0]
           + (B.parse_amount(r["amount"])[1],) for r in rows]
    assert rows_of(Q.q_clean_amounts(spark, folder)) == expect(out)


def test_clean_balance_sign(spark, case):
    folder, rows = case
    out = []
    for r in rows:
        bal, fixed = B.fix_balance(B.parse_decimal(r["balance_after_transaction"]), r["account_type"])
        out.append(raw_with([r], "balance_after_transaction", lambda _: bal)[0] + (fixed,))
    assert rows_of(Q.q_clean_balance_sign(spark, folder)) == expect(out)


def test_clean_dedup_exact(spark, case):
    folder, rows = case
    distinct = {tuple(r[c] for c in B.EXPORT) for r in rows}
    assert rows_of(Q.q_clean_dedup_exact(spark, folder)) == expect(distinct)


def test_split_column(spark, case):
    folder, rows = case
    out = []
    for r in rows:
        d = r["transaction_date"]
        parts = [] if d is None else __import__("re").split(r"[/-]", d.strip())
        parts = (parts + [None, None, None])[:3]
        out.append((r["transaction_id"], d, *parts))
    assert rows_of(Q.q_split_column(spark, folder)) == expect(out)


def test_category_median(spark, case):
    folder, rows = case
    medians = B.category_medians(rows)
    assert rows_of(Q.q_category_median(spark, folder)) == expect(
        [(k, v[0], v[1]) for k, v in medians.items()])


def test_clean_impute_amount(spark, case):
    folder, rows = case
    medians = B.category_medians(rows)
    out = []
    for r in rows:
        amount, _ = B.parse_amount(r["amount"])
        imputed = False
        if B.blank(r["amount"]):
            m = medians.get(B.category_label(r["category"]), medians.get(None))
            amount, imputed = (m[0], True) if m else (None, False)
        out.append(raw_with([r], "amount", lambda _: amount)[0] + (imputed,))
    assert rows_of(Q.q_clean_impute_amount(spark, folder)) == expect(out)


def test_flag_outliers(spark, case):
    folder, rows = case
    got = Q.q_flag_outliers(spark, folder)
    assert got.columns[-2:] == ["is_outlier", "outlier_label"]
    bad = got.where("(amount > 1000000) != (is_outlier = 1) OR "
                    "(outlier_label = 'Outlier') != (is_outlier = 1)").count()
    assert bad == 0
    assert got.count() == len(rows)


def test_clean_raw_export_and_stats(spark, case):
    folder, rows = case
    cleaned, removed = B.clean_export(rows)
    good = [c for c in cleaned if c[3] is None]
    assert rows_of(Q.q_clean_raw_export(spark, folder)) == expect([c[0] for c in good])
    stats = Q.q_clean_stats(spark, folder).collect()[0]
    assert tuple(stats) == (removed, sum(c[1] for c in good), sum(c[2] for c in good),
                            sum(c[0][13] for c in good))


def test_raw_to_monthly_report(spark, case):
    folder, rows = case
    cleaned, _ = B.clean_export(rows)
    groups = Counter()
    sums: dict = {}
    for row, _, _, reason in cleaned:
        if reason is None and row[6] == "Debit" and row[13] == 0:
            key = (row[4].strftime("%Y-%m"), row[7])
            groups[key] += 1
            if row[8] is not None:
                sums[key] = sums.get(key, 0) + row[8]
    expected = [(m, c, n, sums.get((m, c))) for (m, c), n in groups.items()]
    assert rows_of(Q.q_raw_to_monthly_report(spark, folder)) == expect(expected)


def test_clean_transactions_sql(spark, case):
    folder, rows = case
    medians = B.sql_medians(rows)
    assert rows_of(Q.q_clean_transactions_sql(spark, folder)) == expect(
        [B.sql_row(r, medians) for r in rows])


def test_sql_clean_load(spark, case):
    folder, rows = case
    posted = B.read_rows(os.path.join(folder, "txn_posted.parquet"))
    medians = B.sql_medians(rows)
    existing = {p["transaction_id"] for p in posted}
    best: dict = {}
    for r in rows:
        if B.blank(r["transaction_id"]):
            continue
        row = B.sql_row(r, medians)
        if row[4] is None:
            continue
        order = (r["received_at"], r["source_file"], *[(x is not None, x or "") for x in
                                                       (r[c] for c in B.EXPORT)])
        key = row[0]
        if key not in best or order < best[key][0]:
            best[key] = (order, row)
    expected = [tuple(p.values()) for p in posted] + [
        row for key, (_, row) in best.items() if key not in existing]
    assert rows_of(Q.q_sql_clean_load(spark, folder)) == expect(expected)


def test_correction_history(spark, case):
    folder, rows = case
    versions: dict = {}
    for r in rows:
        if B.blank(r["transaction_id"]):
            continue
        key = (r["transaction_id"].strip(), B.parse_amount(r["amount"])[0],
               B.canon(r["status"], B.STATUS, "Unknown"))
        v = versions.setdefault(key, [0, r["received_at"], r["received_at"]])
        v[0] += 1
        v[1] = min(v[1], r["received_at"])
        v[2] = max(v[2], r["received_at"])
    per_id = Counter(k[0] for k in versions)
    expected = [k + tuple(v) for k, v in versions.items() if per_id[k[0]] > 1]
    got = Q.q_correction_history(spark, folder)
    assert got.columns == ["transaction_id", "amount", "status", "copies", "first_received",
                           "last_received"]
    assert rows_of(got) == expect(expected)
