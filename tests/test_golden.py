"""A hand-worked 12-row export through the cleaner and the reports.

All rows, names and ids are made up for the test.  T06 separates the median
rules (200 is right; 100 is the lower median, 150 an average, 300 the median
after de-duplication); T09 takes the overall median; T10 sits exactly on the
outlier threshold; March has no spend, so calendar growth for April is null.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import cleaning, customers, quality, reports, views, windows

RAW = [
    ("T01", "U1", "asha  rao", "SAV", "2024-01-02", "09:00:00", "Credit", "Salary", "₹50,000.00", "51000.00", "Hydrabad", "net banking", "success"),
    ("T02", "U1", "Asha Rao", "saving", "05/01/2024", "10:00:00", "Debit", " Groceries ", "100.00", "50900.00", "HYDERABAD", "upi", "Success"),
    ("T02", "U1", "Asha Rao", "saving", "05/01/2024", "10:00:00", "Debit", " Groceries ", "100.00", "50900.00", "HYDERABAD", "upi", "Success"),
    ("T02", "U1", "Asha Rao", "saving", "05/01/2024", "10:00:00", "Debit", " Groceries ", "100.00", "50900.00", "HYDERABAD", "upi", "Success"),
    ("T03", "U1", "Asha Rao", "Savings", "02-03-2024", "11:00:00", "Debit", "GROCERIES", "200.00", "50700.00", "Hyderabad", "Card", "Success"),
    ("T04", "U1", "Asha Rao", "Savings", "03-Feb-2024", "11:00:00", "Debit", "groceries", "300.00", "50400.00", "Hyderabad", "CASH", "Success"),
    ("T05", "U2", "DEV NAIR", "CC", "2024-02-10", "12:00:00", "Debit", "Grocries", "400.00", "-600.00", "cochin", None, "Success"),
    ("T06", "U2", "Dev Nair", "credit", "2024-04-01", "08:00:00", "Debit", "Groceries", None, "600.00", "Kochi", "UPI", "FAILED"),
    ("T07", "U3", "Mira Sen", "CUR", "2024-04-05", "13:00:00", "Transfer", "transfer", "1,500.00", "-500.00", "Bangalore", "netbanking", "Success"),
    ("T08", "U3", "Mira Sen", "Current", "2024-04-06", "14:00:00", "Debit", "Travl", "99999999.00", "70000.00", "Bengluru", "Card", "Success"),
    ("T09", "U3", "Mira Sen", "current", "2024-04-07", "15:00:00", "Debit", None, None, "-500.00", "Bengaluru", "Cheque", "Pending"),
    ("T10", "U3", "Mira Sen", "Current", "2024-04-08", "16:00:00", "Credit", "refund", "1000000.00", "999500.00", "Bengaluru", "UPI", "Success"),
]

EXPECTED = {
    "T01": ("U1", "Asha Rao", "Savings", "2024-01-02", "Credit", "Salary", "50000.00", "51000.00", "Hyderabad", "Net Banking", "Success", 0),
    "T02": ("U1", "Asha Rao", "Savings", "2024-01-05", "Debit", "Groceries", "100.00", "50900.00", "Hyderabad", "UPI", "Success", 0),
    "T03": ("U1", "Asha Rao", "Savings", "2024-02-03", "Debit", "Groceries", "200.00", "50700.00", "Hyderabad", "Card", "Success", 0),
    "T04": ("U1", "Asha Rao", "Savings", "2024-02-03", "Debit", "Groceries", "300.00", "50400.00", "Hyderabad", "Cash", "Success", 0),
    "T05": ("U2", "Dev Nair", "Credit Card", "2024-02-10", "Debit", "Groceries", "400.00", "600.00", "Kochi", "Unknown", "Success", 0),
    "T06": ("U2", "Dev Nair", "Credit Card", "2024-04-01", "Debit", "Groceries", "200.00", "600.00", "Kochi", "UPI", "Failed", 0),
    "T07": ("U3", "Mira Sen", "Current", "2024-04-05", "Transfer", "Personal Transfer", "1500.00", "-500.00", "Bengaluru", "Net Banking", "Success", 0),
    "T08": ("U3", "Mira Sen", "Current", "2024-04-06", "Debit", "Travel", "99999999.00", "70000.00", "Bengaluru", "Card", "Success", 1),
    "T09": ("U3", "Mira Sen", "Current", "2024-04-07", "Debit", "Uncategorized", "400.00", "-500.00", "Bengaluru", "Cheque", "Pending", 0),
    "T10": ("U3", "Mira Sen", "Current", "2024-04-08", "Credit", "Refund", "1000000.00", "999500.00", "Bengaluru", "UPI", "Success", 0),
}

RAW_SCHEMA = ", ".join(f"{c} string" for c in cleaning.EXPORT_COLUMNS) + \
    ", source_file string, received_at timestamp_ntz"


@pytest.fixture(scope="module")
def raw(spark):
    landed = [r + ("txn_export_made_up.csv", dt.datetime(2024, 5, 1)) for r in RAW]
    return spark.createDataFrame(landed, RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_transactions(raw).where("quarantine_reason IS NULL").drop(
        "copies", "amount_imputed", "balance_fixed", "quarantine_reason", "rejected_text").cache()


@pytest.fixture(scope="module")
def dims(spark):
    cust = spark.createDataFrame([
        ("U1", "Asha Rao", 30, "F", "Hyderabad", "B1", "Savings", Decimal("1000.00")),
        ("U2", "Dev Nair", 41, "M", "Kochi", "B2", "Credit Card", Decimal("0.00")),
        ("U3", "Mira Sen", 35, "F", "Bengaluru", "B3", "Current", Decimal("500.00")),
        ("U4", "Noor Ali", 52, "M", "Delhi", "B4", "Savings", Decimal("800.00")),
    ], "customer_id string, customer_name string, age smallint, gender string, city string, "
       "branch_code string, account_type string, opening_balance decimal(12,2)")
    br = spark.createDataFrame([
        ("B1", "Hyderabad Main", "Hyderabad", "South"), ("B2", "Kochi Main", "Kochi", "South"),
        ("B3", "Bengaluru Main", "Bengaluru", "South"), ("B4", "Delhi Main", "Delhi", "North"),
    ], "branch_code string, branch_name string, city string, region string")
    return cust, br


def as_text(v):
    return None if v is None else (v.isoformat() if isinstance(v, dt.date) else str(v))


def test_cleaned_rows(clean):
    got = {r["transaction_id"]: tuple(as_text(r[c]) if c != "is_outlier" else r[c] for c in
                                      ["customer_id", "customer_name", "account_type", "transaction_date",
                                       "transaction_type", "category", "amount",
                                       "balance_after_transaction", "city", "payment_mode", "status",
                                       "is_outlier"])
           for r in clean.collect()}
    assert got == EXPECTED


def test_quality_checks(raw):
    assert tuple(quality.dq_missing_values(raw).first()) == (1, 1, 2, 12)
    assert [(r[0], r[-1]) for r in quality.dq_duplicate_rows(raw).collect()] == [("T02", 3)]
    assert tuple(quality.dq_date_formats(raw).first()) == (7, 3, 1, 1, 12)
    assert sorted(r[0] for r in quality.dq_text_amounts(raw).collect()) == ["T01", "T07"]
    assert [r[0] for r in quality.dq_outlier_amounts(raw).collect()] == ["T08"]
    assert tuple(cleaning.clean_stats(raw).first()) == (2, 2, 1, 1)


def test_sql_rules(raw):
    rows = {r["transaction_id"]: r for r in cleaning.clean_transactions_sql(raw).collect()}
    assert rows["T06"]["amount"] == Decimal("100.00")
    assert rows["T09"]["amount"] is None
    assert rows["T02"]["payment_mode"] == "Upi"
    assert rows["T05"]["city"] == "Cochin"


def test_reports(clean, dims):
    cust, br = dims
    monthly = {(r[0], r[1]): (r[2], r[3]) for r in reports.monthly_spend_by_category(clean).collect()}
    assert monthly == {("2024-01", "Groceries"): (1, Decimal("100.00")),
                       ("2024-02", "Groceries"): (3, Decimal("900.00")),
                       ("2024-04", "Groceries"): (1, Decimal("200.00")),
                       ("2024-04", "Uncategorized"): (1, Decimal("400.00"))}
    flow = {r[0]: tuple(r[2:]) for r in reports.customer_cash_flow(clean).collect()}
    assert flow == {"U3": (2, Decimal("1000000.00"), Decimal("0.00"), Decimal("998500.00")),
                    "U1": (4, Decimal("50000.00"), Decimal("600.00"), Decimal("49400.00")),
                    "U2": (1, Decimal("0.00"), Decimal("400.00"), Decimal("-400.00"))}
    volume = {r[0]: (r[3], r[4]) for r in customers.branch_volume(clean, cust, br).collect()}
    assert volume == {"B1": (4, Decimal("50600.00")), "B3": (3, Decimal("1001900.00")),
                      "B2": (2, Decimal("600.00"))}
    share = {r[0]: r[2] for r in windows.status_share(clean).collect()}
    assert share == {"Success": Decimal("80.00"), "Failed": Decimal("10.00"), "Pending": Decimal("10.00")}


def test_windows(clean, dims):
    cust, _ = dims
    running = {r[0]: r[5] for r in windows.running_balance(clean).collect()}
    assert [running[t] for t in ["T01", "T02", "T03", "T04"]] == [
        Decimal("50000.00"), Decimal("49900.00"), Decimal("49400.00"), Decimal("49400.00")]
    assert running["T05"] == Decimal("-400.00")
    assert (running["T07"], running["T10"]) == (Decimal("-1500.00"), Decimal("998500.00"))
    ranks = {r[0]: (r[2], r[3]) for r in windows.customer_spend_rank(clean).collect()}
    assert ranks == {"U1": (Decimal("600.00"), 1), "U2": (Decimal("600.00"), 1),
                     "U3": (Decimal("400.00"), 2)}
    growth = {r[0]: r[3] for r in windows.mom_growth(clean).collect()}
    assert growth == {"2024-01": None, "2024-02": Decimal("800.00"), "2024-04": Decimal("-33.33")}
    calendar = {r[0]: r[3] for r in windows.mom_growth_calendar(clean).collect()}
    assert calendar == {"2024-01": None, "2024-02": 8.0, "2024-04": None}
    counts = {r[0]: r[2] for r in customers.customer_txn_counts(cust, clean).collect()}
    assert counts == {"U1": 4, "U3": 4, "U2": 2, "U4": 0}
    spend = {r[0]: (r[6], r[7], r[8]) for r in views.v_customer_spend(cust, clean, register=False).collect()}
    assert spend == {"U1": (Decimal("600.00"), Decimal("200.00"), 3),
                     "U2": (Decimal("600.00"), Decimal("300.00"), 2),
                     "U3": (Decimal("400.00"), Decimal("400.00"), 1), "U4": (None, None, 0)}


def test_slicers_grains_and_limits(clean):
    from pyspark.sql import functions as F
    april = F.date_format("transaction_date", "yyyy-MM") == "2024-04"
    by_category = {r[0]: r[2] for r in reports.pivot_spend_by_category(clean, april).collect()}
    assert by_category == {"Groceries": 1, "Personal Transfer": 1, "Travel": 1, "Uncategorized": 1,
                           "Refund": 1}
    by_city = {(r[0], r[1]): r[4] for r in windows.mom_growth_calendar(clean, by=["city"]).collect()}
    assert by_city[("Hyderabad", "2024-02")] == 4.0 and by_city[("Kochi", "2024-02")] is None
    top = reports.customer_cash_flow(clean, n=1).collect()
    assert [r[0] for r in top] == ["U3"]
    assert [r[0] for r in windows.customer_spend_rank(clean, n=2).collect()] == ["U1", "U2"]
    assert reports.kpi_measures(clean, filters=april).first()["total_transactions"] == 5
