"""Declared-constraint checks against a brute-force count, and empty input."""

from __future__ import annotations

import os

import pytest

from ledgerlens import queries as Q
from ledgerlens.operators import quality
from ledgerlens.schemas import COLUMN_RULES
from tests import brute as B
from tests.conftest import normalise, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_constraints(spark, scale):
    expected = []
    for table, rules in COLUMN_RULES.items():
        rows = B.read_rows(os.path.join(scale_dir(scale), f"{table}.parquet"))
        for column, width, not_null in rules:
            if not_null:
                expected.append((table, column, "not_null", sum(r[column] is None for r in rows)))
            if width is not None:
                expected.append((table, column, "width",
                                 sum(r[column] is not None and len(r[column]) > width for r in rows)))
        if table == "customers":
            expected.append((table, "age", "range",
                             sum(r["age"] is not None and not 0 <= r["age"] <= 255 for r in rows)))
    got = Q.q_dq_column_constraints(spark, scale_dir(scale))
    assert normalise([tuple(r) for r in got.collect()]) == normalise(expected)


def test_checks_on_empty_input_give_zeros(spark):
    raw = Q._raw(spark, scale_dir("sf0.001")).limit(0)
    assert tuple(quality.dq_missing_values(raw).first()) == (0, 0, 0, 0)
    assert tuple(quality.dq_date_formats(raw).first()) == (0, 0, 0, 0, 0)
    assert quality.dq_duplicate_rows(raw).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_report(spark, scale):
    rows = B.read_rows(os.path.join(scale_dir(scale), "txn_raw.parquet"))
    groups: dict = {}
    for r in rows:
        _, amount_bad = B.parse_amount(r["amount"])
        if B.parse_date(r["transaction_date"]) is None:
            reason, text = "transaction_date", r["transaction_date"]
        elif amount_bad:
            reason, text = "amount", r["amount"]
        elif B.parse_decimal(r["balance_after_transaction"]) is None:
            reason, text = "balance_after_transaction", r["balance_after_transaction"]
        else:
            continue
        g = groups.setdefault((r["source_file"], reason), [0, None])
        g[0] += 1
        if text is not None and (g[1] is None or text < g[1]):
            g[1] = text
    expected = [k + (v[0], v[1]) for k, v in groups.items()]
    got = Q.q_quarantine_report(spark, scale_dir(scale))
    assert normalise([tuple(r) for r in got.collect()]) == normalise(expected)
