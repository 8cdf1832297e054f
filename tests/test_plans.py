"""Plan checks: Python runs only in the ledger replay, and report filters and
column selections reach the parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlens import queries as Q
from tests.conftest import scale_dir

PURE = [
    "q_clean_text", "q_clean_customer_name", "q_clean_category", "q_clean_dates", "q_clean_amounts",
    "q_clean_dedup_exact", "q_monthly_spend_by_category", "q_customer_cash_flow", "q_kpi_measures",
    "q_running_balance", "q_mom_growth", "q_branch_volume", "q_v_monthly_summary",
    "q_v_customer_spend", "q_top_customer_traits", "q_dq_missing_values", "q_dq_foreign_keys",
    "q_lookup_customer", "q_outlier_impact", "q_calendar_table", "q_split_column",
    "q_corrupt_values", "q_inject_duplicates", "q_quarantine_report",
]
PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_plan(spark, name):
    plan = plan_of(getattr(Q, name)(spark, scale_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_ledger_replay_uses_arrow_batches(spark):
    plan = plan_of(Q.q_ledger_replay(spark, scale_dir("sf0.01")))
    assert "MapInPandas" in plan


def test_spend_filters_reach_the_scan(spark):
    plan = plan_of(Q.q_monthly_spend_by_category(spark, scale_dir("sf0.01")))
    assert "EqualTo(transaction_type,Debit)" in plan and "EqualTo(is_outlier,0)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "customer_name" not in read_schema and "balance_after_transaction" not in read_schema


def test_month_slicer_prunes_at_the_scan(spark):
    plan = plan_of(Q.q_slice_transactions(spark, scale_dir("sf0.01")))
    assert "GreaterThanOrEqual(transaction_date,2024-01-01)" in plan
