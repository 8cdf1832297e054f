"""Each query against an independent DuckDB statement of its result, on the
sf0.01 tables and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from ledgerlens import queries as Q
from ledgerlens.operators import (analyses, customers, ledger, payments, quality, reconciliation, reports,
                                  statements, views, windows)
from tests.conftest import assert_same, duck, spark_rows

CASES = {
    "monthly_spend_by_category": (Q.q_monthly_spend_by_category, reports.MONTHLY_SPEND_BY_CATEGORY_SQL),
    "customer_cash_flow": (Q.q_customer_cash_flow, reports.CUSTOMER_CASH_FLOW_SQL),
    "pivot_spend_by_category": (Q.q_pivot_spend_by_category, reports.PIVOT_SPEND_BY_CATEGORY_SQL),
    "pivot_monthly_trend": (Q.q_pivot_monthly_trend, reports.PIVOT_MONTHLY_TREND_SQL),
    "pivot_city_volume": (Q.q_pivot_city_volume, reports.PIVOT_CITY_VOLUME_SQL),
    "pivot_status_counts": (Q.q_pivot_status_counts, reports.PIVOT_STATUS_COUNTS_SQL),
    "sum_ifs": (Q.q_sum_ifs, reports.SUM_IFS_SQL),
    "count_ifs": (Q.q_count_ifs, reports.COUNT_IFS_SQL),
    "kpi_measures": (Q.q_kpi_measures, reports.KPI_MEASURES_SQL),
    "spend_by_city": (Q.q_spend_by_city, reports.SPEND_BY_CITY_SQL),
    "failure_rate_by_payment_mode": (Q.q_failure_rate_by_payment_mode,
                                     reports.FAILURE_RATE_BY_PAYMENT_MODE_SQL),
    "outlier_impact": (Q.q_outlier_impact, reports.OUTLIER_IMPACT_SQL),
    "weekday_weekend_spend": (Q.q_weekday_weekend_spend, reports.WEEKDAY_WEEKEND_SPEND_SQL),
    "status_share": (Q.q_status_share, windows.STATUS_SHARE_SQL),
    "running_balance": (Q.q_running_balance, windows.RUNNING_BALANCE_SQL),
    "customer_spend_rank": (Q.q_customer_spend_rank, windows.CUSTOMER_SPEND_RANK_SQL),
    "mom_growth": (Q.q_mom_growth, windows.MOM_GROWTH_SQL),
    "mom_growth_calendar": (Q.q_mom_growth_calendar, windows.MOM_GROWTH_CALENDAR_SQL),
    "branch_volume": (Q.q_branch_volume, customers.BRANCH_VOLUME_SQL),
    "top_customers_enriched": (Q.q_top_customers_enriched, customers.TOP_CUSTOMERS_ENRICHED_SQL),
    "customer_txn_counts": (Q.q_customer_txn_counts, customers.CUSTOMER_TXN_COUNTS_SQL),
    "customers_without_transactions": (Q.q_customers_without_transactions,
                                       customers.CUSTOMERS_WITHOUT_TRANSACTIONS_SQL),
    "lookup_customer": (Q.q_lookup_customer, customers.LOOKUP_CUSTOMER_SQL),
    "branch_failure_rate": (Q.q_branch_failure_rate, customers.BRANCH_FAILURE_RATE_SQL),
    "slice_transactions": (Q.q_slice_transactions, customers.SLICE_TRANSACTIONS_SQL),
    "v_monthly_summary": (Q.q_v_monthly_summary, views.V_MONTHLY_SUMMARY_SQL),
    "monthly_summary_top": (Q.q_monthly_summary_top, views.MONTHLY_SUMMARY_TOP_SQL),
    "v_customer_spend": (Q.q_v_customer_spend, views.V_CUSTOMER_SPEND_SQL),
    "customer_spend_top": (Q.q_customer_spend_top, views.CUSTOMER_SPEND_TOP_SQL),
    "top_category_share": (Q.q_top_category_share, analyses.TOP_CATEGORY_SHARE_SQL),
    "spend_seasonality": (Q.q_spend_seasonality, analyses.SPEND_SEASONALITY_SQL),
    "top_customer_traits": (Q.q_top_customer_traits, analyses.TOP_CUSTOMER_TRAITS_SQL),
    "calendar_table": (Q.q_calendar_table, analyses.CALENDAR_TABLE_SQL),
    "customer_profile_report": (Q.q_customer_profile_report, analyses.CUSTOMER_PROFILE_REPORT_SQL),
    "dq_missing_values": (Q.q_dq_missing_values, quality.DQ_MISSING_VALUES_SQL),
    "dq_duplicate_rows": (Q.q_dq_duplicate_rows, quality.DQ_DUPLICATE_ROWS_SQL),
    "dq_date_formats": (Q.q_dq_date_formats, quality.DQ_DATE_FORMATS_SQL),
    "dq_text_amounts": (Q.q_dq_text_amounts, quality.DQ_TEXT_AMOUNTS_SQL),
    "dq_outlier_amounts": (Q.q_dq_outlier_amounts, quality.DQ_OUTLIER_AMOUNTS_SQL),
    "dq_primary_keys": (Q.q_dq_primary_keys, quality.DQ_PRIMARY_KEYS_SQL),
    "dq_foreign_keys": (Q.q_dq_foreign_keys, quality.DQ_FOREIGN_KEYS_SQL),
    "dq_allowed_values": (Q.q_dq_allowed_values, quality.DQ_ALLOWED_VALUES_SQL),
    "load_row_counts": (Q.q_load_row_counts, quality.LOAD_ROW_COUNTS_SQL),
    "assign_transaction_ids": (Q.q_assign_transaction_ids, ledger.ASSIGN_TRANSACTION_IDS_SQL),
    "ledger_replay": (Q.q_ledger_replay, ledger.LEDGER_REPLAY_SQL),
    "account_floor_breaches": (Q.q_account_floor_breaches, ledger.ACCOUNT_FLOOR_BREACHES_SQL),
    "reconcile_core_ledger": (Q.q_reconcile_core_ledger, reconciliation.RECONCILE_CORE_LEDGER_SQL),
    "ledger_break_totals": (Q.q_ledger_break_totals, reconciliation.BREAK_TOTALS_SQL),
    "monthly_account_statements": (Q.q_monthly_account_statements, statements.MONTHLY_ACCOUNT_STATEMENTS_SQL),
    "average_daily_balances": (Q.q_average_daily_balances, statements.AVERAGE_DAILY_BALANCES_SQL),
    "payment_failure_alerts": (Q.q_payment_failure_alerts, payments.PAYMENT_FAILURE_ALERTS_SQL),
    "payment_after_failure": (Q.q_payment_after_failure, payments.PAYMENT_AFTER_FAILURE_SQL),
    "ledger_balance_drift": (Q.q_ledger_balance_drift, ledger.LEDGER_BALANCE_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_sf001(spark, sf001, name):
    query, sql = CASES[name]
    assert_same(spark_rows(query(spark, sf001)), duck(sf001, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_odd(spark, odd, name):
    query, sql = CASES[name]
    assert_same(spark_rows(query(spark, odd)), duck(odd, sql))
