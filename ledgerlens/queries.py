"""Named queries: one ``(spark, data_dir)`` callable per report or job.

``data_dir`` is a folder holding the bank tables as parquet
(``branches``, ``customers``, ``txn_posted``, ``txn_raw``).  Each callable
reads the tables it needs with their declared schemas and returns a
DataFrame; jobs that write (cleaning, loading, exporting, streaming) write
below the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import analyses, cleaning, customers, quality, reports, sketches
from ledgerlens.operators import ledger, synthetic, views, windows
from ledgerlens.operators import payments, reconciliation, restatements, segments, statements, suggestions
from ledgerlens.plans import clean_export, corrections, indexed, publish, reporting, round_trip, warehouse
from ledgerlens.session import run_dir
from ledgerlens.sources.tables import read_table


def _posted(spark, data_dir):
    return read_table(spark, data_dir, "txn_posted")


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "txn_raw")


def _booked(spark, data_dir):
    return read_table(spark, data_dir, "core_ledger")


def _dims(spark, data_dir):
    return read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "branches")


# ------------------------------------------------------------- cleaning

def q_clean_dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_dedup_exact(_raw(spark, data_dir))


def q_clean_text(spark, data_dir):
    return cleaning.clean_text(_raw(spark, data_dir))


def q_clean_customer_name(spark, data_dir):
    return cleaning.clean_customer_name(_raw(spark, data_dir))


def q_clean_account_type(spark, data_dir):
    return cleaning.clean_account_type(_raw(spark, data_dir))


def q_clean_category(spark, data_dir):
    return cleaning.clean_category(_raw(spark, data_dir))


def q_clean_city(spark, data_dir):
    return cleaning.clean_city(_raw(spark, data_dir))


def q_clean_payment_mode(spark, data_dir):
    return cleaning.clean_payment_mode(_raw(spark, data_dir))


def q_clean_status(spark, data_dir):
    return cleaning.clean_status(_raw(spark, data_dir))


def q_clean_dates(spark, data_dir):
    return cleaning.clean_dates(_raw(spark, data_dir))


def q_clean_amounts(spark, data_dir):
    return cleaning.clean_amounts(_raw(spark, data_dir))


def q_category_median(spark, data_dir):
    return cleaning.category_median(_raw(spark, data_dir))


def q_clean_impute_amount(spark, data_dir):
    return cleaning.clean_impute_amount(_raw(spark, data_dir))


def q_clean_balance_sign(spark, data_dir):
    return cleaning.clean_balance_sign(_raw(spark, data_dir))


def q_flag_outliers(spark, data_dir):
    return cleaning.flag_outliers(_raw(spark, data_dir))


def q_split_column(spark, data_dir):
    return cleaning.split_column(_raw(spark, data_dir))


def q_clean_transactions_sql(spark, data_dir):
    return cleaning.clean_transactions_sql(_raw(spark, data_dir))


def q_clean_stats(spark, data_dir):
    return cleaning.clean_stats(_raw(spark, data_dir))


# ------------------------------------------------------------- quality

def q_dq_missing_values(spark, data_dir):
    return quality.dq_missing_values(_raw(spark, data_dir))


def q_dq_duplicate_rows(spark, data_dir):
    return quality.dq_duplicate_rows(_raw(spark, data_dir))


def q_dq_date_formats(spark, data_dir):
    return quality.dq_date_formats(_raw(spark, data_dir))


def q_dq_text_amounts(spark, data_dir):
    return quality.dq_text_amounts(_raw(spark, data_dir))


def q_dq_outlier_amounts(spark, data_dir):
    return quality.dq_outlier_amounts(_raw(spark, data_dir))


def q_dq_primary_keys(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    return quality.dq_primary_keys(br, cust, _posted(spark, data_dir), _raw(spark, data_dir))


def q_dq_foreign_keys(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    return quality.dq_foreign_keys(br, cust, _posted(spark, data_dir), _raw(spark, data_dir))


def q_dq_column_constraints(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    return quality.dq_column_constraints(br, cust, _posted(spark, data_dir))


def q_dq_allowed_values(spark, data_dir):
    return quality.dq_allowed_values(_posted(spark, data_dir))


def q_load_row_counts(spark, data_dir):
    return quality.load_row_counts({name: read_table(spark, data_dir, name) for name in
                                    ["branches", "customers", "txn_posted", "txn_raw"]})


# ------------------------------------------------------------- reports

def q_monthly_spend_by_category(spark, data_dir):
    return reports.monthly_spend_by_category(_posted(spark, data_dir))


def q_customer_cash_flow(spark, data_dir):
    return reports.customer_cash_flow(_posted(spark, data_dir))


def q_pivot_spend_by_category(spark, data_dir):
    return reports.pivot_spend_by_category(_posted(spark, data_dir))


def q_pivot_monthly_trend(spark, data_dir):
    return reports.pivot_monthly_trend(_posted(spark, data_dir))


def q_pivot_city_volume(spark, data_dir):
    return reports.pivot_city_volume(_posted(spark, data_dir))


def q_pivot_status_counts(spark, data_dir):
    return reports.pivot_status_counts(_posted(spark, data_dir))


def q_sum_ifs(spark, data_dir):
    return reports.groceries_since(_posted(spark, data_dir))


def q_count_ifs(spark, data_dir):
    return reports.failed_groceries(_posted(spark, data_dir))


def q_kpi_measures(spark, data_dir):
    return reports.kpi_by_month_city(_posted(spark, data_dir))


def q_spend_by_city(spark, data_dir):
    return reports.spend_by_city(_posted(spark, data_dir))


def q_failure_rate_by_payment_mode(spark, data_dir):
    return reports.failure_rate_by_payment_mode(_posted(spark, data_dir))


def q_outlier_impact(spark, data_dir):
    return reports.outlier_impact(_posted(spark, data_dir))


def q_weekday_weekend_spend(spark, data_dir):
    return reports.weekday_weekend_spend(_posted(spark, data_dir))


def q_status_share(spark, data_dir):
    return windows.status_share(_posted(spark, data_dir))


def q_running_balance(spark, data_dir):
    return windows.running_balance(_posted(spark, data_dir))


def q_customer_spend_rank(spark, data_dir):
    return windows.customer_spend_rank(_posted(spark, data_dir))


def q_mom_growth(spark, data_dir):
    return windows.mom_growth(_posted(spark, data_dir))


def q_mom_growth_calendar(spark, data_dir):
    return windows.mom_growth_calendar(_posted(spark, data_dir))


# ------------------------------------------------------------- joins, views

def q_branch_volume(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    return customers.branch_volume(_posted(spark, data_dir), cust, br)


def q_top_customers_enriched(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    return customers.top_customers_enriched(_posted(spark, data_dir), cust, br)


def q_customer_txn_counts(spark, data_dir):
    cust, _ = _dims(spark, data_dir)
    return customers.customer_txn_counts(cust, _posted(spark, data_dir))


def q_customers_without_transactions(spark, data_dir):
    cust, _ = _dims(spark, data_dir)
    return customers.customers_without_transactions(cust, _posted(spark, data_dir))


def q_branch_failure_rate(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    return customers.branch_failure_rate(_posted(spark, data_dir), cust, br)


def q_correction_history(spark, data_dir):
    return cleaning.correction_history(_raw(spark, data_dir))


def q_lookup_customer(spark, data_dir):
    cust, _ = _dims(spark, data_dir)
    return customers.lookup_customer(_raw(spark, data_dir), cust)


#: Dashboard slicers used by the sliced transaction listing.
SLICER_MONTHS = ["2024-01", "2024-02"]
SLICER_BRANCH_CITIES = ["Kelmora", "Ombrel"]


def q_slice_transactions(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    return customers.slice_transactions(_posted(spark, data_dir), cust, br,
                                        SLICER_MONTHS, SLICER_BRANCH_CITIES)


def q_v_monthly_summary(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    return views.v_monthly_summary(_posted(spark, data_dir), cust, br)


def q_monthly_summary_top(spark, data_dir):
    return views.monthly_summary_top(q_v_monthly_summary(spark, data_dir))


def q_v_customer_spend(spark, data_dir):
    cust, _ = _dims(spark, data_dir)
    return views.v_customer_spend(cust, _posted(spark, data_dir))


def q_customer_spend_top(spark, data_dir):
    return views.customer_spend_top(q_v_customer_spend(spark, data_dir))


# ------------------------------------------------------------- analyses

def q_top_category_share(spark, data_dir):
    return analyses.top_category_share(_posted(spark, data_dir))


def q_spend_seasonality(spark, data_dir):
    return analyses.spend_seasonality(_posted(spark, data_dir))


def q_top_customer_traits(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    return analyses.top_customer_traits(_posted(spark, data_dir), cust, br)


def q_calendar_table(spark, data_dir):
    return analyses.calendar_table(_posted(spark, data_dir))


def q_customer_profile_report(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    return analyses.customer_profile_report(cust, _posted(spark, data_dir), br)


def q_spend_forecast(spark, data_dir):
    return analyses.spend_forecast(_posted(spark, data_dir))


def q_approx_category_median(spark, data_dir):
    return sketches.approx_category_median(_raw(spark, data_dir))


def q_approx_distinct_customers_monthly(spark, data_dir):
    return sketches.approx_distinct_customers_monthly(_posted(spark, data_dir))


def q_approx_amount_percentiles(spark, data_dir):
    return sketches.approx_amount_percentiles(_posted(spark, data_dir))


# ------------------------------------------------------------- ledger, test data

def q_ledger_replay(spark, data_dir):
    cust, _ = _dims(spark, data_dir)
    return ledger.ledger_replay(_posted(spark, data_dir), cust)


def q_ledger_balance_drift(spark, data_dir):
    cust, _ = _dims(spark, data_dir)
    return ledger.ledger_balance_drift(_posted(spark, data_dir), cust)


def q_quarantine_report(spark, data_dir):
    return quality.quarantine_report(_raw(spark, data_dir))


def q_assign_transaction_ids(spark, data_dir):
    return ledger.assign_transaction_ids(_posted(spark, data_dir))


def q_inject_outliers(spark, data_dir):
    return synthetic.inject_outliers(_posted(spark, data_dir))


def q_inject_duplicates(spark, data_dir):
    return synthetic.inject_duplicates(_raw(spark, data_dir))


def q_corrupt_labels(spark, data_dir):
    return synthetic.corrupt_labels(_posted(spark, data_dir))


def q_corrupt_values(spark, data_dir):
    return synthetic.corrupt_values(_posted(spark, data_dir))


# ------------------------------------------------------------- writing jobs
# Jobs write below a fresh folder inside the session's shared checkpoint
# folder (see ``ledgerlens.session.run_dir``) and return what they wrote.

def q_clean_raw_export(spark, data_dir):
    return clean_export.clean_raw_export(_raw(spark, data_dir),
                                         run_dir(spark, "clean_raw_export"))["transactions"]


def q_raw_to_monthly_report(spark, data_dir):
    return clean_export.raw_to_monthly_report(_raw(spark, data_dir))


def q_sql_clean_load(spark, data_dir):
    out = run_dir(spark, "sql_clean_load")
    warehouse_df, _ = warehouse.sql_clean_load(_raw(spark, data_dir), _posted(spark, data_dir),
                                               f"{out}/warehouse", f"{out}/load_report")
    return warehouse_df


def q_load_reference_tables(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    report, _ = warehouse.load_reference_tables(br, cust, run_dir(spark, "load_reference_tables"))
    return report


def q_profile_raw_export(spark, data_dir):
    return reporting.profile_raw_export(_raw(spark, data_dir), run_dir(spark, "profile_raw_export"))


def q_dashboard_refresh(spark, data_dir):
    cust, _ = _dims(spark, data_dir)
    return reporting.dashboard_refresh(_posted(spark, data_dir), cust,
                                       run_dir(spark, "dashboard_refresh"))


def q_export_clean_csv(spark, data_dir):
    return publish.export_clean_csv(_posted(spark, data_dir),
                                    run_dir(spark, "export_clean_csv") + "/csv")


def q_publish_tables(spark, data_dir):
    return publish.publish_tables(_posted(spark, data_dir),
                                  run_dir(spark, "publish_tables") + "/transactions")


def q_ingest_raw_files(spark, data_dir):
    return publish.ingest_raw_files(_raw(spark, data_dir),
                                    run_dir(spark, "ingest_raw_files") + "/staging")


def q_merge_export_corrections(spark, data_dir):
    out = run_dir(spark, "merge_export_corrections")
    warehouse.write_warehouse(_posted(spark, data_dir), f"{out}/warehouse")
    corrections.merge_export_corrections(_raw(spark, data_dir), f"{out}/warehouse", f"{out}/journal")
    return warehouse.read_warehouse(spark, f"{out}/warehouse")


def q_update_monthly_summary(spark, data_dir):
    cust, br = _dims(spark, data_dir)
    out = run_dir(spark, "update_monthly_summary")
    warehouse.write_warehouse(_posted(spark, data_dir), f"{out}/warehouse")
    corrections.start_summary(f"{out}/warehouse", f"{out}/journal", cust, br)
    corrections.merge_export_corrections(_raw(spark, data_dir), f"{out}/warehouse", f"{out}/journal")
    return corrections.update_monthly_summary(cust, br, f"{out}/journal")


def q_cleaning_round_trip(spark, data_dir):
    return round_trip.cleaning_round_trip(_posted(spark, data_dir), run_dir(spark, "cleaning_round_trip"))


def q_publish_indexed_transactions(spark, data_dir):
    return indexed.publish_indexed_transactions(_posted(spark, data_dir), run_dir(spark, "indexed") + "/transactions")


def q_customer_segments(spark, data_dir):
    """The segments; their profiles are written beside them."""
    out = run_dir(spark, "customer_segments")
    found = segments.customer_segments(_posted(spark, data_dir))
    found.write.parquet(f"{out}/customers")
    found = spark.read.schema(found.schema).parquet(f"{out}/customers")
    segments.segment_profiles(found, _posted(spark, data_dir)).write.parquet(f"{out}/segments")
    return found.drop("profile")


def q_payment_after_failure(spark, data_dir):
    """The failed payments; totals per payment mode are written beside them."""
    out = run_dir(spark, "payment_after_failure")
    found = payments.payment_after_failure(_posted(spark, data_dir))
    found.write.parquet(f"{out}/failures")
    found = spark.read.schema(found.schema).parquet(f"{out}/failures")
    payments.failures_paid_later(found).write.parquet(f"{out}/payment_modes")
    return found


# ------------------------------------------------------------- streaming
# The raw table stands for the landing folder: one file, or a folder of part files.

def _landing_files(data_dir: str) -> str:
    """A pattern for ``txn_raw.parquet``; streams read a single file only by pattern."""
    return f"{data_dir}/txn_raw.parque[t]"


def q_account_floor_breaches(spark, data_dir):
    return ledger.account_floor_breaches(_booked(spark, data_dir), read_table(spark, data_dir, "customers"))


# ------------------------------------------------------------- accounts and payments

def q_reconcile_core_ledger(spark, data_dir):
    return reconciliation.reconcile_core_ledger(_posted(spark, data_dir), _booked(spark, data_dir))


def q_ledger_break_totals(spark, data_dir):
    return reconciliation.break_totals(q_reconcile_core_ledger(spark, data_dir))


def q_monthly_account_statements(spark, data_dir):
    return statements.monthly_account_statements(read_table(spark, data_dir, "customers"), _posted(spark, data_dir))


def q_average_daily_balances(spark, data_dir):
    return statements.average_daily_balances(_booked(spark, data_dir))


def q_payment_failure_alerts(spark, data_dir):
    return payments.payment_failure_alerts(_posted(spark, data_dir))


def q_monthly_report_restatements(spark, data_dir):
    return restatements.monthly_report_restatements(_raw(spark, data_dir))


def q_suggest_label_aliases(spark, data_dir):
    return suggestions.suggest_label_aliases(_raw(spark, data_dir), read_table(spark, data_dir, "branches"))


def q_suggest_categories(spark, data_dir):
    return suggestions.suggest_categories(_posted(spark, data_dir))
