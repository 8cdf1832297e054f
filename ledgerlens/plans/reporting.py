"""Report-producing jobs: the raw-export profile and the dashboard refresh.

Each job writes its report tables below a folder it is given (replacing
earlier runs) and returns the headline table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.operators import quality, reports, views


def profile_raw_export(raw: DataFrame, out_dir: str) -> DataFrame:
    """Profile the raw export and return the check counts.

    Writes the duplicate groups (``duplicate_rows/``), the rows listed by the
    text-amount and outlier checks (``flagged_rows/``, partitioned by check)
    and the counts (``profile/``).  The raw export is read three times: once
    per written list and once for all per-row counts; the duplicate-group
    count is read from the written list.
    """
    spark = raw.sparkSession
    quality.dq_duplicate_rows(raw).write.mode("overwrite").parquet(f"{out_dir}/duplicate_rows")
    (quality.flagged_amount_rows(raw).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("check")
     .parquet(f"{out_dir}/flagged_rows"))
    groups = spark.read.parquet(f"{out_dir}/duplicate_rows")
    quality.profile_counts(raw, duplicate_groups=groups).write.mode("overwrite").parquet(
        f"{out_dir}/profile")
    return spark.read.parquet(f"{out_dir}/profile")


def dashboard_refresh(tx: DataFrame, customers: DataFrame, out_dir: str) -> DataFrame:
    """Refresh the dashboard tables and return the headline card row.

    Writes spend by category, the monthly trend, spend by city without
    outliers and the top ten customers.  All but the last come from one monthly
    summary, which is written too, so the transactions are read twice.  The headline sums Debit amounts of
    any status (outliers included) over all rows.
    """
    spark = tx.sparkSession
    reports.monthly_summary_rows(tx).write.mode("overwrite").parquet(f"{out_dir}/monthly_summary")
    summary = spark.read.parquet(f"{out_dir}/monthly_summary")
    outputs = {
        "spend_by_category": reports.pivot_spend_by_category(summary, rows="transactions"),
        "monthly_trend": reports.pivot_monthly_trend(summary, rows="transactions"),
        "spend_by_city": reports.spend_by_city(summary, rows="transactions"),
        "top_customers": views.customer_spend_top(views.v_customer_spend(customers, tx, register=False)),
        "headline": reports.kpi_measures(summary, rows="transactions"),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/headline")
