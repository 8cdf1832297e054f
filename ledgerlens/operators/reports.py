"""Aggregate reports over the typed transactions table.

All reports are hash aggregations: Spark computes partial aggregates before
the shuffle, so a hot key (one business account carries a tenth of the rows)
costs one partial row per task, not a skewed partition.  Filters are plain
column predicates that reach the parquet scan.

The ``*_SQL`` constants state what each report returns as DuckDB SQL over
tables registered under their own names; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key
from ledgerlens.schemas import MONEY_SUM

INFLOW_TYPES = ["Credit", "Deposit"]
OUTFLOW_TYPES = ["Debit", "Withdrawal"]


def sliced(tx: DataFrame, filters: Column | None = None) -> DataFrame:
    """Rows under dashboard slicers: ``filters`` is any boolean column
    expression (for example a month list and a city list); none keeps all rows."""
    return tx if filters is None else tx.where(filters)


def top_n(df: DataFrame, n: int | None, *order) -> DataFrame:
    """The first ``n`` rows in ``order``, or all rows when ``n`` is None."""
    return df if n is None else df.orderBy(*order).limit(n)


def spend_rows(tx: DataFrame) -> DataFrame:
    """Debit rows that are not outliers, of any status."""
    return tx.where((F.col("transaction_type") == "Debit") & (F.col("is_outlier") == 0))


def settled_rows(tx: DataFrame) -> DataFrame:
    """Successful rows that are not outliers."""
    return tx.where((F.col("status") == "Success") & (F.col("is_outlier") == 0))


def signed_amount(amount="amount", transaction_type="transaction_type") -> Column:
    """+amount for money in (Credit, Deposit), -amount for every other type."""
    t = F.col(transaction_type)
    a = F.col(amount)
    return F.when(t.isin(INFLOW_TYPES), a).otherwise(-a)


def row_count(rows: str | None = None, where: Column | None = None) -> Column:
    """Number of transactions (``where`` holds).  ``rows`` names a column that says
    how many transactions a summary row stands for; without it each row is one."""
    if rows is None:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    return F.coalesce(F.sum(F.col(rows) if where is None else F.when(where, F.col(rows))), F.lit(0))


def monthly_summary_rows(tx: DataFrame) -> DataFrame:
    """Transactions summed per month and label, with ``amount`` and the number of
    ``transactions``; ``transaction_date`` is the first of the month.  Reports
    that take ``rows`` give the same result from it as from the transactions."""
    return (tx.groupBy(F.trunc("transaction_date", "month").alias("transaction_date"), "category", "city",
                       "transaction_type", "status", "is_outlier")
            .agg(money_sum(F.col("amount")).alias("amount"), row_count().alias("transactions")))


def money_sum(c: Column) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def zero_sum(c: Column) -> Column:
    """Sum that is 0 (not null) over no values."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct_half_up(num: Column, den: Column, scale: int = 2, factor: int = 100) -> Column:
    """factor * num / den, rounded half up (away from 0) once, in whole numbers.

    ``num`` and ``den`` have two decimals at most.  Null when ``den`` is 0 or the
    result has more than 10 digits.
    """
    n, d = ((c.cast("decimal(26,2)") * 100).cast("decimal(26,0)") for c in (num, den))
    twice = F.abs(d) * 2
    steps = F.call_function("div", F.abs(n) * F.lit(2 * factor * 10**scale) + F.abs(d), F.nullif(twice, F.lit(0)))
    sign = F.when((n < 0) != (d < 0), -1).otherwise(1)
    return (steps.cast("decimal(20,0)") * sign / 10**scale).try_cast(f"decimal(10,{scale})")


# --------------------------------------------------------------- reports

def monthly_spend_by_category(tx: DataFrame) -> DataFrame:
    """Spend rows per month and category: row count and total amount."""
    return (spend_rows(tx)
            .groupBy(month_key("transaction_date").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 money_sum(F.col("amount")).alias("total_spend")))


MONTHLY_SPEND_BY_CATEGORY_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month, category,
       count(*) AS transaction_count, sum(amount) AS total_spend
FROM txn_posted WHERE transaction_type = 'Debit' AND is_outlier = 0
GROUP BY ALL
"""


def customer_cash_flow(tx: DataFrame, n: int | None = None) -> DataFrame:
    """Settled rows per customer: inflow, outflow and signed net change;
    with ``n`` only the ``n`` customers with the largest net change."""
    t = F.col("transaction_type")
    a = F.col("amount")
    flow = (settled_rows(tx).groupBy("customer_id", "customer_name")
            .agg(F.count(F.lit(1)).alias("successful_transactions"),
                 zero_sum(F.when(t.isin(INFLOW_TYPES), a)).alias("total_inflow"),
                 zero_sum(F.when(t.isin(OUTFLOW_TYPES), a)).alias("total_outflow"),
                 zero_sum(signed_amount()).alias("net_change")))
    return top_n(flow, n, F.col("net_change").desc(), "customer_id")


CUSTOMER_CASH_FLOW_SQL = """
SELECT customer_id, customer_name, count(*) AS successful_transactions,
  coalesce(sum(CASE WHEN transaction_type IN ('Credit','Deposit') THEN amount END), 0) AS total_inflow,
  coalesce(sum(CASE WHEN transaction_type IN ('Debit','Withdrawal') THEN amount END), 0) AS total_outflow,
  coalesce(sum(CASE WHEN transaction_type IN ('Credit','Deposit') THEN amount ELSE -amount END), 0) AS net_change
FROM txn_posted WHERE status = 'Success' AND is_outlier = 0
GROUP BY ALL
"""


def pivot_spend_by_category(tx: DataFrame, filters: Column | None = None,
                            rows: str | None = None) -> DataFrame:
    """Total amount and row count per category over all rows (or the rows
    under slicer ``filters``)."""
    return (sliced(tx, filters).groupBy("category")
            .agg(money_sum(F.col("amount")).alias("total_amount"),
                 row_count(rows).alias("transactions")))


PIVOT_SPEND_BY_CATEGORY_SQL = """
SELECT category, sum(amount) AS total_amount, count(*) AS transactions FROM txn_posted GROUP BY ALL
"""


def pivot_monthly_trend(tx: DataFrame, filters: Column | None = None,
                        rows: str | None = None) -> DataFrame:
    """Total amount and row count per calendar year and month."""
    d = F.col("transaction_date")
    return (sliced(tx, filters).groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(money_sum(F.col("amount")).alias("total_amount"),
                 row_count(rows).alias("transactions")))


PIVOT_MONTHLY_TREND_SQL = """
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       sum(amount) AS total_amount, count(*) AS transactions
FROM txn_posted GROUP BY ALL
"""


def pivot_city_volume(tx: DataFrame, filters: Column | None = None) -> DataFrame:
    """Row count per transaction city."""
    return sliced(tx, filters).groupBy("city").agg(F.count(F.lit(1)).alias("transactions"))


PIVOT_CITY_VOLUME_SQL = "SELECT city, count(*) AS transactions FROM txn_posted GROUP BY ALL"


def pivot_status_counts(tx: DataFrame, filters: Column | None = None) -> DataFrame:
    """Row count per status."""
    return sliced(tx, filters).groupBy("status").agg(F.count(F.lit(1)).alias("transactions"))


PIVOT_STATUS_COUNTS_SQL = "SELECT status, count(*) AS transactions FROM txn_posted GROUP BY ALL"


def sum_ifs(tx: DataFrame, column: str = "amount", *conditions: Column) -> DataFrame:
    """Conditional sum of ``column``; 0 when nothing matches."""
    cond = F.lit(True)
    for c in conditions:
        cond = cond & c
    return tx.agg(zero_sum(F.when(cond, F.col(column))).alias(f"total_{column}"))


def groceries_since(tx: DataFrame, since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Sum of Groceries amounts dated on or after ``since``."""
    return sum_ifs(tx, "amount", F.col("category") == "Groceries",
                   F.col("transaction_date") >= F.lit(since))


SUM_IFS_SQL = """
SELECT coalesce(sum(amount), 0) AS total_amount FROM txn_posted
WHERE category = 'Groceries' AND transaction_date >= DATE '2024-01-01'
"""


def count_ifs(tx: DataFrame, *conditions: Column) -> DataFrame:
    """Conditional row count; 0 when nothing matches."""
    cond = F.lit(True)
    for c in conditions:
        cond = cond & c
    return tx.agg(F.count_if(cond).cast("bigint").alias("transactions"))


def failed_groceries(tx: DataFrame) -> DataFrame:
    """Rows with status Failed in category Groceries."""
    return count_ifs(tx, F.col("status") == "Failed", F.col("category") == "Groceries")


COUNT_IFS_SQL = """
SELECT count(*) AS transactions FROM txn_posted WHERE status = 'Failed' AND category = 'Groceries'
"""


def kpi_measures(tx: DataFrame, by: list | tuple = (), filters: Column | None = None,
                 rows: str | None = None) -> DataFrame:
    """Dashboard measures at any grain ``by`` (no grain gives one row).

    total_spend sums Debit amounts (any status, outliers included, 0 when
    none); avg_transaction_value divides it by all rows; failed_rate is the
    share of Failed rows.
    """
    debit = F.col("transaction_type") == "Debit"
    n = row_count(rows)
    spend = zero_sum(F.when(debit, F.col("amount")))
    tx = sliced(tx, filters)
    grouped = tx.groupBy(*by) if by else tx.groupBy()
    return grouped.agg(
        spend.alias("total_spend"),
        n.alias("total_transactions"),
        ratio(spend, n).alias("avg_transaction_value"),
        ratio(row_count(rows, F.col("status") == "Failed"), n).alias("failed_rate"))


def kpi_by_month_city(tx: DataFrame) -> DataFrame:
    return kpi_measures(tx, [month_key("transaction_date").alias("month"), "city"])


KPI_MEASURES_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month, city,
  coalesce(sum(CASE WHEN transaction_type = 'Debit' THEN amount END), 0) AS total_spend,
  count(*) AS total_transactions,
  CAST(coalesce(sum(CASE WHEN transaction_type = 'Debit' THEN amount END), 0) AS DOUBLE) / count(*) AS avg_transaction_value,
  CAST(count_if(status = 'Failed') AS DOUBLE) / count(*) AS failed_rate
FROM txn_posted GROUP BY ALL
"""


def spend_by_city(tx: DataFrame, filters: Column | None = None,
                  rows: str | None = None) -> DataFrame:
    """Spend rows per transaction city."""
    return (spend_rows(sliced(tx, filters)).groupBy("city")
            .agg(row_count(rows).alias("transaction_count"),
                 money_sum(F.col("amount")).alias("total_spend")))


SPEND_BY_CITY_SQL = """
SELECT city, count(*) AS transaction_count, sum(amount) AS total_spend
FROM txn_posted WHERE transaction_type = 'Debit' AND is_outlier = 0 GROUP BY ALL
"""


def failure_rate_by_payment_mode(tx: DataFrame) -> DataFrame:
    """Failed and pending shares per payment mode over all rows."""
    n = F.count(F.lit(1))
    return (tx.groupBy("payment_mode")
            .agg(n.alias("transactions"),
                 ratio(F.count_if(F.col("status") == "Failed"), n).alias("failed_rate"),
                 ratio(F.count_if(F.col("status") == "Pending"), n).alias("pending_rate")))


FAILURE_RATE_BY_PAYMENT_MODE_SQL = """
SELECT payment_mode, count(*) AS transactions,
  CAST(count_if(status = 'Failed') AS DOUBLE) / count(*) AS failed_rate,
  CAST(count_if(status = 'Pending') AS DOUBLE) / count(*) AS pending_rate
FROM txn_posted GROUP BY ALL
"""


def outlier_impact(tx: DataFrame) -> DataFrame:
    """Debit count, sum and mean per category with and without outliers."""
    a = F.col("amount")
    clean = F.col("is_outlier") == 0
    a_clean = F.when(clean, a)
    return (tx.where(F.col("transaction_type") == "Debit").groupBy("category")
            .agg(F.count(F.lit(1)).alias("count_all"),
                 money_sum(a).alias("sum_all"),
                 ratio(F.sum(a), F.count(a)).alias("mean_all"),
                 F.count_if(clean).cast("bigint").alias("count_clean"),
                 money_sum(a_clean).alias("sum_clean"),
                 ratio(F.sum(a_clean), F.count(a_clean)).alias("mean_clean")))


OUTLIER_IMPACT_SQL = """
SELECT category, count(*) AS count_all, sum(amount) AS sum_all,
  CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS mean_all,
  count_if(is_outlier = 0) AS count_clean,
  sum(CASE WHEN is_outlier = 0 THEN amount END) AS sum_clean,
  CAST(sum(CASE WHEN is_outlier = 0 THEN amount END) AS DOUBLE)
    / nullif(count(CASE WHEN is_outlier = 0 THEN amount END), 0) AS mean_clean
FROM txn_posted WHERE transaction_type = 'Debit' GROUP BY ALL
"""


def weekday_weekend_spend(tx: DataFrame) -> DataFrame:
    """Spend rows on weekdays against weekends."""
    kind = F.when(F.dayofweek("transaction_date").isin(1, 7), "weekend").otherwise("weekday")
    total = F.sum("amount")
    return (spend_rows(tx).groupBy(kind.alias("day_kind"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 total.cast(MONEY_SUM).alias("total_spend"),
                 F.round(F.try_divide(total, F.count("amount")), 2).cast("decimal(16,2)")
                 .alias("avg_transaction")))


WEEKDAY_WEEKEND_SPEND_SQL = """
SELECT CASE WHEN isodow(transaction_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_kind,
  count(*) AS transaction_count, sum(amount) AS total_spend,
  CAST((CAST(sum(amount) * 100 AS HUGEINT) * 2 + count(amount)) // nullif(2 * count(amount), 0)
    AS DECIMAL(38,0)) / 100 AS avg_transaction
FROM txn_posted WHERE transaction_type = 'Debit' AND is_outlier = 0 GROUP BY ALL
"""
