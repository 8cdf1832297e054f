"""Window reports: status shares, running balances, spend ranks and growth.

Windows are only ever partitioned by a key whose groups are bounded, or run
over pre-aggregated rows (one row per month, one per status).  The running
balance, whose natural partition is a customer, is computed in three bounded
steps so that one account holding a large share of all rows is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key
from ledgerlens.operators.ordering import dense_rank_desc
from ledgerlens.operators.reports import (money_sum, pct_half_up, ratio, settled_rows,
                                          signed_amount, spend_rows, top_n)
from ledgerlens.schemas import MONEY_SUM


def status_share(tx: DataFrame) -> DataFrame:
    """Row count per status and its percentage of all rows."""
    counts = tx.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("status", "count", pct_half_up(F.col("count"), total).alias("percentage"))


STATUS_SHARE_SQL = """
SELECT status, count(*) AS count,
  ((count(*) * 20000 + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 100.0 AS percentage
FROM txn_posted GROUP BY ALL
"""


def running_sum(df: DataFrame, partition: list[str], bucket: str, order: list[str],
                value: str, name: str) -> DataFrame:
    """Running sum of ``value`` per ``partition`` in (``bucket``, ``order``) order,
    with rows of equal (bucket, order) sharing the value (a RANGE frame).

    Totals per (partition, bucket) give the sum with which each bucket starts.
    That sum joins the rows as the first row of its bucket, so one window per
    (partition, bucket) does the rest and no task sees more than one bucket of
    one partition.
    """
    buckets = df.groupBy(*partition, bucket).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(*partition, bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias(value),
                            F.lit(0).alias("_row"))
    upto = Window.partitionBy(*partition, bucket).orderBy(
        "_row", *[F.col(c).asc_nulls_first() for c in order]).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (df.withColumn("_row", F.lit(1)).unionByName(starts, allowMissingColumns=True)
            .withColumn(name, F.sum(value).over(upto)).where("_row = 1").drop("_row"))


def running_balance(tx: DataFrame) -> DataFrame:
    """Running signed balance of each customer's settled rows, from 0.

    Order is date then time (a null time first on its date); rows with equal
    date and time share one balance.  Null amounts add nothing.
    """
    settled = settled_rows(tx).select(
        "transaction_id", "customer_id", "transaction_date", "transaction_time",
        "transaction_type", "amount", signed_amount().alias("_signed"))
    with_running = running_sum(settled, ["customer_id"], "transaction_date",
                               ["transaction_time"], "_signed", "running_balance")
    return with_running.select(
        "transaction_id", "customer_id", "transaction_date", "transaction_type", "amount",
        F.col("running_balance").cast(MONEY_SUM).alias("running_balance"))


RUNNING_BALANCE_SQL = """
SELECT transaction_id, customer_id, transaction_date, transaction_type, amount,
  coalesce(sum(CASE WHEN transaction_type IN ('Credit','Deposit') THEN amount ELSE -amount END) OVER (
    PARTITION BY customer_id ORDER BY transaction_date, transaction_time NULLS FIRST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS running_balance
FROM txn_posted WHERE status = 'Success' AND is_outlier = 0
"""


def customer_spend(tx: DataFrame) -> DataFrame:
    """Total spend per customer id and name over spend rows."""
    return (spend_rows(tx).groupBy("customer_id", "customer_name")
            .agg(money_sum(F.col("amount")).alias("total_spend")))


def customer_spend_rank(tx: DataFrame, n: int | None = None) -> DataFrame:
    """Dense rank of customers by total spend, largest first, nulls last;
    with ``n`` only the first ``n`` rows (not ranks) in rank order."""
    ranked = dense_rank_desc(customer_spend(tx), "total_spend", "spend_rank").select(
        "customer_id", "customer_name", "total_spend", "spend_rank")
    return top_n(ranked, n, "spend_rank", "customer_id")


CUSTOMER_SPEND_RANK_SQL = """
SELECT customer_id, customer_name, sum(amount) AS total_spend,
  CAST(dense_rank() OVER (ORDER BY sum(amount) DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM txn_posted WHERE transaction_type = 'Debit' AND is_outlier = 0 GROUP BY ALL
"""


def monthly_spend(tx: DataFrame) -> DataFrame:
    """Total spend per 'yyyy-MM' month over spend rows (one row per month)."""
    return (spend_rows(tx).groupBy(month_key("transaction_date").alias("month"))
            .agg(money_sum(F.col("amount")).alias("total_spend")))


def mom_growth(tx: DataFrame) -> DataFrame:
    """Growth in percent against the previous month present in the data."""
    prev = F.lag("total_spend").over(Window.orderBy("month"))
    months = monthly_spend(tx).withColumn("prev_month_spend", prev)
    growth = F.when(F.col("prev_month_spend") != 0, pct_half_up(
        F.col("total_spend") - F.col("prev_month_spend"), F.col("prev_month_spend")))
    return months.select("month", "total_spend", "prev_month_spend",
                         growth.alias("mom_growth_pct"))


MOM_GROWTH_SQL = """
WITH m AS (SELECT strftime(transaction_date, '%Y-%m') AS month, sum(amount) AS total_spend
           FROM txn_posted WHERE transaction_type = 'Debit' AND is_outlier = 0 GROUP BY 1),
p AS (SELECT month, total_spend, lag(total_spend) OVER (ORDER BY month) AS prev_month_spend FROM m)
SELECT month, total_spend, prev_month_spend,
  CASE WHEN prev_month_spend <> 0 THEN
    round(CAST(100 * (total_spend - prev_month_spend) AS DECIMAL(38,10)) / prev_month_spend, 2) END AS mom_growth_pct
FROM p
"""


def mom_growth_calendar(tx: DataFrame, by: list[str] | tuple = (),
                        filters=None) -> DataFrame:
    """Growth as a fraction against the previous calendar month (null when
    absent or 0), optionally per grain ``by`` (for example a city) and under
    slicer ``filters``.  The window runs over one row per month and grain."""
    rows = spend_rows(tx if filters is None else tx.where(filters))
    months = (rows.groupBy(*by, month_key("transaction_date").alias("month"))
              .agg(money_sum(F.col("amount")).alias("total_spend")))
    index = F.year(F.to_date("month", "yyyy-MM")) * 12 + F.month(F.to_date("month", "yyyy-MM"))
    previous = Window.partitionBy(*by).orderBy("_index").rangeBetween(-1, -1)
    with_prev = (months.withColumn("_index", index)
                 .withColumn("prev_month_spend", F.max("total_spend").over(previous)))
    return with_prev.select(
        *by, "month", "total_spend", "prev_month_spend",
        ratio(F.col("total_spend") - F.col("prev_month_spend"),
              F.col("prev_month_spend")).alias("mom_growth"))


MOM_GROWTH_CALENDAR_SQL = """
WITH m AS (SELECT strftime(transaction_date, '%Y-%m') AS month, date_trunc('month', transaction_date) AS d,
                  sum(amount) AS total_spend
           FROM txn_posted WHERE transaction_type = 'Debit' AND is_outlier = 0 GROUP BY 1, 2)
SELECT a.month, a.total_spend, b.total_spend AS prev_month_spend,
  CAST(a.total_spend - b.total_spend AS DOUBLE) / nullif(CAST(b.total_spend AS DOUBLE), 0) AS mom_growth
FROM m a LEFT JOIN m b ON b.d = a.d - INTERVAL 1 MONTH
"""
