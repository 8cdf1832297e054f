"""Saved summary views and their top-k readers.

The views are registered as temporary views so SQL users can query them by
name; the DataFrames are returned for DataFrame users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key
from ledgerlens.operators.sizing import broadcast_if_small
from ledgerlens.operators.reports import money_sum, spend_rows


def v_monthly_summary(tx: DataFrame, customers: DataFrame, branches: DataFrame,
                      register: bool = True) -> DataFrame:
    """Spend per month, branch region and category.

    Spend rows are first reduced to one row per (month, customer, category),
    then joined to customers and branches and summed per region.
    """
    per_customer = (spend_rows(tx)
                    .groupBy(month_key("transaction_date").alias("month"), "customer_id", "category")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")))
    br = broadcast_if_small(branches.select("branch_code", "region"))
    view = (per_customer.join(customers.select("customer_id", "branch_code"), "customer_id")
            .join(br, "branch_code")
            .groupBy("month", "region", "category")
            .agg(F.sum("_n").cast("bigint").alias("transaction_count"),
                 money_sum(F.col("_amount")).alias("total_spend")))
    if register:
        view.createOrReplaceTempView("v_monthly_summary")
    return view


V_MONTHLY_SUMMARY_SQL = """
SELECT strftime(t.transaction_date, '%Y-%m') AS month, b.region, t.category,
  count(*) AS transaction_count, sum(t.amount) AS total_spend
FROM txn_posted t JOIN customers c ON c.customer_id = t.customer_id
JOIN branches b ON b.branch_code = c.branch_code
WHERE t.transaction_type = 'Debit' AND t.is_outlier = 0 GROUP BY ALL
"""


def monthly_summary_top(view: DataFrame, month: str | None = None, n: int = 5) -> DataFrame:
    """The ``n`` largest cells of the monthly summary in ``month`` (default: the latest)."""
    chosen = F.lit(month) if month else view.select(F.max("month")).scalar()
    return (view.where(F.col("month") == chosen)
            .orderBy(F.col("total_spend").desc_nulls_last(), "region", "category").limit(n))


MONTHLY_SUMMARY_TOP_SQL = """
WITH v AS (""" + V_MONTHLY_SUMMARY_SQL + """)
SELECT * FROM v WHERE month = (SELECT max(month) FROM v)
ORDER BY total_spend DESC NULLS LAST, region, category LIMIT 5
"""


def v_customer_spend(customers: DataFrame, tx: DataFrame, register: bool = True) -> DataFrame:
    """Spend per customer for every customer; non-spenders get null, null and 0."""
    spend = (spend_rows(tx).groupBy("customer_id")
             .agg(money_sum(F.col("amount")).alias("total_spend"),
                  F.round(F.try_divide(F.sum("amount"), F.count("amount")), 2)
                  .cast("decimal(16,2)").alias("avg_transaction"),
                  F.count(F.lit(1)).alias("_n")))
    view = (customers.select("customer_id", "customer_name", "age", "gender", "city", "account_type")
            .join(spend, "customer_id", "left")
            .select("customer_id", "customer_name", "age", "gender", "city", "account_type",
                    "total_spend", "avg_transaction",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("num_transactions")))
    if register:
        view.createOrReplaceTempView("v_customer_spend")
    return view


V_CUSTOMER_SPEND_SQL = """
SELECT c.customer_id, c.customer_name, c.age, c.gender, c.city, c.account_type,
  sum(t.amount) AS total_spend,
  CAST((CAST(sum(t.amount) * 100 AS HUGEINT) * 2 + count(t.amount)) // (2 * count(t.amount)) AS DECIMAL(38,0))
    / 100 AS avg_transaction,
  count(t.transaction_id) AS num_transactions
FROM customers c LEFT JOIN txn_posted t
  ON t.customer_id = c.customer_id AND t.transaction_type = 'Debit' AND t.is_outlier = 0
GROUP BY ALL
"""


def customer_spend_top(view: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers of the spend view with the largest spend, nulls last."""
    return view.orderBy(F.col("total_spend").desc_nulls_last(), "customer_id").limit(n)


CUSTOMER_SPEND_TOP_SQL = """
WITH v AS (""" + V_CUSTOMER_SPEND_SQL + """)
SELECT * FROM v ORDER BY total_spend DESC NULLS LAST, customer_id LIMIT 10
"""
