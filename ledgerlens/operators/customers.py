"""Reports that join transactions to customers and branches.

Facts are aggregated per customer *before* they meet the customer table, so
the join sees one row per customer however many transactions an account has
(valid because customer ids are unique).  The branch list is broadcast only
after its size has been checked; the customer table, which grows with the
bank, is left to the planner and adaptive execution (broadcast when small,
sort-merge join otherwise, skewed partitions split).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key
from ledgerlens.operators.reports import money_sum, ratio, spend_rows, top_n
from ledgerlens.operators.sizing import broadcast_if_small

def branch_volume(tx: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Non-outlier rows of every type and status per customer home branch."""
    per_customer = (tx.where(F.col("is_outlier") == 0).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")))
    homes = customers.select("customer_id", "branch_code")
    br = broadcast_if_small(branches.select("branch_code", "city", "region"))
    return (per_customer.join(homes, "customer_id").join(br, "branch_code")
            .groupBy("branch_code", "city", "region")
            .agg(F.sum("_n").cast("bigint").alias("transactions"),
                 money_sum(F.col("_amount")).alias("total_amount")))


BRANCH_VOLUME_SQL = """
SELECT b.branch_code, b.city, b.region, count(*) AS transactions, sum(t.amount) AS total_amount
FROM txn_posted t JOIN customers c ON c.customer_id = t.customer_id
JOIN branches b ON b.branch_code = c.branch_code
WHERE t.is_outlier = 0 GROUP BY ALL
"""


def top_customers_enriched(tx: DataFrame, customers: DataFrame, branches: DataFrame,
                           n: int | None = 10) -> DataFrame:
    """Biggest spenders with age, gender, home city and branch region."""
    spend = spend_rows(tx).groupBy("customer_id").agg(money_sum(F.col("amount")).alias("total_spend"))
    br = broadcast_if_small(branches.select("branch_code", "region"))
    joined = (spend.join(customers.select("customer_id", "customer_name", "age", "gender",
                                          "city", "branch_code"), "customer_id")
              .join(br, "branch_code")
              .select("customer_id", "customer_name", "age", "gender", "city", "region",
                      "total_spend"))
    ordered = joined.orderBy(F.col("total_spend").desc_nulls_last(), F.col("customer_id"))
    return ordered.limit(n) if n else ordered


TOP_CUSTOMERS_ENRICHED_SQL = """
SELECT c.customer_id, c.customer_name, c.age, c.gender, c.city, b.region, s.total_spend
FROM (SELECT customer_id, sum(amount) AS total_spend FROM txn_posted
      WHERE transaction_type = 'Debit' AND is_outlier = 0 GROUP BY 1) s
JOIN customers c ON c.customer_id = s.customer_id
JOIN branches b ON b.branch_code = c.branch_code
ORDER BY s.total_spend DESC NULLS LAST, c.customer_id LIMIT 10
"""


def customer_txn_counts(customers: DataFrame, tx: DataFrame, n: int | None = None) -> DataFrame:
    """Transactions per customer, 0 for customers without any; with ``n``
    only the ``n`` most active customers."""
    counts = tx.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    result = (customers.select("customer_id", "customer_name").join(counts, "customer_id", "left")
              .select("customer_id", "customer_name",
                      F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("transaction_count")))
    return top_n(result, n, F.col("transaction_count").desc(), "customer_id")


CUSTOMER_TXN_COUNTS_SQL = """
SELECT c.customer_id, c.customer_name, count(t.customer_id) AS transaction_count
FROM customers c LEFT JOIN txn_posted t ON t.customer_id = c.customer_id GROUP BY ALL
"""


def customers_without_transactions(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Customers with no transaction at all."""
    return (customers.join(tx.select("customer_id").distinct(), "customer_id", "left_anti")
            .select("customer_id", "customer_name", "account_type", "branch_code"))


CUSTOMERS_WITHOUT_TRANSACTIONS_SQL = """
SELECT customer_id, customer_name, account_type, branch_code FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM txn_posted t WHERE t.customer_id = c.customer_id)
"""


def lookup_customer(rows: DataFrame, customers: DataFrame, key: str = "customer_id",
                    default: str = "Not found") -> DataFrame:
    """Each row's customer name by exact id, with ``default`` when none matches."""
    names = customers.select(F.col("customer_id").alias("_id"),
                             F.col("customer_name").alias("_name"))
    return (rows.select("transaction_id", key)
            .join(names, F.col(key) == F.col("_id"), "left")
            .select("transaction_id", key,
                    F.coalesce(F.col("_name"), F.lit(default)).alias("customer_name_found")))


LOOKUP_CUSTOMER_SQL = """
SELECT r.transaction_id, r.customer_id, coalesce(c.customer_name, 'Not found') AS customer_name_found
FROM txn_raw r LEFT JOIN customers c ON c.customer_id = r.customer_id
"""


def _month_range(month: str):
    first = dt.date(int(month[:4]), int(month[5:7]), 1)
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return first, nxt


def slice_transactions(tx: DataFrame, customers: DataFrame, branches: DataFrame,
                       months: list[str], branch_cities: list[str]) -> DataFrame:
    """Transactions under month and branch-city slicers.

    Months become date ranges so the filter reaches the parquet scan; the city
    slicer flows from branches to customers to transactions as semi joins.
    """
    d = F.col("transaction_date")
    in_months = F.lit(False)
    for m in months:
        first, nxt = _month_range(m)
        in_months = in_months | ((d >= F.lit(first)) & (d < F.lit(nxt)))
    chosen_branches = branches.where(F.col("city").isin(branch_cities)).select("branch_code")
    chosen_customers = customers.join(broadcast_if_small(chosen_branches), "branch_code",
                                      "left_semi").select("customer_id")
    return tx.where(in_months).join(chosen_customers, "customer_id", "left_semi").select(tx.columns)


SLICE_TRANSACTIONS_SQL = """
SELECT t.* FROM txn_posted t
WHERE strftime(t.transaction_date, '%Y-%m') IN ('2024-01', '2024-02')
  AND t.customer_id IN (SELECT c.customer_id FROM customers c JOIN branches b ON b.branch_code = c.branch_code
                        WHERE b.city IN ('Kelmora', 'Ombrel'))
"""


def branch_failure_rate(tx: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Failed and pending shares per customer home branch and month, to find
    branches whose customers' payments fail most.

    Rows are counted per (customer, month) first, then joined to customers and
    branches, so the joins see one row per customer and month.  Rows of
    customers without a known branch drop out.
    """
    status = F.col("status")
    per_customer = (tx.groupBy("customer_id", month_key("transaction_date").alias("month"))
                    .agg(F.count(F.lit(1)).alias("_n"),
                         F.count_if(status == "Failed").alias("_failed"),
                         F.count_if(status == "Pending").alias("_pending")))
    br = broadcast_if_small(branches.select("branch_code", "region"))
    grouped = (per_customer.join(customers.select("customer_id", "branch_code"), "customer_id")
               .join(br, "branch_code")
               .groupBy("branch_code", "region", "month")
               .agg(F.sum("_n").alias("transactions"), F.sum("_failed").alias("_f"),
                    F.sum("_pending").alias("_p")))
    return grouped.select("branch_code", "region", "month",
                          F.col("transactions").cast("bigint").alias("transactions"),
                          ratio(F.col("_f"), F.col("transactions")).alias("failed_rate"),
                          ratio(F.col("_p"), F.col("transactions")).alias("pending_rate"))


BRANCH_FAILURE_RATE_SQL = """
SELECT b.branch_code, b.region, strftime(t.transaction_date, '%Y-%m') AS month, count(*) AS transactions,
  CAST(count_if(t.status = 'Failed') AS DOUBLE) / count(*) AS failed_rate,
  CAST(count_if(t.status = 'Pending') AS DOUBLE) / count(*) AS pending_rate
FROM txn_posted t JOIN customers c ON c.customer_id = t.customer_id
JOIN branches b ON b.branch_code = c.branch_code GROUP BY ALL
"""
