"""Failed payments: days on which a payment mode failed unusually often, and
how long customers waited until a failed payment went through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.reports import spend_rows


def payment_failure_alerts(tx: DataFrame, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """For each payment mode and day its rows, failures, usual failure rate and
    whether it failed significantly more often than usual.

    The usual rate is that of the ``days`` calendar days before, the day itself
    excluded; days without rows add nothing.  A day is an alert when its
    failures exceed those expected by more than ``deviations`` standard
    deviations of a binomial count.
    """
    daily = tx.groupBy("payment_mode", "transaction_date").agg(
        F.count("*").alias("transactions"), F.count_if(F.col("status") == "Failed").cast("bigint").alias("failed"))
    before = (Window.partitionBy("payment_mode").orderBy(F.unix_date("transaction_date")).rangeBetween(-days, -1))
    rate = F.try_divide(F.sum("failed").over(before).cast("double"), F.sum("transactions").over(before).cast("double"))
    expected = F.col("transactions") * F.col("usual_rate")
    unusual = F.col("failed") - expected > deviations * F.sqrt(expected * (1 - F.col("usual_rate")))
    return daily.withColumn("usual_rate", rate).withColumn("alert", F.coalesce(unusual, F.lit(False)))


PAYMENT_FAILURE_ALERTS_SQL = """
WITH daily AS (SELECT payment_mode, transaction_date, count(*) AS transactions,
  count(*) FILTER (WHERE status = 'Failed') AS failed FROM txn_posted GROUP BY 1, 2),
rated AS (SELECT d.*, (SELECT sum(b.failed) / sum(b.transactions) FROM daily b
    WHERE b.payment_mode IS NOT DISTINCT FROM d.payment_mode
      AND b.transaction_date BETWEEN d.transaction_date - 28 AND d.transaction_date - 1) AS usual_rate FROM daily d)
SELECT *, coalesce(failed - transactions * usual_rate
  > 3 * sqrt(transactions * usual_rate * (1 - usual_rate)), false) AS alert FROM rated
"""

PAYMENT = ["customer_id", "category", "transaction_date"]


def payment_after_failure(tx: DataFrame) -> DataFrame:
    """For each failed payment the customer's next successful one in the same category.

    Payments go by date, time (null first) and id.  The next success lies on
    the same day or is the first one of a later day.  Later days are found on
    one row per customer, category and day, and rows are compared only within
    their day, so no task has to sort all payments of a very busy account.
    """
    order = ["transaction_time", "transaction_id"]
    payment = F.struct("transaction_date", *order, "payment_mode")
    success = F.when(F.col("status") == "Success", payment)
    payments = spend_rows(tx).where(F.col("status").isin("Success", "Failed"))
    first = payments.groupBy(*PAYMENT).agg(F.min(success).alias("_first"))
    later_days = Window.partitionBy("customer_id", "category").orderBy(F.desc("transaction_date"))
    later = F.last("_first", ignorenulls=True).over(later_days.rowsBetween(Window.unboundedPreceding, -1))
    days = first.select(*[F.col(c).alias(f"_{c}") for c in PAYMENT], later.alias("_later"))
    same_day = Window.partitionBy(*PAYMENT).orderBy(*[F.desc_nulls_last(c) for c in order])
    today = F.last(success, ignorenulls=True).over(same_day.rowsBetween(Window.unboundedPreceding, -1))
    failed = payments.withColumn("_today", today).where("status = 'Failed'")
    key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAYMENT]
    return (failed.join(days, key, "left").withColumn("_next", F.coalesce("_today", "_later"))
            .select("transaction_id", "customer_id", "category", "payment_mode", "amount",
                    F.col("_next.transaction_id").alias("next_transaction_id"),
                    F.col("_next.payment_mode").alias("next_payment_mode"),
                    F.datediff("_next.transaction_date", "transaction_date").alias("days_waited")))


PAYMENT_AFTER_FAILURE_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY customer_id, category
    ORDER BY transaction_date, transaction_time NULLS FIRST, transaction_id) AS i
  FROM txn_posted WHERE transaction_type = 'Debit' AND is_outlier = 0),
paired AS (SELECT f.*, (SELECT min(s.i) FROM p s WHERE s.customer_id = f.customer_id
    AND s.category IS NOT DISTINCT FROM f.category AND s.status = 'Success' AND s.i > f.i) AS next_i
  FROM p f WHERE f.status = 'Failed')
SELECT f.transaction_id, f.customer_id, f.category, f.payment_mode, f.amount, s.transaction_id AS next_transaction_id,
  s.payment_mode AS next_payment_mode, s.transaction_date - f.transaction_date AS days_waited
FROM paired f LEFT JOIN p s ON s.customer_id = f.customer_id AND s.category IS NOT DISTINCT FROM f.category AND s.i = f.next_i
"""


def failures_paid_later(followed: DataFrame) -> DataFrame:
    """Per payment mode the failures, those later paid, and those paid by another mode."""
    paid = F.col("next_transaction_id").isNotNull()
    switched = paid & ~F.col("next_payment_mode").eqNullSafe(F.col("payment_mode"))
    return followed.groupBy("payment_mode").agg(F.count("*").alias("failures"), F.count_if(paid).alias("paid_later"),
                                                F.count_if(switched).alias("paid_by_another_mode"))
