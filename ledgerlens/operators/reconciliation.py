"""Reconciliation of the warehouse with the core system's ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import MONEY_SUM


def reconcile_core_ledger(tx: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every transaction on which the warehouse and the ledger disagree.

    ``break_type`` is the first that applies: ``not_in_warehouse`` (only the
    ledger has it), ``not_booked`` (settled, but only the warehouse has it),
    ``booked_unsettled`` (booked though its status is not Success),
    ``customer`` and ``amount`` (the two sides differ; amounts are compared
    without the ledger's sign).  Unsettled transactions that were never booked
    agree, and times are not compared.  Both tables need unique ids.
    """
    posted = tx.select(F.col("transaction_id").alias("_posted"), F.col("customer_id").alias("_customer"),
                       F.col("amount").alias("posted_amount"),
                       F.coalesce(F.col("status") == "Success", F.lit(False)).alias("_settled"))
    booked = ledger.select(F.col("transaction_id").alias("_booked"), F.col("customer_id").alias("_account"),
                           F.col("signed_amount").alias("ledger_amount"))
    same_amount = F.coalesce(F.col("posted_amount") == F.abs("ledger_amount"), F.lit(False))
    kind = (F.when(F.col("_posted").isNull(), "not_in_warehouse")
            .when(F.col("_booked").isNull(), F.when(F.col("_settled"), "not_booked"))
            .when(~F.col("_settled"), "booked_unsettled")
            .when(~F.col("_customer").eqNullSafe(F.col("_account")), "customer")
            .when(~same_amount, "amount"))
    return (posted.join(booked, F.col("_posted") == F.col("_booked"), "full")
            .select(F.coalesce("_posted", "_booked").alias("transaction_id"), kind.alias("break_type"),
                    F.when(F.col("_posted").isNull(), F.col("_account")).otherwise(F.col("_customer")).alias("customer_id"),
                    "posted_amount", "ledger_amount")
            .where("break_type IS NOT NULL"))


RECONCILE_CORE_LEDGER_SQL = """
SELECT * FROM (
  SELECT coalesce(p.transaction_id, c.transaction_id) AS transaction_id,
    CASE WHEN p.transaction_id IS NULL THEN 'not_in_warehouse'
         WHEN c.transaction_id IS NULL THEN CASE WHEN p.status = 'Success' THEN 'not_booked' END
         WHEN p.status IS DISTINCT FROM 'Success' THEN 'booked_unsettled'
         WHEN p.customer_id <> c.customer_id THEN 'customer'
         WHEN p.amount IS DISTINCT FROM abs(c.signed_amount) THEN 'amount' END AS break_type,
    coalesce(p.customer_id, c.customer_id) AS customer_id, p.amount AS posted_amount, c.signed_amount AS ledger_amount
  FROM txn_posted p FULL JOIN core_ledger c ON p.transaction_id = c.transaction_id)
WHERE break_type IS NOT NULL
"""


def break_totals(breaks: DataFrame) -> DataFrame:
    """How many breaks of each type there are, and by how much money the two
    sides differ: the sum of posted less booked amounts, a missing side as 0."""
    gap = F.coalesce("posted_amount", F.lit(0)) - F.coalesce(F.abs("ledger_amount"), F.lit(0))
    return breaks.groupBy("break_type").agg(F.count("*").alias("transactions"), F.sum(gap).cast(MONEY_SUM).alias("gap"))


BREAK_TOTALS_SQL = """
SELECT break_type, count(*) AS transactions,
  sum(coalesce(posted_amount, 0) - coalesce(abs(ledger_amount), 0)) AS gap
FROM (""" + RECONCILE_CORE_LEDGER_SQL + """) GROUP BY 1
"""
