"""Monthly figures of every account, months without transactions included.

Transactions are summed per account and day or month before they meet the grid
of accounts and months, so an account that holds a large share of all rows is
no heavier than any other from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key
from ledgerlens.operators.reports import INFLOW_TYPES, settled_rows
from ledgerlens.schemas import MONEY_SUM


def month_starts(first: Column, last: Column) -> Column:
    """The first day of every month from the date ``first`` to ``last``."""
    return F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))


def monthly_account_statements(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Opening balance, money in, money out and closing balance of every
    account in every month that ``tx`` spans.

    Settled rows count; transfers carry no direction and count as money out.
    The first month opens with the account's ``opening_balance``, null as 0.
    """
    inflow = F.coalesce(F.col("transaction_type").isin(INFLOW_TYPES), F.lit(False))
    sums = (settled_rows(tx).groupBy("customer_id", month_key("transaction_date").alias("month"))
            .agg(F.sum(F.when(inflow, F.col("amount"))).alias("money_in"),
                 F.sum(F.when(~inflow, F.col("amount"))).alias("money_out"), F.count("*").alias("transactions")))
    span = tx.agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(month_starts(F.col("first"), F.col("last"))).alias("day"))
    months = months.agg(F.sort_array(F.collect_list(month_key("day"))).alias("months"))
    grid = (customers.select("customer_id", F.coalesce("opening_balance", F.lit(0)).alias("_start"))
            .withColumn("month", F.explode(months.scalar())))
    filled = grid.join(sums, ["customer_id", "month"], "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM) for c in ("money_in", "money_out")})
    so_far = Window.partitionBy("customer_id").orderBy("month")
    closing = F.col("_start") + F.sum(F.col("money_in") - F.col("money_out")).over(so_far)
    return filled.withColumn("closing_balance", closing.cast(MONEY_SUM)).select(
        "customer_id", "month",
        (F.col("closing_balance") - F.col("money_in") + F.col("money_out")).cast(MONEY_SUM).alias("opening_balance"),
        "money_in", "money_out", "closing_balance", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"))


MONTHLY_ACCOUNT_STATEMENTS_SQL = """
WITH months AS (
  SELECT strftime(unnest(generate_series(date_trunc('month', min(transaction_date)),
    date_trunc('month', max(transaction_date)), INTERVAL 1 MONTH)), '%Y-%m') AS month FROM txn_posted),
sums AS (
  SELECT customer_id, strftime(transaction_date, '%Y-%m') AS month, count(*) AS n,
    sum(CASE WHEN transaction_type IN ('Credit', 'Deposit') THEN amount END) AS money_in,
    sum(CASE WHEN coalesce(transaction_type NOT IN ('Credit', 'Deposit'), true) THEN amount END) AS money_out
  FROM txn_posted WHERE status = 'Success' AND is_outlier = 0 GROUP BY 1, 2),
filled AS (
  SELECT c.customer_id, m.month, coalesce(c.opening_balance, 0) AS start, coalesce(s.money_in, 0) AS money_in,
    coalesce(s.money_out, 0) AS money_out, coalesce(s.n, 0) AS n
  FROM customers c CROSS JOIN months m LEFT JOIN sums s ON s.customer_id = c.customer_id AND s.month = m.month),
closed AS (
  SELECT *, start + sum(money_in - money_out) OVER (PARTITION BY customer_id ORDER BY month) AS closing FROM filled)
SELECT customer_id, month, closing - money_in + money_out AS opening_balance, money_in, money_out,
  closing AS closing_balance, n AS transactions FROM closed
"""


def average_daily_balances(ledger: DataFrame) -> DataFrame:
    """Average, lowest and closing end-of-day balance of every account per month.

    A day's balance is that of the last booking up to its end, null balances
    passed over.  So each booked balance holds for a stretch of days, up to the
    end of the month of the last booking in ``ledger``.  Only these stretches
    are spread over months; days are never listed.
    """
    last = F.max_by("balance", F.struct("booked_at", "transaction_id")).alias("balance")
    daily = (ledger.where("balance IS NOT NULL")
             .groupBy("customer_id", F.to_date("booked_at").alias("day")).agg(last))
    end = ledger.select(F.last_day(F.max("booked_at"))).scalar()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    held = (daily.withColumn("until", F.coalesce(F.date_sub(following, 1), end))
            .withColumn("start", F.explode(month_starts(F.col("day"), F.col("until")))))
    days = F.datediff(F.least("until", F.last_day("start")), F.greatest("day", "start")) + 1
    money = "decimal(14,2)"
    return (held.withColumn("days", days).groupBy("customer_id", month_key("start").alias("month"))
            .agg(F.sum("days").cast("int").alias("days"),
                 F.round(F.sum(F.col("balance") * F.col("days")).cast("decimal(28,2)") / F.sum("days"), 2).cast(money).alias("average_balance"),
                 F.min("balance").cast(money).alias("lowest_balance"),
                 F.max_by("balance", "day").cast(money).alias("closing_balance")))


AVERAGE_DAILY_BALANCES_SQL = """
WITH ends AS (SELECT customer_id, CAST(booked_at AS DATE) AS day, arg_max(balance, (booked_at, transaction_id)) AS balance
  FROM core_ledger WHERE balance IS NOT NULL GROUP BY 1, 2),
days AS (SELECT customer_id, CAST(unnest(generate_series(min(day),
    (SELECT last_day(CAST(max(booked_at) AS DATE)) FROM core_ledger), INTERVAL 1 DAY)) AS DATE) AS day FROM ends GROUP BY 1),
filled AS (SELECT d.customer_id, d.day, e.balance FROM days d ASOF JOIN ends e ON e.customer_id = d.customer_id AND e.day <= d.day),
months AS (SELECT customer_id, strftime(day, '%Y-%m') AS month, count(*) AS days, CAST(sum(balance) * 100 AS HUGEINT) AS cents,
  min(balance) AS lowest_balance, arg_max(balance, day) AS closing_balance FROM filled GROUP BY 1, 2)
SELECT customer_id, month, days, sign(cents) * ((2 * abs(cents) + days) // (2 * days)) / 100 AS average_balance,
  lowest_balance, closing_balance FROM months
"""
