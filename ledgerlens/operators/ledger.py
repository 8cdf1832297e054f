"""Account ledger replay and gap-free transaction ids.

Replaying a ledger is inherently sequential per account: whether a debit
fails depends on every earlier posting of that account.  The job therefore
hash-partitions rows by account, sorts each partition by (account, date,
time, id) with Spark's external sort, and streams the sorted Arrow batches
through ``mapInPandas``, where each account's rows are posted with NumPy
cumulative sums that restart only after a rejected row.  The state carried
between batches is one account's balance, so memory stays bounded by the
batch size even for an account that holds a large share of all rows.
Amounts are handled as integer minor units (cents) so balances are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import sequence_number
from ledgerlens.operators.reports import INFLOW_TYPES
from ledgerlens.schemas import MONEY, MONEY_SUM

# The replay functions run in Python workers.  They are shipped with each task
# by value, so executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lowest balance each account type may reach after a posting; other types use 0.
ACCOUNT_FLOORS = {"Savings": 500, "Current": -10000, "Credit Card": 0}
DEFAULT_FLOOR = 0

REPLAY_SCHEMA = "transaction_id string, customer_id string, status string, balance_cents long"


def _floor_cents(account_type, floors: dict[str, int], default: int):
    expr = F.lit(default * 100)
    for name, floor in floors.items():
        expr = F.when(account_type == name, F.lit(floor * 100)).otherwise(expr)
    return expr.cast("long")


#: Smallest and largest number of rows posted per vectorised step.  The step
#: doubles after each chunk without a rejection and shrinks after one, so long
#: runs are posted at NumPy speed and a rejection wastes little work.  Where
#: rejections keep coming at the smallest step, the next ``SCALAR_RUN`` rows
#: are posted one by one, which is cheaper than restarting sums.
MIN_CHUNK = 16
MAX_CHUNK = 8192
SCALAR_RUN = 256


def _post_one_by_one(balance: int, delta: np.ndarray, postable: np.ndarray, floor: int,
                     status: np.ndarray, out_balance: np.ndarray, start: int, stop: int) -> int:
    for k in range(start, stop):
        if postable[k]:
            candidate = balance + int(delta[k])
            if candidate < floor:
                status[k] = "Failed"
            else:
                balance = candidate
        out_balance[k] = balance
    return balance


def replay_segment(balance: int, delta: np.ndarray, postable: np.ndarray, floor: int,
                   status: np.ndarray, out_balance: np.ndarray) -> int:
    """Replay one account's consecutive rows in place and return the end balance.

    ``delta`` holds signed cents (0 where a row does not post), ``postable``
    marks Success rows with an amount.  Chunks are posted with a cumulative
    sum; at the first row that would end below ``floor`` the row is marked
    Failed, keeps the balance, and the sum restarts after it.
    """
    n = len(delta)
    i = 0
    size = MIN_CHUNK
    while i < n:
        stop = min(n, i + size)
        running = balance + np.cumsum(delta[i:stop])
        broken = np.flatnonzero(postable[i:stop] & (running < floor))
        if len(broken) == 0:
            out_balance[i:stop] = running
            balance = int(running[-1])
            i = stop
            size = min(size * 2, MAX_CHUNK)
            continue
        j = int(broken[0])
        out_balance[i:i + j] = running[:j]
        if j:
            balance = int(running[j - 1])
        status[i + j] = "Failed"
        out_balance[i + j] = balance
        i += j + 1
        if size == MIN_CHUNK:
            stop = min(n, i + SCALAR_RUN)
            balance = _post_one_by_one(balance, delta, postable, floor, status, out_balance, i, stop)
            i = stop
        size = max(MIN_CHUNK, size // 4)
    return balance


def replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay rows sorted by account and time; the current account and its
    balance are carried across Arrow batches.

    Input columns: transaction_id, customer_id, status, delta (signed cents or
    null), opening (cents), floor (cents).
    """
    current = None
    balance = 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        customers = pdf["customer_id"].to_numpy(dtype=object)
        status = pdf["status"].to_numpy(dtype=object).copy()
        raw_delta = pdf["delta"].to_numpy(dtype="float64")
        postable = (status == "Success") & ~np.isnan(raw_delta)
        delta = np.where(postable, np.nan_to_num(raw_delta), 0).astype("int64")
        opening = pdf["opening"].to_numpy(dtype="int64")
        floors = pdf["floor"].to_numpy(dtype="int64")
        out_balance = np.empty(n, dtype="int64")
        starts = np.flatnonzero(np.r_[True, customers[1:] != customers[:-1]])
        ends = np.r_[starts[1:], n]
        for a, b in zip(starts, ends):
            if customers[a] != current:
                current = customers[a]
                balance = int(opening[a])
            seg_status = status[a:b]
            seg_balance = out_balance[a:b]
            balance = replay_segment(balance, delta[a:b], postable[a:b], int(floors[a]),
                                     seg_status, seg_balance)
            status[a:b] = seg_status
        yield pd.DataFrame({"transaction_id": pdf["transaction_id"], "customer_id": customers,
                            "status": status, "balance_cents": out_balance})


def carry_openings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copy opening balance and floor from each account's first row, which only
    holds those, to its transactions; drop that row and accounts without one."""
    account, opening, floor = None, 0, 0
    for pdf in batches:
        customers = pdf["customer_id"].to_numpy(dtype=object)
        first = pdf["opening"].notna().to_numpy()
        at = np.maximum.accumulate(np.where(first, np.arange(len(pdf)), -1))
        here = (at >= 0) & (customers[at] == customers)
        before = (at < 0) & (customers == account)
        filled = pdf.assign(opening=np.where(here, pdf["opening"].to_numpy(float)[at], opening),
                            floor=np.where(here, pdf["floor"].to_numpy(float)[at], floor))
        if first.any():
            last = int(np.flatnonzero(first)[-1])
            account, opening, floor = customers[last], pdf["opening"].iloc[last], pdf["floor"].iloc[last]
        yield filled[(here | before) & ~first]


def ledger_replay(tx: DataFrame, customers: DataFrame, floors: dict[str, int] | None = None,
                  partitions: int | None = None, direction: str | None = None) -> DataFrame:
    """Replay each account's non-outlier rows from its opening balance.

    Each account's opening row is sorted before its transactions and shuffled
    with them once, so that no join can split an account between tasks.
    Rows are ordered by date, time (null first) and id.  Returns
    transaction_id, customer_id, status after replay and balance after the row.
    Rows of customers missing from ``customers`` are left out; an opening balance
    of null counts as 0.  The sign of a
    row is +1 for Credit and Deposit and -1 otherwise, unless ``direction``
    names a column of ``tx`` holding the sign (+1 money in, -1 money out),
    for example to replay transfers that carry a direction.
    """
    floors = ACCOUNT_FLOORS if floors is None else floors
    accounts = customers.select(
        "customer_id",
        (F.coalesce("opening_balance", F.lit(0)) * 100).cast("long").alias("opening"),
        _floor_cents(F.col("account_type"), floors, DEFAULT_FLOOR).alias("floor"))
    sign = F.when(F.col("transaction_type").isin(INFLOW_TYPES), 1).otherwise(-1)
    if direction:
        sign = F.coalesce(F.signum(F.col(direction)).cast("int"), sign)
    rows = (tx.where(F.col("is_outlier") == 0)
            .select("transaction_id", "customer_id", "transaction_date", "transaction_time",
                    "status", ((F.col("amount") * 100).cast("long") * sign).alias("delta"))
            .unionByName(accounts, allowMissingColumns=True))
    n = partitions or int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartition(n, "customer_id")
               .sortWithinPartitions("customer_id", F.col("opening").isNull(), "transaction_date",
                                     F.col("transaction_time").asc_nulls_first(), "transaction_id")
               .select("transaction_id", "customer_id", "status", "delta", "opening", "floor"))
    replayed = ordered.mapInPandas(lambda batches: replay_partition(carry_openings(batches)), REPLAY_SCHEMA)
    return replayed.select(
        "transaction_id", "customer_id", "status",
        (F.col("balance_cents").cast("decimal(22,0)") / 100).cast(MONEY_SUM).alias("balance"))


def assign_transaction_ids(tx: DataFrame, prefix: str = "TXN", digits: int = 7) -> DataFrame:
    """Gap-free ids in (customer, date, time with nulls first, id) order.

    Positions come from ``sequence_number``: range-partitioned, numbered per
    range and shifted by the sizes of earlier ranges, never a one-task window.
    """
    order = [F.col("customer_id"), F.col("transaction_date"),
             F.col("transaction_time").asc_nulls_first(), F.col("transaction_id")]
    numbered = sequence_number(tx.select("transaction_id", "customer_id", "transaction_date",
                                         "transaction_time"), order, "_p")
    return numbered.select("transaction_id",
                           F.format_string(f"{prefix}%0{digits}d", F.col("_p")).alias("new_transaction_id"))


ASSIGN_TRANSACTION_IDS_SQL = """
SELECT transaction_id,
  'TXN' || CASE WHEN p < 10000000 THEN lpad(CAST(p AS VARCHAR), 7, '0') ELSE CAST(p AS VARCHAR) END
  AS new_transaction_id
FROM (SELECT transaction_id, row_number() OVER (ORDER BY customer_id, transaction_date,
        transaction_time NULLS FIRST, transaction_id) AS p FROM txn_posted)
"""

LEDGER_REPLAY_SQL = """
WITH RECURSIVE r AS (
  SELECT t.transaction_id, t.customer_id, t.status, t.transaction_type, t.amount,
    row_number() OVER (PARTITION BY t.customer_id ORDER BY t.transaction_date,
      t.transaction_time NULLS FIRST, t.transaction_id) AS pos,
    c.opening_balance,
    CASE c.account_type WHEN 'Savings' THEN 500 WHEN 'Current' THEN -10000 ELSE 0 END AS floor
  FROM txn_posted t JOIN customers c ON c.customer_id = t.customer_id WHERE t.is_outlier = 0),
s AS (
  SELECT customer_id, pos, transaction_id, status AS st_in, floor,
    CASE WHEN transaction_type IN ('Credit','Deposit') THEN amount ELSE -amount END AS d, opening_balance
  FROM r),
walk AS (
  SELECT customer_id, pos, transaction_id,
    CASE WHEN st_in = 'Success' AND d IS NOT NULL AND opening_balance + d < floor THEN 'Failed' ELSE st_in END AS status,
    CAST(CASE WHEN st_in = 'Success' AND d IS NOT NULL AND opening_balance + d >= floor
         THEN opening_balance + d ELSE opening_balance END AS DECIMAL(22,2)) AS balance
  FROM s WHERE pos = 1
  UNION ALL
  SELECT s.customer_id, s.pos, s.transaction_id,
    CASE WHEN s.st_in = 'Success' AND s.d IS NOT NULL AND w.balance + s.d < s.floor THEN 'Failed' ELSE s.st_in END,
    CAST(CASE WHEN s.st_in = 'Success' AND s.d IS NOT NULL AND w.balance + s.d >= s.floor
         THEN w.balance + s.d ELSE w.balance END AS DECIMAL(22,2))
  FROM walk w JOIN s ON s.customer_id = w.customer_id AND s.pos = w.pos + 1)
SELECT transaction_id, customer_id, status, balance FROM walk
"""


def ledger_balance_drift(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Per account: how far the balances the source system reported drift from
    a replay of the account's own transactions.

    Returns customer_id, replayed_rows, differing_rows (rows whose reported
    balance differs from the replayed one), last_reported_balance and
    last_replayed_balance (at the account's last row in replay order) and
    drift (last replayed minus last reported).  The replay is joined back to
    the transactions by id and reduced per account with partial aggregation,
    so a large account costs no more than its rows.
    """
    replayed = ledger_replay(tx, customers).select(
        "transaction_id", F.col("balance").alias("_replayed"))
    facts = tx.select("transaction_id", "customer_id", "transaction_date", "transaction_time",
                      F.col("balance_after_transaction").alias("_reported"))
    joined = facts.join(replayed, "transaction_id")
    order = F.struct("transaction_date", "transaction_time", "transaction_id")
    last = F.max_by(F.struct("_reported", "_replayed"), order)
    differs = ~F.col("_reported").eqNullSafe(F.col("_replayed"))
    return (joined.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("replayed_rows"),
                 F.count_if(differs).cast("bigint").alias("differing_rows"),
                 last.alias("_last"))
            .select("customer_id", "replayed_rows", "differing_rows",
                    F.col("_last._reported").cast(MONEY_SUM).alias("last_reported_balance"),
                    F.col("_last._replayed").alias("last_replayed_balance"),
                    (F.col("_last._replayed") - F.col("_last._reported")).cast(MONEY_SUM).alias("drift")))


LEDGER_BALANCE_DRIFT_SQL = """
WITH replay AS (""" + LEDGER_REPLAY_SQL + """),
j AS (SELECT t.customer_id, t.transaction_id, t.transaction_date, t.transaction_time,
             t.balance_after_transaction AS reported, r.balance AS replayed
      FROM txn_posted t JOIN replay r ON r.transaction_id = t.transaction_id),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC,
        transaction_time DESC NULLS LAST, transaction_id DESC) AS k FROM j)
SELECT customer_id, count(*) AS replayed_rows,
  count_if(reported IS DISTINCT FROM replayed) AS differing_rows,
  max(CASE WHEN k = 1 THEN reported END) AS last_reported_balance,
  max(CASE WHEN k = 1 THEN replayed END) AS last_replayed_balance,
  max(CASE WHEN k = 1 THEN replayed - reported END) AS drift
FROM o GROUP BY customer_id
"""


def account_floor_breaches(core: DataFrame, customers: DataFrame,
                           floors: dict[str, int] | None = None) -> DataFrame:
    """Accounts whose reported balance was ever below their floor.

    One row per account with its first breach (by booking time, then id), the
    number of breaches and the lowest balance.  Balances above every floor are
    left out before the join.  Null balances break no floor.
    """
    floors = ACCOUNT_FLOORS if floors is None else floors
    floor = (_floor_cents(F.col("account_type"), floors, DEFAULT_FLOOR) / 100).cast(MONEY)
    accounts = customers.select("customer_id", "account_type", floor.alias("floor"))
    highest = max([DEFAULT_FLOOR, *floors.values()])
    first = F.min(F.struct("booked_at", "transaction_id", "balance"))
    return (core.where(F.col("balance") < highest).join(accounts, "customer_id")
            .where("balance < floor").groupBy("customer_id", "account_type", "floor")
            .agg(first.alias("_first"), F.count("*").alias("breaches"), F.min("balance").alias("lowest_balance"))
            .select("customer_id", "account_type", "floor", F.col("_first.transaction_id").alias("first_transaction_id"),
                    F.col("_first.booked_at").alias("first_booked_at"), F.col("_first.balance").alias("first_balance"),
                    "breaches", "lowest_balance"))


ACCOUNT_FLOOR_BREACHES_SQL = """
WITH a AS (SELECT customer_id, account_type, CAST(CASE account_type WHEN 'Savings' THEN 500 WHEN 'Current' THEN -10000
             ELSE 0 END AS DECIMAL(12,2)) AS floor FROM customers),
b AS (SELECT * FROM core_ledger JOIN a USING (customer_id) WHERE balance < floor)
SELECT customer_id, account_type, floor, arg_min(transaction_id, (booked_at, transaction_id)) AS first_transaction_id,
  min(booked_at) AS first_booked_at, arg_min(balance, (booked_at, transaction_id)) AS first_balance,
  count(*) AS breaches, min(balance) AS lowest_balance
FROM b GROUP BY ALL
"""
