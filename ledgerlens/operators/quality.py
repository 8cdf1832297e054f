"""Data-quality checks: missing values, duplicates, date shapes, text
amounts, outliers, keys, references, declared widths and allowed labels.

Checks on one table are computed in a single scan with conditional counts
(``count_if``) wherever the check is a per-row predicate; only the
duplicate and key checks need a grouping.  Empty input gives zero counts,
never nulls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import labels as L
from ledgerlens.functions.parse import parse_decimal, strip_amount_text
from ledgerlens.functions.text import is_blank, trim_ws
from ledgerlens.operators.cleaning import quarantine_reason
from ledgerlens.schemas import COLUMN_RULES, MONEY, RANGE_RULES

OUTLIER_THRESHOLD = 1_000_000

#: Textual shapes of the four date layouts (D a digit, L an ASCII letter).
DATE_SHAPES = {
    "yyyy_mm_dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "dd_mm_yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "mm_dd_yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z",
    "dd_mon_yyyy": r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z",
}

#: Columns checked for duplicates by the duplicate-row check.
DUPLICATE_KEY = ["transaction_id", "customer_id", "transaction_date", "transaction_time",
                 "amount", "payment_mode", "status"]

#: Allowed labels per column of the typed transactions table.
ALLOWED_VALUES = {
    "transaction_type": L.TRANSACTION_TYPES,
    "account_type": L.ACCOUNT_TYPES,
    "category": L.CATEGORIES + [L.UNCATEGORIZED],
    "payment_mode": L.PAYMENT_MODES + [L.UNKNOWN],
    "status": L.STATUSES + [L.UNKNOWN],
}


def _count(cond: Column, name: str) -> Column:
    return F.count_if(cond).cast("bigint").alias(name)


def _total(name: str = "total_rows") -> Column:
    return F.count(F.lit(1)).cast("bigint").alias(name)


def missing_value_counts() -> list[Column]:
    return [_count(is_blank("category"), "missing_category"),
            _count(is_blank("payment_mode"), "missing_payment_mode"),
            _count(is_blank("amount"), "missing_amount")]


def dq_missing_values(raw: DataFrame) -> DataFrame:
    """Rows with a blank category, payment mode or amount, and all rows."""
    return raw.agg(*missing_value_counts(), _total())


DQ_MISSING_VALUES_SQL = r"""
SELECT count_if(coalesce(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = '', true)) AS missing_category,
  count_if(coalesce(trim(payment_mode, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = '', true)) AS missing_payment_mode,
  count_if(coalesce(trim(amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = '', true)) AS missing_amount,
  count(*) AS total_rows
FROM txn_raw
"""


def dq_duplicate_rows(raw: DataFrame, key: list[str] = DUPLICATE_KEY) -> DataFrame:
    """Groups of raw rows equal on ``key`` (raw texts, nulls equal) with more than one row."""
    return (raw.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DQ_DUPLICATE_ROWS_SQL = """
SELECT transaction_id, customer_id, transaction_date, transaction_time, amount, payment_mode, status,
  count(*) AS copies FROM txn_raw GROUP BY ALL HAVING count(*) > 1
"""


def date_shape_counts(prefix: str = "") -> list[Column]:
    d = F.col("transaction_date")
    return [_count(d.rlike(shape), prefix + name) for name, shape in DATE_SHAPES.items()]


def dq_date_formats(raw: DataFrame) -> DataFrame:
    """Rows whose untrimmed date text wholly matches each of the four shapes."""
    return raw.agg(*date_shape_counts(), _total())


DQ_DATE_FORMATS_SQL = r"""
SELECT count_if(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS yyyy_mm_dd,
  count_if(regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')) AS dd_mm_yyyy,
  count_if(regexp_full_match(transaction_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')) AS mm_dd_yyyy,
  count_if(regexp_full_match(transaction_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')) AS dd_mon_yyyy,
  count(*) AS total_rows
FROM txn_raw
"""


def is_text_amount(c="amount") -> Column:
    a = F.col(c) if isinstance(c, str) else c
    return F.coalesce(a.contains("₹") | a.contains(","), F.lit(False))


def dq_text_amounts(raw: DataFrame) -> DataFrame:
    """Rows whose amount text carries a rupee sign or a thousands comma."""
    return raw.where(is_text_amount()).select("transaction_id", "amount")


DQ_TEXT_AMOUNTS_SQL = """
SELECT transaction_id, amount FROM txn_raw WHERE contains(amount, '₹') OR contains(amount, ',')
"""


def parsed_amount_value(c="amount") -> Column:
    """Amount text without rupee signs and commas, read as a decimal number."""
    return parse_decimal(strip_amount_text(c), MONEY)


def is_outlier_amount(threshold=OUTLIER_THRESHOLD) -> Column:
    """True where the amount as written is strictly above ``threshold``, even if
    it is too large or too fine for the money type."""
    written = parse_decimal(strip_amount_text("amount"), "decimal(38,6)")
    return F.coalesce(written > F.lit(threshold), F.lit(False))


def dq_outlier_amounts(raw: DataFrame, threshold=OUTLIER_THRESHOLD) -> DataFrame:
    """Rows whose amount is strictly above ``threshold``, as written.

    ``parsed_amount`` is null where the amount is too large for the money type.
    """
    return (raw.where(is_outlier_amount(threshold))
            .select("transaction_id", "customer_id", "category", "amount",
                    parsed_amount_value().alias("parsed_amount")))


DQ_OUTLIER_AMOUNTS_SQL = """
SELECT transaction_id, customer_id, category, amount,
  TRY_CAST(trim(replace(replace(amount, '₹', ''), ',', '')) AS DECIMAL(12,2)) AS parsed_amount
FROM txn_raw WHERE TRY_CAST(trim(replace(replace(amount, '₹', ''), ',', '')) AS DECIMAL(12,2)) > 1000000
"""


def _key_problems(df: DataFrame, table: str, key: Column) -> DataFrame:
    return (df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("key_value").isNull() | (F.col("rows") > 1))
            .select(F.lit(table).alias("table_name"), "key_value", "rows"))


def dq_primary_keys(branches: DataFrame, customers: DataFrame, tx: DataFrame,
                    raw: DataFrame) -> DataFrame:
    """Null or repeated primary keys of every table (raw ids trimmed)."""
    parts = [
        _key_problems(branches, "branches", F.col("branch_code")),
        _key_problems(customers, "customers", F.col("customer_id")),
        _key_problems(tx, "txn_posted", F.col("transaction_id")),
        _key_problems(raw, "txn_raw", trim_ws("transaction_id")),
    ]
    return reduce(DataFrame.unionByName, parts)


DQ_PRIMARY_KEYS_SQL = """
SELECT 'branches' AS table_name, branch_code AS key_value, count(*) AS rows FROM branches GROUP BY 2
  HAVING branch_code IS NULL OR count(*) > 1
UNION ALL SELECT 'customers', customer_id, count(*) FROM customers GROUP BY 2
  HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'txn_posted', transaction_id, count(*) FROM txn_posted GROUP BY 2
  HAVING transaction_id IS NULL OR count(*) > 1
UNION ALL SELECT 'txn_raw', trim(transaction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), count(*)
  FROM txn_raw GROUP BY 2
  HAVING trim(transaction_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) IS NULL OR count(*) > 1
"""


def _orphans(child: DataFrame, key: Column, parent: DataFrame, parent_key: str,
             relation: str) -> DataFrame:
    counted = (child.select(key.alias("key_value")).where(F.col("key_value").isNotNull())
               .groupBy("key_value").agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_key).alias("key_value")).where(F.col("key_value").isNotNull())
    return (counted.join(parents, "key_value", "left_anti")
            .select(F.lit(relation).alias("relation"), "key_value", "rows"))


def dq_foreign_keys(branches: DataFrame, customers: DataFrame, tx: DataFrame,
                    raw: DataFrame) -> DataFrame:
    """Child keys with no parent row; child rows are counted per key first,
    so the anti join sees one row per distinct key."""
    return reduce(DataFrame.unionByName, [
        _orphans(customers, F.col("branch_code"), branches, "branch_code", "customer_branch"),
        _orphans(tx, F.col("customer_id"), customers, "customer_id", "posted_customer"),
        _orphans(raw, trim_ws("customer_id"), customers, "customer_id", "raw_customer"),
    ])


DQ_FOREIGN_KEYS_SQL = """
SELECT 'customer_branch' AS relation, branch_code AS key_value, count(*) AS rows FROM customers c
  WHERE branch_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_code = c.branch_code) GROUP BY 2
UNION ALL SELECT 'posted_customer', customer_id, count(*) FROM txn_posted t
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id) GROUP BY 2
UNION ALL SELECT 'raw_customer', k, count(*) FROM (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS k FROM txn_raw) r
  WHERE k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.k) GROUP BY 2
"""


def _constraint_checks(df: DataFrame, table: str) -> DataFrame:
    checks = []
    for column, width, not_null in COLUMN_RULES[table]:
        if not_null:
            checks.append((column, "not_null", F.col(column).isNull()))
        if width is not None:
            checks.append((column, "width", F.char_length(F.col(column)) > width))
    for rule_table, column, low, high in RANGE_RULES:
        if rule_table == table:
            checks.append((column, "range", (F.col(column) < low) | (F.col(column) > high)))
    counts = df.agg(*[_count(F.coalesce(cond, F.lit(False)), f"c{i}")
                      for i, (_, _, cond) in enumerate(checks)])
    stack = ", ".join(f"'{column}', '{rule}', c{i}" for i, (column, rule, _) in enumerate(checks))
    return counts.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(checks)}, {stack}) AS (column_name, rule, violations)")


def dq_column_constraints(branches: DataFrame, customers: DataFrame, tx: DataFrame) -> DataFrame:
    """NOT NULL, width and range violations per column of the typed tables,
    one row per rule even when nothing fails (one scan per table)."""
    return reduce(DataFrame.unionByName, [
        _constraint_checks(branches, "branches"),
        _constraint_checks(customers, "customers"),
        _constraint_checks(tx, "txn_posted"),
    ])


def dq_allowed_values(tx: DataFrame, allowed: dict[str, list[str]] = ALLOWED_VALUES) -> DataFrame:
    """Label values outside their allowed list (null included), with row counts."""
    columns = list(allowed)
    stacked = tx.select(*columns).unpivot([], columns, "column_name", "value")
    ok = F.lit(False)
    for column, values in allowed.items():
        ok = ok | ((F.col("column_name") == column) & F.col("value").isin(values))
    return (stacked.where(~F.coalesce(ok, F.lit(False)))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


DQ_ALLOWED_VALUES_SQL = """
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'transaction_type' AS column_name, transaction_type AS value FROM txn_posted
    WHERE transaction_type IS NULL OR transaction_type NOT IN ('Debit','Credit','Transfer','Withdrawal','Deposit')
  UNION ALL SELECT 'account_type', account_type FROM txn_posted
    WHERE account_type IS NULL OR account_type NOT IN ('Savings','Current','Credit Card')
  UNION ALL SELECT 'category', category FROM txn_posted
    WHERE category IS NULL OR category NOT IN ('Groceries','Dining','Fuel & Transport','Shopping','Utilities','Rent',
      'Entertainment','Travel','Healthcare','Investment','Loan Payment','Salary','Refund','Personal Transfer',
      'Cash Withdrawal','Cash Deposit','Uncategorized')
  UNION ALL SELECT 'payment_mode', payment_mode FROM txn_posted
    WHERE payment_mode IS NULL OR payment_mode NOT IN ('UPI','Card','Net Banking','Cash','Cheque','Unknown')
  UNION ALL SELECT 'status', status FROM txn_posted
    WHERE status IS NULL OR status NOT IN ('Success','Failed','Pending','Unknown')
) GROUP BY ALL
"""


def load_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()])


LOAD_ROW_COUNTS_SQL = """
SELECT 'branches' AS table_name, count(*) AS row_count FROM branches
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'txn_posted', count(*) FROM txn_posted
UNION ALL SELECT 'txn_raw', count(*) FROM txn_raw
"""


def profile_counts(raw: DataFrame, threshold=OUTLIER_THRESHOLD,
                   duplicate_groups: DataFrame | None = None) -> DataFrame:
    """One row per profile check over the raw export: check name and row count.

    The per-row checks come from one scan; ``duplicate_groups`` (the output
    of ``dq_duplicate_rows``, for example as written by a job) is counted for
    the duplicate check and computed from ``raw`` when not given.
    """
    one_pass = raw.agg(
        _total(), *missing_value_counts(), *date_shape_counts("date_"),
        _count(is_text_amount(), "text_amounts"),
        _count(is_outlier_amount(threshold), "outlier_amounts"))
    groups = dq_duplicate_rows(raw) if duplicate_groups is None else duplicate_groups
    names = ["total_rows", "missing_category", "missing_payment_mode", "missing_amount",
             "duplicate_groups", "date_yyyy_mm_dd", "date_dd_mm_yyyy", "date_mm_dd_yyyy",
             "date_dd_mon_yyyy", "text_amounts", "outlier_amounts"]
    with_dups = one_pass.withColumn("duplicate_groups",
                                    groups.select(F.count(F.lit(1))).scalar().cast("bigint"))
    stack = ", ".join(f"'{n}', {n}" for n in names)
    return with_dups.selectExpr(f"stack({len(names)}, {stack}) AS (check, rows)")


def flagged_amount_rows(raw: DataFrame, threshold=OUTLIER_THRESHOLD) -> DataFrame:
    """The rows listed by the text-amount and outlier checks, in one pass:
    transaction_id, customer_id, category, amount, parsed_amount and check
    ('text_amounts' or 'outlier_amounts'; a row can appear under both)."""
    parsed = parsed_amount_value()
    checks = F.filter(F.array(F.when(is_text_amount(), F.lit("text_amounts")),
                              F.when(is_outlier_amount(threshold), F.lit("outlier_amounts"))),
                      lambda c: c.isNotNull())
    return (raw.select("transaction_id", "customer_id", "category", "amount",
                       parsed.alias("parsed_amount"), checks.alias("_checks"))
            .where(F.size("_checks") > 0)
            .select("*", F.explode("_checks").alias("check")).drop("_checks"))


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaner would quarantine, per landing file and failing
    column, with one example of the rejected text, so bad files can be sent
    back to their producer.  Copies are counted as delivered."""
    reason = quarantine_reason()
    rejected = (F.when(reason == "transaction_date", F.col("transaction_date"))
                .when(reason == "amount", F.col("amount"))
                .otherwise(F.col("balance_after_transaction")))
    return (raw.select("source_file", reason.alias("quarantine_reason"), rejected.alias("_text"))
            .where(F.col("quarantine_reason").isNotNull())
            .groupBy("source_file", "quarantine_reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("_text").alias("example_text")))
