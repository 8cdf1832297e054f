"""Declared schemas of the bank tables.

Tables are always read with these schemas, never with an inferred one.  The
raw export keeps every export column as text so that no defect is lost before
the cleaning job looks at it.
"""

from __future__ import annotations

from pyspark.sql import types as T

BRANCHES = T.StructType([
    T.StructField("branch_code", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("age", T.ShortType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("branch_code", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("opening_balance", T.DecimalType(12, 2)),
])

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("transaction_time", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("balance_after_transaction", MONEY),
    T.StructField("city", T.StringType()),
    T.StructField("payment_mode", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_outlier", T.IntegerType()),
])

#: The 13 text columns of a raw export file, in file order.
EXPORT_COLUMNS = [f.name for f in TRANSACTIONS.fields if f.name != "is_outlier"]

#: What landing adds to the export's texts.
LANDING_COLUMNS = ["source_file", "received_at"]

RAW_EXPORT = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])

#: The raw export as landed: the 13 texts plus the landing file and time.
RAW_LANDED = T.StructType(RAW_EXPORT.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

#: The published transactions table: the 14 columns plus its 'yyyy-MM' partition column.
PUBLISHED = T.StructType(TRANSACTIONS.fields + [T.StructField("month", T.StringType())])

#: What the core system booked.
CORE_LEDGER = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("signed_amount", MONEY),
    T.StructField("balance", T.DecimalType(14, 2)),
])

SCHEMAS = {
    "branches": BRANCHES,
    "customers": CUSTOMERS,
    "txn_posted": TRANSACTIONS,
    "txn_raw": RAW_LANDED,
    "core_ledger": CORE_LEDGER,
}

#: Declared text widths and NOT NULL flags, (column, width or None, not_null).
COLUMN_RULES = {
    "branches": [
        ("branch_code", 5, True), ("branch_name", 60, True), ("city", 40, True),
        ("region", 20, True),
    ],
    "customers": [
        ("customer_id", 8, True), ("customer_name", 80, True), ("gender", 1, False),
        ("city", 40, True), ("branch_code", 5, False), ("account_type", 20, True),
        ("opening_balance", None, True),
    ],
    "txn_posted": [
        ("transaction_id", 10, True), ("customer_id", 8, True), ("customer_name", 80, True),
        ("account_type", 20, True), ("transaction_date", None, True),
        ("transaction_type", 20, False), ("category", 30, False), ("city", 40, False),
        ("payment_mode", 20, False), ("status", 20, False), ("is_outlier", None, True),
    ],
}

#: Range rules, (table, column, low, high): customers.age is an unsigned tiny integer.
RANGE_RULES = [("customers", "age", 0, 255)]


def conform(df, schema: T.StructType | str):
    """Select and cast ``df``'s columns to ``schema`` (a StructType or DDL)."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
