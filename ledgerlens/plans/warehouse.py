"""Loading into the warehouse: reference tables and the SQL-rules load.

Loads append only keys the target lacks, so existing rows always win and
loading the same batch twice adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key, parse_date
from ledgerlens.functions.text import is_blank, trim_ws
from ledgerlens.operators.cleaning import clean_transactions_sql, raw_label_medians
from ledgerlens.plans.layout import write_by_month
from ledgerlens.schemas import BRANCHES, CUSTOMERS, EXPORT_COLUMNS, PUBLISHED, TRANSACTION_COLUMNS


def write_warehouse(tx: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write transactions to the month-partitioned warehouse table at ``path``."""
    write_by_month(tx.select(*TRANSACTION_COLUMNS, month_key("transaction_date").alias("month")),
                   path, mode)


def read_warehouse(spark, path: str) -> DataFrame:
    return spark.read.schema(PUBLISHED).parquet(path).select(*TRANSACTION_COLUMNS)


def append_counted(rows: DataFrame, path: str) -> int:
    """Append transactions to the warehouse table at ``path``; returns how many."""
    spark = rows.sparkSession
    before = read_warehouse(spark, path).count()
    write_warehouse(rows, path, mode="append")
    return read_warehouse(spark, path).count() - before


def insert_ignore(target_path: str, batch: DataFrame, key: str = "transaction_id") -> int:
    """Append the rows of ``batch`` (one per key) whose key the target lacks and
    return their number."""
    existing = read_warehouse(batch.sparkSession, target_path).select(key)
    return append_counted(batch.join(existing, key, "left_anti"), target_path)


def earliest_unseen(raw: DataFrame, known: DataFrame) -> DataFrame:
    """The earliest-received raw row with a valid date of each id that ``known`` lacks.

    Rows of equal ``received_at`` go by source file, then by their 13 texts.
    Known ids leave before the rows are grouped, and groups are reduced
    before the shuffle, so a much repeated id costs one row per task.
    """
    dated = raw.where(~is_blank("transaction_id") & parse_date("transaction_date").isNotNull())
    ids = known.select(F.col("transaction_id").alias("_id"))
    first = F.min(F.struct("received_at", "source_file", *EXPORT_COLUMNS)).alias("_first")
    return (dated.withColumn("_id", trim_ws("transaction_id")).join(ids, "_id", "left_anti")
            .groupBy("_id").agg(first).select("_first.*"))


def load_raw_batch(raw: DataFrame, warehouse_path: str) -> dict[str, int]:
    """Append one raw export to the warehouse by the SQL rules.

    Rows whose date does not parse are rejected, and rows without an id left
    out.  Ids already in the warehouse are ignored; each other id takes its
    earliest-received row.  Only those rows are cleaned, with medians over all
    raw rows.  Returns the counts inserted, ignored and rejected (raw rows).
    """
    date = parse_date("transaction_date")
    counts = raw.agg(F.count_if(date.isNull()).alias("rejected"),
                     F.count_if(date.isNotNull() & ~is_blank("transaction_id")).alias("valid")).first()
    rows = earliest_unseen(raw, read_warehouse(raw.sparkSession, warehouse_path))
    inserted = append_counted(clean_transactions_sql(rows, medians=raw_label_medians(raw)), warehouse_path)
    return {"inserted": inserted, "ignored": counts["valid"] - inserted,
            "rejected": counts["rejected"]}


def sql_clean_load(raw: DataFrame, posted: DataFrame, warehouse_path: str,
                   report_path: str | None = None) -> tuple[DataFrame, dict]:
    """Seed a warehouse with ``posted``, load the raw export into it by the SQL
    rules and return the warehouse read back with the load counts.

    With ``report_path`` the counts are also written there as a one-row table
    (inserted, ignored, rejected).
    """
    spark = raw.sparkSession
    write_warehouse(posted, warehouse_path)
    report = load_raw_batch(raw, warehouse_path)
    if report_path:
        spark.createDataFrame([(report["inserted"], report["ignored"], report["rejected"])],
                              "inserted bigint, ignored bigint, rejected bigint") \
            .write.mode("overwrite").parquet(report_path)
    return read_warehouse(spark, warehouse_path), report


# ------------------------------------------------------------ reference tables

def key_report(df: DataFrame, table: str, key: str, orphans: Column | None = None) -> DataFrame:
    """rows, null_keys, repeated_keys (rows beyond the first per repeated key), orphan_refs."""
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .select(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).scalar())
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col(key).isNull()).cast("bigint").alias("null_keys")).select(
        F.lit(table).alias("table_name"), "rows", "null_keys",
        repeated.cast("bigint").alias("repeated_keys"),
        (orphans if orphans is not None else F.lit(0)).cast("bigint").alias("orphan_refs"))


def reference_report(branches: DataFrame, customers: DataFrame) -> DataFrame:
    """Key and reference checks of the branch and customer tables."""
    codes = branches.select("branch_code").where(F.col("branch_code").isNotNull())
    orphan_rows = (customers.where(F.col("branch_code").isNotNull())
                   .join(codes, "branch_code", "left_anti")
                   .select(F.count(F.lit(1))).scalar())
    return reduce(DataFrame.unionByName, [
        key_report(branches, "branches", "branch_code"),
        key_report(customers, "customers", "customer_id", orphan_rows),
    ])


def load_reference_tables(branches: DataFrame, customers: DataFrame,
                          out_dir: str) -> tuple[DataFrame, bool]:
    """Check the branch and customer tables and publish them below ``out_dir``.

    Nothing is published when a key is null or repeated.  Orphan branch
    references are kept; a null opening_balance is stored as 0.  Returns the
    check report and whether the tables were published.
    """
    report = reference_report(branches, customers)
    problems = report.where((F.col("null_keys") > 0) | (F.col("repeated_keys") > 0)).count()
    if problems:
        return report, False
    branches.select([F.col(f.name).cast(f.dataType) for f in BRANCHES.fields]).write.mode(
        "overwrite").parquet(f"{out_dir}/branches")
    (customers.select([F.coalesce(F.col(f.name), F.lit(0)).cast(f.dataType).alias(f.name)
                       if f.name == "opening_balance" else F.col(f.name).cast(f.dataType)
                       for f in CUSTOMERS.fields])
     .write.mode("overwrite").parquet(f"{out_dir}/customers"))
    return report, True
