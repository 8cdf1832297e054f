"""Merge corrections and late rows of the raw export into the warehouse table,
and keep the saved monthly summary right after each merge.

A merge finds the newest usable version of every exported transaction, compares
it with the stored row, and rewrites only the months that lose or gain a
changed row.  A corrected date moves a row from one month to another.

Replacing a month is not atomic, so a merge prepares everything first, in a
journal beside the warehouse:

* ``log/`` - the steps that each merge has finished, one small row for each;
* ``changes/merge=<n>/`` - the old and new version of every changed row;
* ``before/merge=<n>/`` - the full contents of the months it touches, as they were;
* ``quarantine/merge=<n>/`` - raw rows whose date, amount or balance does not parse;
* ``summary/merge=<n>/`` - the monthly summary as it stands after the merge.

If a merge stops after its months were prepared, the next call finishes it from
the journal before it looks at new rows.  If it stops earlier, the warehouse
was not touched and the next call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key
from ledgerlens.functions.text import is_blank, trim_ws
from ledgerlens.operators.cleaning import (OUTLIER_THRESHOLD, QUARANTINE_REASON, materialised_medians,
                                           outlier_flag, quarantine_reason, typed_transactions)
from ledgerlens.operators.packing import join_texts, pack, split_texts, unpacked
from ledgerlens.operators.reports import spend_rows
from ledgerlens.operators.sizing import broadcast_if_small
from ledgerlens.plans.layout import LAYOUT_KEY, write_by_month
from ledgerlens.plans.warehouse import read_warehouse
from ledgerlens.schemas import EXPORT_COLUMNS, MONEY_SUM, PUBLISHED, TRANSACTION_COLUMNS
from ledgerlens.sources.tables import read_or_empty

PREPARED, MERGED, SUMMARISED = "prepared", "merged", "summarised"


# ------------------------------------------------------------------ the journal

def finished_steps(spark: SparkSession, journal: str) -> dict[int, set[str]]:
    """The steps that each merge has finished, by merge number."""
    steps: dict[int, set[str]] = {}
    for row in read_or_empty(spark, f"{journal}/log", "merge int, step string").collect():
        steps.setdefault(row.merge, set()).add(row.step)
    return steps


def _record(spark: SparkSession, journal: str, merge: int, step: str) -> None:
    (spark.range(1).select(F.lit(merge).alias("merge"), F.lit(step).alias("step"))
     .coalesce(1).write.mode("append").parquet(f"{journal}/log"))


def _keep(df: DataFrame, path: str) -> DataFrame:
    """Write a part of the journal, replacing what a stopped merge left, and read it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ the merge

def newest_usable(raw: DataFrame) -> DataFrame:
    """For each trimmed id (``_id``) the raw row received last, of those that parse.

    Rows of equal ``received_at`` go by source file, then by their 13 texts.
    Rows are compared before the shuffle too, so an id delivered many times
    costs one row per task.
    """
    texts = ["source_file", *EXPORT_COLUMNS]
    newest = F.max(F.struct("received_at", join_texts(texts).alias("texts"))).alias("_newest")
    return (raw.where(~is_blank("transaction_id") & quarantine_reason().isNull())
            .groupBy(trim_ws("transaction_id").alias("_id")).agg(newest).select("_id", "_newest.*")
            .select("_id", "received_at", *split_texts("texts", texts)))


def _merged(column: str) -> Column:
    """The cleaned value, unless its text was blank and the warehouse has one."""
    old, new = F.col(f"_old.{column}"), F.col(column)
    return F.when(F.array_contains("_blank", column) & old.isNotNull(), old).otherwise(new)


def changed_rows(raw: DataFrame, warehouse: DataFrame, threshold=OUTLIER_THRESHOLD) -> DataFrame:
    """What merging ``raw`` changes: ``old`` and ``new``, a transaction each.

    ``old`` is null for an id that the warehouse lacks.  Rows that the merge
    leaves as they are do not appear.
    """
    blank = F.array_compact(F.array(*[F.when(is_blank(c), F.lit(c)) for c in EXPORT_COLUMNS]))
    cleaned = typed_transactions(newest_usable(raw).withColumn("_blank", blank), materialised_medians(raw), threshold)
    details = warehouse.select(*[c for c in TRANSACTION_COLUMNS if c != "transaction_id"])
    stored = pack(warehouse.select(F.col("transaction_id").alias("_id"), *details.columns), ["_id"])
    stored = stored.select("_id", F.struct(*[c for c in stored.columns if c != "_id"]).alias("_stored"))
    old = F.struct(F.col("_id").alias("transaction_id"), *unpacked(details, [], "_stored."))
    # The cleaned rows are dealt out by _id already.  The planner takes a packed text for a short one, so it
    # must not choose a broadcast by size.
    both = cleaned.join(stored.hint("merge"), "_id", "left")
    merged = both.withColumn("_old", F.when(F.col("_stored").isNotNull(), old)).withColumns(
        {c: _merged(c) for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "is_outlier")})
    new = merged.withColumn("is_outlier", outlier_flag(F.col("amount"), threshold))
    return (new.select(F.col("_old").alias("old"), F.struct(*TRANSACTION_COLUMNS).alias("new"))
            .where(~F.col("old").eqNullSafe(F.col("new"))))


def _in_months(months: set[str | None]) -> Column:
    known = F.col("month").isin([m for m in months if m is not None])
    return F.coalesce(known, F.lit(None in months))


def _months_of(changes: DataFrame, version: str) -> set[str | None]:
    """The months of the changed rows' ``old`` or ``new`` versions."""
    months = changes.where(F.col(version).isNotNull()).select(month_key(f"{version}.transaction_date").alias("month"))
    return {row.month for row in months.distinct().collect()}


def _months_after(spark: SparkSession, journal: str, merge: int) -> DataFrame:
    """The new contents of the months that a merge touches, range-partitioned and sorted on LAYOUT_KEY.

    Old versions meet the rows they name in the range of their key, so the rows
    move once, for dropping them and for the layout.
    """
    changes = _changes(spark, journal, merge)
    before = spark.read.schema(PUBLISHED).parquet(f"{journal}/before/merge={merge}")
    new = changes.select("new.*").withColumn("month", month_key("transaction_date"))
    old = changes.where("old IS NOT NULL").select(
        month_key("old.transaction_date").alias("month"), "old.customer_id", "old.transaction_id")
    every = (before.withColumn("_state", F.lit("before")).unionByName(new.withColumn("_state", F.lit("new")))
             .unionByName(old.withColumn("_state", F.lit("replaced")), allowMissingColumns=True))
    replaced = F.bool_or(F.col("_state") == "replaced").over(Window.partitionBy(*LAYOUT_KEY))
    keep = [*LAYOUT_KEY, "_state"]
    return (pack(every, keep).repartitionByRange(*LAYOUT_KEY).withColumn("_replaced", replaced)
            .where((F.col("_state") == "new") | ((F.col("_state") == "before") & ~F.col("_replaced")))
            .sortWithinPartitions(*LAYOUT_KEY).select(*unpacked(every, keep)).drop("_state"))


def _replace_months(spark: SparkSession, warehouse: str, journal: str, merge: int) -> None:
    """Put the merge's months into the warehouse; doing it again gives the same table."""
    rows, changes = _months_after(spark, journal, merge), _changes(spark, journal, merge)
    write_by_month(rows, warehouse, only_given_months=True, ranged=True)
    emptied = _months_of(changes, "old") - _months_of(changes, "new")
    if emptied:
        emptied -= {row.month for row in rows.where(_in_months(emptied)).select("month").distinct().collect()}
    for month in emptied:
        folder = "__HIVE_DEFAULT_PARTITION__" if month is None else month
        rows.limit(0).drop("month").write.mode("overwrite").parquet(f"{warehouse}/month={folder}")
    _record(spark, journal, merge, MERGED)


def _changes(spark: SparkSession, journal: str, merge: int) -> DataFrame:
    version = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in PUBLISHED.fields[:-1])
    return spark.read.schema(f"old struct<{version}>, new struct<{version}>").parquet(f"{journal}/changes/merge={merge}")


def merge_export_corrections(raw: DataFrame, warehouse: str, journal: str) -> int:
    """Merge the newest usable version of every transaction in ``raw`` into the
    month-partitioned table at ``warehouse``; returns the number of changed rows.

    An id new to the warehouse gets the cleaned row.  For a known id every
    column takes the cleaned value, but blank text never replaces a stored
    value.  Merging the same export again changes nothing.
    """
    spark = raw.sparkSession
    steps = finished_steps(spark, journal)
    for merge in sorted(n for n, done in steps.items() if MERGED not in done):
        _replace_months(spark, warehouse, journal, merge)
    merge = max(steps, default=0) + 1
    unread = raw.withColumn(QUARANTINE_REASON, quarantine_reason()).where(F.col(QUARANTINE_REASON).isNotNull())
    _keep(unread, f"{journal}/quarantine/merge={merge}")
    changes = _keep(changed_rows(raw, read_warehouse(spark, warehouse)), f"{journal}/changes/merge={merge}")
    count = changes.count()
    if count:
        touched = _in_months(_months_of(changes, "old") | _months_of(changes, "new"))
        _keep(spark.read.schema(PUBLISHED).parquet(warehouse).where(touched), f"{journal}/before/merge={merge}")
        _record(spark, journal, merge, PREPARED)
        _replace_months(spark, warehouse, journal, merge)
    return count


# ------------------------------------------------------------------ the monthly summary

SUMMARY = "month string, region string, category string, transaction_count bigint, valued bigint, amount decimal(38,2)"
CELL = ["month", "region", "category"]


def _cells(tx: DataFrame, customers: DataFrame, branches: DataFrame, weight: Column) -> DataFrame:
    """Rows, rows with an amount, and amounts of the summary's cells, each row counted ``weight`` times."""
    spend = spend_rows(tx).withColumn("_w", weight)
    per_customer = spend.groupBy(month_key("transaction_date").alias("month"), "customer_id", "category").agg(
        F.sum("_w").alias("transaction_count"), F.sum(F.when(F.col("amount").isNotNull(), F.col("_w"))).alias("valued"),
        F.sum(F.col("amount") * F.col("_w")).alias("amount"))
    return _added(per_customer.join(customers.select("customer_id", "branch_code"), "customer_id")
                  .join(broadcast_if_small(branches.select("branch_code", "region")), "branch_code"))


def _added(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*CELL).agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c)
        for c, t in [("transaction_count", "bigint"), ("valued", "bigint"), ("amount", "decimal(38,2)")]])


def start_summary(warehouse: str, journal: str, customers: DataFrame, branches: DataFrame) -> None:
    """Store the monthly summary of the warehouse as it is before its first merge."""
    spark = customers.sparkSession
    _keep(_cells(read_warehouse(spark, warehouse), customers, branches, F.lit(1)), f"{journal}/summary/merge=0")
    _record(spark, journal, 0, PREPARED)
    _record(spark, journal, 0, MERGED)
    _record(spark, journal, 0, SUMMARISED)


def update_monthly_summary(customers: DataFrame, branches: DataFrame, journal: str) -> DataFrame:
    """Bring the stored summary up to the last merge and return it.

    Each merge takes the old versions of its changed rows out of their cells
    and adds the new ones, so the warehouse itself is not read.  The summary
    after a merge is stored beside the one before it, never over it: repeating
    an update that stopped half-way gives the same summary.
    """
    spark = customers.sparkSession
    steps = finished_steps(spark, journal)
    last = max(n for n, done in steps.items() if SUMMARISED in done)
    summary = spark.read.schema(SUMMARY).parquet(f"{journal}/summary/merge={last}")
    for merge in sorted(n for n, done in steps.items() if n > last and MERGED in done):
        changes = _changes(spark, journal, merge)
        versions = (changes.where("old IS NOT NULL").select("old.*").withColumn("_sign", F.lit(-1))
                    .unionByName(changes.select("new.*").withColumn("_sign", F.lit(1))))
        moved = _cells(versions, customers, branches, F.col("_sign"))
        summary = _keep(_added(summary.unionByName(moved)).where("transaction_count > 0"),
                        f"{journal}/summary/merge={merge}")
        _record(spark, journal, merge, SUMMARISED)
    return summary.select(*CELL, "transaction_count",
                          F.when(F.col("valued") > 0, F.col("amount")).cast(MONEY_SUM).alias("total_spend"))
