"""Publishing, exporting and staging jobs.

* ``publish_tables`` stores transactions partitioned by month, laid out by
  ``layout.write_by_month`` (range-partitioned, sorted by customer inside each
  file), so month filters read only their folders and customer filters skip
  row groups.  Rewriting one month replaces only that
  month (dynamic partition overwrite).
* ``export_clean_csv`` writes the typed table as CSV and reads it back with
  the declared schema.
* ``ingest_raw_files`` stages raw export rows as text, partitioned by landing
  file, so loading a file again replaces its partition instead of doubling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key
from ledgerlens.functions.text import is_blank, trim_ws
from ledgerlens.plans.layout import write_by_month
from ledgerlens.schemas import PUBLISHED, RAW_LANDED, TRANSACTIONS, TRANSACTION_COLUMNS
from ledgerlens.sources.csv_io import read_csv_typed, write_csv


def _monthly(tx: DataFrame) -> DataFrame:
    return tx.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c == "is_outlier" else F.col(c)
                       for c in TRANSACTION_COLUMNS],
                     month_key("transaction_date").alias("month"))


def publish_tables(tx: DataFrame, path: str, months: list[str] | None = None) -> DataFrame:
    """Store ``tx`` partitioned by month below ``path`` and return it read back.

    With ``months`` only those month partitions are rewritten, to nothing where
    ``tx`` has no rows of a month; others stay.  A null is_outlier is stored as 0.
    """
    rows = _monthly(tx)
    if months is not None:
        rows = rows.where(F.col("month").isin(months))
    write_by_month(rows, path, only_given_months=months is not None)
    if months is not None:
        filled = {row.month for row in rows.select("month").distinct().collect()}
        for month in set(months) - filled:
            rows.limit(0).drop("month").write.mode("overwrite").parquet(f"{path}/month={month}")
    return read_published(tx.sparkSession, path)


def read_published(spark, path: str, months: list[str] | None = None) -> DataFrame:
    """Read the published table; a month list prunes partitions at planning time."""
    df = spark.read.schema(PUBLISHED).parquet(path)
    return df.where(F.col("month").isin(months)) if months else df


def export_clean_csv(tx: DataFrame, path: str) -> DataFrame:
    """Write transactions as CSV (header, declared order, last column headed
    Is_Outlier) and return the files read back with the declared schema."""
    write_csv(tx.select(*TRANSACTION_COLUMNS), path, {"is_outlier": "Is_Outlier"})
    return read_csv_typed(tx.sparkSession, path, TRANSACTIONS, line_breaks=True)


def stage_raw_files(raw: DataFrame, path: str) -> DataFrame:
    """Stage raw export rows as text partitioned by source_file.

    Partitions of files present in ``raw`` are replaced, so a file loaded twice
    is staged once.  Rows are range-partitioned on (source_file, received_at,
    transaction_id) first, so each task writes few files and a very large landing file is
    still split over several tasks.
    """
    (raw.select([F.col(f.name) for f in RAW_LANDED.fields])
     .repartitionByRange("source_file", "received_at", "transaction_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(path))
    return raw.sparkSession.read.schema(RAW_LANDED).parquet(path)


def file_load_counts(staged: DataFrame) -> DataFrame:
    """Per landing file: rows, first and last landing time, distinct trimmed ids."""
    tid = trim_ws("transaction_id")
    return (staged.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.count_distinct(F.when(~is_blank("transaction_id"), tid)).alias("distinct_ids")))


def ingest_raw_files(raw: DataFrame, path: str) -> DataFrame:
    """Stage the raw export and report per-file load counts."""
    return file_load_counts(stage_raw_files(raw, path))
