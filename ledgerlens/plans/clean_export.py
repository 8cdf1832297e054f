"""The main job: clean the raw export into the typed transactions table.

Output layout below ``out_dir``:

* ``transactions/`` - the 14-column table, partitioned by ``month``;
* ``quarantine/`` - rows whose date, amount or balance did not parse, with the
  column that failed and its raw text;
* ``clean_stats/`` - the four cleaning counters.

The cleaned rows are computed once and written as parquet to a run folder below
the shared folder, so a lost executor does not force recomputation and the
quarantine and the counters read only the columns they need.  The run folder is
not needed after the job.  Every output replaces its folder, so a rerun after a
stop replaces the output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key
from ledgerlens.operators.cleaning import QUARANTINE_REASON, clean_transactions, cleaning_counters
from ledgerlens.operators.reports import monthly_spend_by_category
from ledgerlens.plans.layout import write_by_month
from ledgerlens.schemas import PUBLISHED, TRANSACTION_COLUMNS
from ledgerlens.session import run_dir


class UnparseableRows(ValueError):
    """Raised by ``clean_raw_export(on_error="raise")`` when rows do not parse."""


def clean_raw_export(raw: DataFrame, out_dir: str, on_error: str = "quarantine"
                     ) -> dict[str, DataFrame]:
    """Run the cleaning job and return the written tables, read back.

    ``on_error="quarantine"`` (the default) sets rows whose date, amount or
    balance does not parse aside in the quarantine table;
    ``on_error="raise"`` stops before writing anything when such rows exist.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    spark = raw.sparkSession
    cleaned_path = run_dir(spark, "cleaned-export")
    clean_transactions(raw).write.parquet(cleaned_path)
    flagged = spark.read.parquet(cleaned_path)
    if on_error == "raise":
        bad = flagged.where(F.col(QUARANTINE_REASON).isNotNull()).count()
        if bad:
            raise UnparseableRows(f"{bad} rows have an unparseable date, amount or balance")
    good = flagged.where(F.col(QUARANTINE_REASON).isNull())
    write_by_month(good.select(*TRANSACTION_COLUMNS, month_key("transaction_date").alias("month")),
                   f"{out_dir}/transactions")
    (flagged.where(F.col(QUARANTINE_REASON).isNotNull())
     .select(*TRANSACTION_COLUMNS, QUARANTINE_REASON, "rejected_text")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    cleaning_counters(flagged).write.mode("overwrite").parquet(f"{out_dir}/clean_stats")
    transactions = spark.read.schema(PUBLISHED).parquet(f"{out_dir}/transactions")
    return {
        "transactions": transactions.select(*TRANSACTION_COLUMNS),
        "quarantine": spark.read.parquet(f"{out_dir}/quarantine"),
        "clean_stats": spark.read.parquet(f"{out_dir}/clean_stats"),
    }


def raw_to_monthly_report(raw: DataFrame) -> DataFrame:
    """Clean the raw export (quarantined rows left out) and report monthly
    spend per category from the result, in one plan."""
    cleaned = clean_transactions(raw).where(F.col(QUARANTINE_REASON).isNull())
    report = monthly_spend_by_category(cleaned)
    return report.withColumn("total_spend", F.round("total_spend", 2).cast("decimal(22,2)"))
