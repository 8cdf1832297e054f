"""Test the cleaner on a whole table: dirty typed transactions, clean them
again, and report for every column what came back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_blank, trim_ws
from ledgerlens.operators.cleaning import QUARANTINE_REASON, clean_transactions, materialised_medians, typed_transactions
from ledgerlens.operators.synthetic import DEFECT_RATES, corrupt_transactions, inject_duplicates
from ledgerlens.schemas import EXPORT_COLUMNS

#: Shares of rows, in thousandths, where they differ from those of dirty test data.
ROUND_TRIP_RATES = {"blank_category": 30, "blank_payment_mode": 20, "blank_amount": 35}
COPIES = 25

TRACED = [c for c in EXPORT_COLUMNS if c != "transaction_id"]


def cleaning_round_trip(tx: DataFrame, out_dir: str, rates: dict[str, int] | None = None, copies: int = COPIES) -> DataFrame:
    """Write ``tx`` as a dirty export to ``out_dir``, clean it, and count per
    column how its values fared.

    ``rates`` replaces entries of DEFECT_RATES and ROUND_TRIP_RATES; ``copies``
    is the share of rows delivered twice.  Each row falls under one count:
    ``quarantined`` (the cleaner set the row aside), ``blanked`` (the text was
    blank), ``restored`` (the value is that which the undamaged text gives) or
    ``wrong`` (any other value, and rows lost or doubled).
    """
    spark = tx.sparkSession
    damaged = corrupt_transactions(tx, ROUND_TRIP_RATES | (rates or {}))
    inject_duplicates(damaged, first_rate=copies).write.mode("overwrite").parquet(f"{out_dir}/dirty_export")
    dirty = spark.read.schema(damaged.schema).parquet(f"{out_dir}/dirty_export")
    key = trim_ws("transaction_id").alias("_id")
    texts = dirty.groupBy(key).agg(*[F.bool_and(is_blank(c)).alias(f"_blank_{c}") for c in TRACED])
    cleaned = clean_transactions(dirty).groupBy(F.col("transaction_id").alias("_id")).agg(
        F.count("*").alias("_rows"), F.bool_or(F.col(QUARANTINE_REASON).isNotNull()).alias("_aside"),
        F.first(F.struct(*TRACED)).alias("_got"))
    undamaged = corrupt_transactions(tx, dict.fromkeys(DEFECT_RATES, 0))
    wanted = typed_transactions(undamaged, materialised_medians(undamaged)).select(
        F.col("transaction_id").alias("_id"), F.struct(*TRACED).alias("_want"))
    traced = wanted.join(texts, "_id", "left").join(cleaned, "_id", "left")
    counts = traced.agg(F.count("*").alias("rows"), *[
        F.count_if(_outcome(c) == outcome).alias(f"{c}.{outcome}") for c in TRACED for outcome in OUTCOMES])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows"), *[F.col(f"`{c}.{o}`").cast("bigint").alias(o) for o in OUTCOMES])
        for c in TRACED])))


OUTCOMES = ["quarantined", "blanked", "restored", "wrong"]


def _outcome(column: str) -> Column:
    one = F.coalesce(F.col("_rows") == 1, F.lit(False))
    return (F.when(one & F.col("_aside"), "quarantined").when(one & F.col(f"_blank_{column}"), "blanked")
            .when(one & F.col(f"_got.{column}").eqNullSafe(F.col(f"_want.{column}")), "restored").otherwise("wrong"))
