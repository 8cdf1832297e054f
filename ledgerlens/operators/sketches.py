"""Approximate aggregates with bounded memory per group.

Exact medians and distinct counts need either a shuffle of every distinct
value or a buffer that grows with the data.  These variants use Spark's
mergeable sketches instead (a Greenwald-Khanna quantile summary and
HyperLogLog++), so each partial aggregate has a fixed size whatever the
number of rows.  Counts reported next to them are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key
from ledgerlens.operators.cleaning import category_values
from ledgerlens.operators.medians import approx_median
from ledgerlens.operators.reports import spend_rows
from ledgerlens.schemas import MONEY

#: Quantile sketch accuracy: the rank error is at most about 1/accuracy of n.
QUANTILE_ACCURACY = 10000
#: HyperLogLog++ relative standard deviation.
DISTINCT_RSD = 0.005


def approx_category_median(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median amount per category label plus the overall row."""
    values = category_values(raw)
    per_category = approx_median(values, ["category"], "amount", accuracy)
    overall = approx_median(values.select("amount"), [], "amount", accuracy).select(
        F.lit(None).cast("string").alias("category"), "median", "value_count")
    return (per_category.unionByName(overall)
            .select("category", F.col("median").cast(MONEY).alias("median_amount"),
                    F.col("value_count").cast("bigint").alias("value_count")))


def approx_distinct_customers_monthly(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers per month, with the exact row count."""
    return (tx.groupBy(month_key("transaction_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers"),
                 F.count(F.lit(1)).alias("rows")))


def approx_amount_percentiles(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of spend amounts per category."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (spend_rows(tx).where(F.col("amount").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n",
                    *[F.col("_q")[i].cast(MONEY).alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))
