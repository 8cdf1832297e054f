"""Exact and approximate medians per group.

The exact median is always one of the values (never an average of two).  It is
found without gathering a group's values in one task: values are first counted
per (group, value), and those counts are summed per bucket of 100,000 units.  A
running count over the buckets of each group finds the one that holds the wanted
rank; the same is done with the whole units inside it, and then with the values
inside that unit.  So a window sorts at most 100,000 rows of a group for amounts
up to ten thousand million, whatever the number of rows, and a category holding a
third of all rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import broadcast_if_small
from ledgerlens.session import run_dir

#: Widths of the value ranges that are searched for the median, widest first.
BUCKET_WIDTHS = (100_000, 1)


def _kept(df: DataFrame) -> DataFrame:
    path = run_dir(df.sparkSession, "medians")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rank_target(n, side: str):
    # 1-based rank of the median among n sorted values.
    if side == "upper":
        return F.floor(n / 2).cast("bigint") + 1
    if side == "lower":
        return F.floor((n + 1) / 2).cast("bigint")
    raise ValueError(f"side must be 'upper' or 'lower', not {side!r}")


def _at_rank(rows: DataFrame, group_cols: list[str], order: str) -> DataFrame:
    """The row of each group that holds rank ``_rank`` when rows stand for ``_c``
    values each; ``_rank`` becomes the rank within that row."""
    running = Window.partitionBy(*group_cols).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = F.col("_upto") - F.col("_c")
    return (rows.withColumn("_upto", F.sum("_c").over(running))
            .where((before < F.col("_rank")) & (F.col("_rank") <= F.col("_upto")))
            .withColumn("_rank", F.col("_rank") - before).drop("_upto"))


def exact_median(values: DataFrame, group_cols: list[str], value_col: str,
                 side: str = "upper") -> DataFrame:
    """Median of ``value_col`` per ``group_cols``: the upper or lower middle value.

    Returns ``group_cols + [median, value_count]``; rows with a null value are
    ignored and groups without values are absent.  Group keys may be null
    (a null key is its own group).
    """
    counted = (values.where(F.col(value_col).isNotNull())
               .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    return exact_median_counts(counted, group_cols, value_col, "_c", side)


def exact_median_counts(counted: DataFrame, group_cols: list[str], value_col: str,
                        count_col: str, side: str = "upper") -> DataFrame:
    """``exact_median`` from pre-counted rows: one row per (group, value)
    with the number of times the value occurs in ``count_col``.

    The counts are read once for each range of values, so they are kept in the
    shared folder, and so is each step's row per group, which mostly can go to
    every task instead of the counts being shuffled.
    """
    counted = _kept(counted.select(*group_cols, F.col(value_col).alias("_v"), F.col(count_col).alias("_c")))
    totals = counted.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    wanted = totals.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)],
                           "_n", _rank_target(F.col("_n"), side).alias("_rank"))
    same_group = [F.lit(True)] + [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group_cols)]
    found = [f"_g{i}" for i in range(len(group_cols))]
    inside = []
    for width in BUCKET_WIDTHS:
        bucket = F.floor(F.col("_v") / width).cast("bigint")
        rows = counted.join(broadcast_if_small(_kept(wanted)), same_group + inside)
        wanted = _at_rank(rows.groupBy(*found, "_n", "_rank", bucket.alias("_b")).agg(F.sum("_c").alias("_c")),
                          found, "_b").select(*found, "_n", "_rank", F.col("_b").alias("_in"))
        inside = [bucket == F.col("_in")]
    values = counted.join(broadcast_if_small(_kept(wanted)), same_group + inside).select(*group_cols, "_v", "_c", "_n", "_rank")
    return _at_rank(values, group_cols, "_v").select(
        *group_cols, F.col("_v").alias("median"), F.col("_n").alias("value_count"))


#: Quantile that selects the upper middle value (zero-based position n div 2):
#: the sketch returns the smallest value whose rank reaches q * n.
UPPER_MIDDLE = 0.5 + 1e-9


def approx_median(values: DataFrame, group_cols: list[str], value_col: str,
                  accuracy: int = 10000) -> DataFrame:
    """Median per group from a bounded-memory quantile sketch.

    The rank error is at most about ``1/accuracy`` of the group size, and the
    sketch's size is independent of the number of rows.  ``value_count`` is exact.
    """
    v = F.col(value_col)
    return (values.where(v.isNotNull()).groupBy(*group_cols)
            .agg(F.percentile_approx(v, UPPER_MIDDLE, accuracy).alias("median"),
                 F.count(F.lit(1)).alias("value_count")))
