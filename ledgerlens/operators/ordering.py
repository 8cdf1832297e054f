"""Global positions and dense ranks without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  The
helpers here number rows across the whole table in parallel instead: the rows
are range-partitioned on the ordering (balanced by sampling, so a hot account
is split across ranges), numbered inside each range, and shifted by the sizes
of the ranges before them.  The only single-task step works on one row per
range, a number fixed by configuration.  The range-partitioned rows are
checkpointed to the shared folder so both uses see the same ranges, even after
an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sequence_number(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions
    to be reproducible.
    """
    shared_dir(df.sparkSession)
    n = partitions or _partitions(df)
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order)
    return (ranged.withColumn("_local", F.row_number().over(within))
            .join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_offset"))


def dense_rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Add ``name``: the dense rank of ``value`` in descending order, nulls last.

    The distinct values are numbered with ``sequence_number`` and joined back,
    so equal values share a rank and no window spans the whole table.
    """
    distinct = df.select(value).distinct()
    ranked = sequence_number(distinct, [F.col(value).desc_nulls_last()], "_dense")
    return (df.join(ranked, df[value].eqNullSafe(ranked[value]), "left")
            .drop(ranked[value])
            .withColumn(name, F.col("_dense").cast("int")).drop("_dense"))
