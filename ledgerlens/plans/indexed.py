"""Store transactions so that looking up a date, a customer or a category reads
only part of them.

Rows are ordered along a Z-curve over the three columns: rows that lie close
together agree in the coarse order of all three.  Parquet keeps the smallest
and largest value of every column for each row group and for each page of a
few thousand rows, and Spark's reader skips those that can't hold the value
sought.  One copy of the data thus serves all three lookups, in files of any size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import TRANSACTIONS, TRANSACTION_COLUMNS

LOOKUP_COLUMNS = ["transaction_date", "customer_id", "category"]

#: Each column is cut into 2 ** CURVE_BITS ranges of about equal weight.
CURVE_BITS = 5

#: Rows whose values set the ranges, about.
RANGE_SAMPLE = 50_000

PAGE_ROWS = 2000


def range_bounds(tx: DataFrame, columns: list[str], bits: int = CURVE_BITS) -> dict[str, list]:
    """The values that cut each column into ranges of about equal weight, from a
    bounded sample of rows.  Ranges shape the layout only, never a result."""
    share = min(1.0, RANGE_SAMPLE / max(tx.count(), 1))
    rows = tx.select(*columns).sample(share, seed=1).limit(2 * RANGE_SAMPLE).collect()
    bounds = {}
    for c in columns:
        values = sorted(row[c] for row in rows if row[c] is not None)
        cuts = {values[len(values) * i >> bits] for i in range(1, 1 << bits)} if values else set()
        bounds[c] = sorted(cuts)
    return bounds


def _range_number(value: Column, cuts: list) -> Column:
    """How many of ``cuts`` lie at or below ``value``; 0 for null."""
    if not cuts:
        return F.lit(0)
    below = F.filter(F.array(*[F.lit(cut) for cut in cuts]), lambda cut: cut <= value)
    return F.size(below)


def curve_position(bounds: dict[str, list], bits: int = CURVE_BITS) -> Column:
    """A row's place on the Z-curve: the bits of its range numbers, interleaved."""
    numbers = [_range_number(F.col(c), cuts) for c, cuts in bounds.items()]
    spread = [F.shiftleft(F.shiftright(n, i).bitwiseAND(F.lit(1)), i * len(numbers) + at)
              for at, n in enumerate(numbers) for i in range(bits)]
    return reduce(Column.bitwiseOR, spread)


def publish_indexed_transactions(tx: DataFrame, path: str) -> DataFrame:
    """Store ``tx`` at ``path`` for lookups by date, customer or category, and
    return it read back.  Every row is stored once, with all its values."""
    rows = tx.select(*TRANSACTION_COLUMNS)
    place = ["_place", *LOOKUP_COLUMNS, "transaction_id"]
    (rows.withColumn("_place", curve_position(range_bounds(rows, LOOKUP_COLUMNS)))
     .repartitionByRange(*place).sortWithinPartitions(*place).drop("_place")
     .write.mode("overwrite").option("parquet.page.row.count.limit", str(PAGE_ROWS)).parquet(path))
    return read_indexed(tx.sparkSession, path)


def read_indexed(spark: SparkSession, path: str) -> DataFrame:
    """The stored table.  Plain equality filters on the lookup columns skip data."""
    return spark.read.schema(TRANSACTIONS).parquet(path)
