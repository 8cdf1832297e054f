"""Physical layout of the month-partitioned transactions tables.

Rows are range-partitioned on (month, customer_id, transaction_id) before the
write, so each task writes one contiguous slice: a month is spread over as
many files as its size needs, the number of files stays close to the number
of tasks (not tasks times months), and an account holding a large share of a
month is split across tasks because the id is part of the range key.  Inside
each file rows are sorted by customer, so customer filters skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.operators.packing import pack, unpacked

LAYOUT_KEY = ["month", "customer_id", "transaction_id"]


def write_by_month(rows: DataFrame, path: str, mode: str = "overwrite",
                   only_given_months: bool = False, ranged: bool = False) -> None:
    """Write rows (with a ``month`` column) partitioned by month.

    With ``only_given_months`` the overwrite replaces only the months present
    in ``rows`` (dynamic partition overwrite); otherwise ``mode`` applies to
    the whole table, whatever the session's own overwrite mode is.  ``ranged``
    says that the rows are range-partitioned and sorted on LAYOUT_KEY already.
    """
    if not ranged:
        moved = pack(rows, LAYOUT_KEY).repartitionByRange(*LAYOUT_KEY).sortWithinPartitions(*LAYOUT_KEY)
        rows = moved.select(*unpacked(rows, LAYOUT_KEY))
    (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic" if only_given_months else "static")
     .option("compression", "zstd").partitionBy("month").parquet(path))
