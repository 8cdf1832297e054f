"""Results kept between the steps of a job, in the cluster's shared folder.

A table that was written and read back is computed once, has known statistics,
and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
