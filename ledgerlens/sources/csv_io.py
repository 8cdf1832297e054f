"""CSV readers and writers for export files.

Readers always bind a declared schema by position (the header line is
skipped, never used to infer types).  The staging reader keeps every export
column as text with white space intact and adds the landing file name and
its modification time, taken from the file metadata Spark exposes.

Large files are read in splits by many tasks, which needs every line feed to end
a row.  Pass ``line_breaks=True`` for files whose quoted values hold line breaks;
each file is then read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import RAW_EXPORT, SCHEMAS

#: CSV dialect of the export files: comma separated, double quotes, quotes
#: inside values doubled, white space kept, empty field means null.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


#: Read marker for a quoted empty field (""), told apart from an empty field
#: (null) and turned back into the empty string after reading.
EMPTY_MARKER = "\u0000empty\u0000"


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select([
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def _reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", line_breaks)
            .option("enforceSchema", "true").option("emptyValue", EMPTY_MARKER))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   line_breaks: bool = False) -> DataFrame:
    """Read CSV files with a declared schema, bound by position.

    An empty field is null; a quoted empty field ("") is the empty string.
    """
    return _restore_empty(_reader(spark, line_breaks).option("mode", "FAILFAST").schema(schema).csv(path))


def read_csv_table(spark: SparkSession, path: str, table: str, line_breaks: bool = False) -> DataFrame:
    """Read a bank table (branches, customers or txn_posted) exported as CSV,
    with its declared schema bound by position."""
    return read_csv_typed(spark, path, SCHEMAS[table], line_breaks)


def read_csv_staging(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read raw export CSV files as all-text rows plus source_file and received_at."""
    return (_restore_empty(_reader(spark, line_breaks).schema(RAW_EXPORT).csv(path))
            .select("*", F.col("_metadata.file_name").alias("source_file"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at")))


def write_csv(df: DataFrame, path: str, header_names: dict[str, str] | None = None,
              mode: str = "overwrite") -> None:
    """Write ``df`` as UTF-8 CSV with a header, in its column order.

    ``header_names`` renames columns in the header only (for example
    ``is_outlier`` to ``Is_Outlier``).  Dates are written as yyyy-MM-dd;
    decimals keep their scale.
    """
    renamed = df.select([F.col(c).alias((header_names or {}).get(c, c)) for c in df.columns])
    (renamed.write.mode(mode).options(**CSV_OPTIONS).option("emptyValue", '""')
     .option("dateFormat", "yyyy-MM-dd")
     .option("quoteAll", "false").csv(path))
