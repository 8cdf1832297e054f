"""ledgerlens: retail-banking transaction cleaning and reporting on Apache Spark.

The library turns a messy transaction export into a typed transactions table and
reports on it.  Every job is a Spark DataFrame plan: column expressions from
``pyspark.sql.functions``, joins, aggregations and windows that Catalyst plans
and the cluster executes.  Python only runs inside tasks where a job is
inherently sequential (the account ledger replay).

Modules:

* ``functions`` - reusable column expressions (white space, title case, parsers,
  alias dictionaries, deterministic key draws).
* ``sources`` - declared schemas, table readers and CSV readers/writers.
* ``operators`` - DataFrame-to-DataFrame building blocks: data-quality checks,
  cleaning steps, medians, reports, customer joins, windows and views.
* ``plans`` - end-to-end jobs that read, clean, write and report.
* ``streaming`` - Structured Streaming jobs over a landing folder.
* ``queries`` - one ``(spark, data_dir)`` callable per named report or job.
"""

__version__ = "0.1.0"
