"""Column expressions shared by every job.  All of them are built from
``pyspark.sql.functions`` so they run inside whole-stage code generation."""
