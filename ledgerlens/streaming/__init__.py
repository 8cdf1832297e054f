"""Structured Streaming jobs over a folder where raw export files land.

Each job keeps its cross-batch state in Spark's state store (one entry per
key: a distinct row, a transaction id, or a month and category) and writes
every micro-batch's changed rows with ``foreachBatch`` into a change log
partitioned by batch id.  Writing a batch replaces that batch's partition, so
a batch replayed after a restart from the checkpoint is written once; the
current table is the newest logged row per key.  Jobs run with an
``availableNow`` trigger (process what has landed, then stop) or can be
started as long-running queries with ``jobs.start_stream`` and a
processing-time trigger.
"""
