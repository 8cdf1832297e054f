"""Properties: cleaning is idempotent, and results do not depend on how the
input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, customers, reports, windows
from ledgerlens.operators.synthetic import DEFECT_RATES, corrupt_labels
from ledgerlens.sources.tables import read_table
from tests.conftest import normalise, scale_dir

FLAGS = ["copies", "amount_imputed", "balance_fixed", "quarantine_reason", "rejected_text"]


def rows_of(df):
    return normalise([tuple(r) for r in df.collect()])


def test_cleaning_twice_equals_once(spark):
    """Exact copies are removed before normalising, so rows that differed only
    in case or padding meet again after the first pass; the second pass folds
    them and changes nothing else."""
    raw = read_table(spark, scale_dir("sf0.01"), "txn_raw")
    once = cleaning.clean_transactions(raw).where("quarantine_reason IS NULL").drop(*FLAGS)
    as_text = corrupt_labels(once, dict.fromkeys(DEFECT_RATES, 0)).withColumns(
        {"source_file": F.lit("again.csv"), "received_at": F.lit(None).cast("timestamp_ntz")})
    twice = cleaning.clean_transactions(as_text).drop(*FLAGS)
    assert rows_of(twice) == rows_of(once.distinct())


def test_reports_survive_repartitioning(spark):
    folder = scale_dir("sf0.01")
    tx = read_table(spark, folder, "txn_posted")
    cust = read_table(spark, folder, "customers")
    br = read_table(spark, folder, "branches")
    shuffled = tx.repartition(7, "category").sortWithinPartitions(F.rand(3))
    for build in (reports.monthly_spend_by_category, windows.running_balance,
                  windows.customer_spend_rank, windows.mom_growth):
        assert rows_of(build(shuffled)) == rows_of(build(tx)), build.__name__
    assert rows_of(customers.branch_volume(shuffled, cust.repartition(3), br)) == \
        rows_of(customers.branch_volume(tx, cust, br))
