"""Writing jobs: round trips, reruns that replace instead of doubling,
partition pruning, and the per-file and reference-table reports."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens import queries as Q
from ledgerlens.operators import quality
from ledgerlens.plans import clean_export, publish, reporting, warehouse
from ledgerlens.schemas import SCHEMAS
from ledgerlens.sources.tables import read_table
from tests import brute as B
from tests.conftest import normalise, scale_dir


def rows_of(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def posted(spark):
    return read_table(spark, scale_dir("sf0.01"), "txn_posted")


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, scale_dir("sf0.01"), "txn_raw")


def test_publish_round_trip_and_month_rewrite(spark, posted):
    path = tempfile.mkdtemp(prefix="pub-") + "/t"
    back = publish.publish_tables(posted, path)
    assert back.columns[-1] == "month"
    assert rows_of(back.drop("month")) == rows_of(posted)
    months = sorted(r[0] for r in back.select("month").distinct().collect())
    target = months[0]
    changed = posted.withColumn("status", F.lit("Rewritten"))
    again = publish.publish_tables(changed, path, months=[target])
    by_month = {r[0]: r[1] for r in again.groupBy("month").agg(
        F.count_if(F.col("status") == "Rewritten")).collect()}
    assert by_month[target] > 0
    assert all(v == 0 for m, v in by_month.items() if m != target)
    assert again.count() == posted.count()
    plan = publish.read_published(spark, path, [target])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and target in plan


def test_export_csv_round_trip(spark, posted):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    back = publish.export_clean_csv(posted, path)
    assert rows_of(back) == rows_of(posted)
    first = sorted(glob.glob(os.path.join(path, "*.csv")))[0]
    with open(first, encoding="utf-8") as handle:
        header = handle.readline().strip().split(",")
    assert header[-1] == "Is_Outlier" and header[0] == "transaction_id" and len(header) == 14


def test_csv_table_reader(spark):
    from ledgerlens.sources.csv_io import read_csv_table, write_csv
    branches = read_table(spark, scale_dir("sf0.01"), "branches")
    path = tempfile.mkdtemp(prefix="csv-") + "/branches"
    write_csv(branches, path)
    assert rows_of(read_csv_table(spark, path, "branches")) == rows_of(branches)


def test_export_csv_keeps_white_space_and_quotes(spark):
    # Made-up rows for the test: padded, quoted and comma-holding text.
    rows = [("T1", "C1", ' Name, "Q" ', "Savings", dt.date(2024, 1, 2), None, "Debit", "",
             None, None, "  City", "UPI", "Success", 0)]
    df = spark.createDataFrame(rows, read_table(spark, scale_dir("sf0.001"), "txn_posted").schema)
    back = publish.export_clean_csv(df, tempfile.mkdtemp(prefix="csv-") + "/out")
    assert rows_of(back) == rows_of(df)


def test_ingest_counts_and_reload(spark, raw):
    path = tempfile.mkdtemp(prefix="stage-") + "/staging"
    counts = publish.ingest_raw_files(raw, path)
    rows = B.read_rows(os.path.join(scale_dir("sf0.01"), "txn_raw.parquet"))
    per = {}
    for r in rows:
        p = per.setdefault(r["source_file"], [0, None, None, set()])
        p[0] += 1
        p[1] = r["received_at"] if p[1] is None else min(p[1], r["received_at"])
        p[2] = r["received_at"] if p[2] is None else max(p[2], r["received_at"])
        if not B.blank(r["transaction_id"]):
            p[3].add(r["transaction_id"].strip())
    assert rows_of(counts) == normalise([(f, v[0], v[1], v[2], len(v[3])) for f, v in per.items()])
    publish.stage_raw_files(raw.where(F.col("source_file") == rows[0]["source_file"]), path)
    assert spark.read.parquet(path).count() == len(rows)


def test_clean_job_outputs_and_rerun(spark, raw):
    out = tempfile.mkdtemp(prefix="clean-")
    first = clean_export.clean_raw_export(raw, out)
    n = first["transactions"].count()
    reasons = {r[0] for r in first["quarantine"].select("quarantine_reason").distinct().collect()}
    assert reasons <= {"transaction_date", "amount", "balance_after_transaction"} and reasons
    assert os.path.isdir(os.path.join(out, "transactions"))
    assert any(d.startswith("month=") for d in os.listdir(os.path.join(out, "transactions")))
    second = clean_export.clean_raw_export(raw, out)
    assert second["transactions"].count() == n
    assert rows_of(second["clean_stats"]) == rows_of(Q.q_clean_stats(spark, scale_dir("sf0.01")))


def test_sql_load_is_idempotent(spark, raw, posted):
    base = tempfile.mkdtemp(prefix="wh-")
    path = base + "/warehouse"
    table, report = warehouse.sql_clean_load(raw, posted, path, base + "/report")
    written = spark.read.parquet(base + "/report").first()
    assert tuple(written) == (report["inserted"], report["ignored"], report["rejected"])
    n = table.count()
    assert report["inserted"] == n - posted.count()
    assert report["rejected"] > 0
    again = warehouse.load_raw_batch(raw, path)
    assert again["inserted"] == 0
    assert warehouse.read_warehouse(spark, path).count() == n
    keys = warehouse.read_warehouse(spark, path).groupBy("transaction_id").count()
    assert keys.where("count > 1").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reference_tables(spark, scale):
    branches = B.read_rows(os.path.join(scale_dir(scale), "branches.parquet"))
    customers = B.read_rows(os.path.join(scale_dir(scale), "customers.parquet"))

    def report(rows, key):
        keys = Counter(r[key] for r in rows if r[key] is not None)
        return (len(rows), sum(r[key] is None for r in rows), sum(v - 1 for v in keys.values() if v > 1))
    codes = {b["branch_code"] for b in branches}
    orphans = sum(c["branch_code"] is not None and c["branch_code"] not in codes for c in customers)
    expected = [("branches",) + report(branches, "branch_code") + (0,),
                ("customers",) + report(customers, "customer_id") + (orphans,)]
    out = tempfile.mkdtemp(prefix="ref-")
    got, published = warehouse.load_reference_tables(
        read_table(spark, scale_dir(scale), "branches"),
        read_table(spark, scale_dir(scale), "customers"), out)
    assert rows_of(got) == normalise(expected)
    clean = all(e[2] == 0 and e[3] == 0 for e in expected)
    assert published == clean
    assert os.path.isdir(os.path.join(out, "customers")) == clean


def test_profile_matches_checks(spark, raw):
    out = tempfile.mkdtemp(prefix="profile-")
    profile = {r[0]: r[1] for r in reporting.profile_raw_export(raw, out).collect()}
    missing = quality.dq_missing_values(raw).first()
    dates = quality.dq_date_formats(raw).first()
    assert profile["total_rows"] == raw.count()
    assert profile["missing_amount"] == missing["missing_amount"]
    assert profile["date_dd_mm_yyyy"] == dates["dd_mm_yyyy"]
    assert profile["duplicate_groups"] == quality.dq_duplicate_rows(raw).count()
    assert profile["text_amounts"] == quality.dq_text_amounts(raw).count()
    assert profile["outlier_amounts"] == quality.dq_outlier_amounts(raw).count()
    flagged = spark.read.parquet(f"{out}/flagged_rows")
    assert flagged.where("check = 'outlier_amounts'").count() == profile["outlier_amounts"]
    assert flagged.where("check = 'text_amounts'").count() == profile["text_amounts"]
    assert spark.read.parquet(f"{out}/duplicate_rows").count() == profile["duplicate_groups"]


def test_profile_counts_what_the_outlier_check_lists(spark, raw):
    amounts = spark.createDataFrame([("20000000000.00",), ("1000000.004",), ("2000000",), ("1000000",), (None,)], "amount string")
    rows = raw.limit(1).drop("amount").crossJoin(amounts)
    listed = quality.dq_outlier_amounts(rows).count()
    assert listed == 3 == quality.flagged_amount_rows(rows).where("check = 'outlier_amounts'").count()
    assert {r[0]: r[1] for r in quality.profile_counts(rows).collect()}["outlier_amounts"] == listed


def test_profile_of_empty_input_is_zero(spark, raw):
    out = tempfile.mkdtemp(prefix="profile-")
    profile = reporting.profile_raw_export(raw.limit(0), out).collect()
    assert len(profile) == 11 and all(r[1] == 0 for r in profile)


def test_dashboard_headline(spark, posted):
    rows = B.read_rows(os.path.join(scale_dir("sf0.01"), "txn_posted.parquet"))
    spend = sum(r["amount"] for r in rows if r["transaction_type"] == "Debit" and r["amount"] is not None)
    failed = sum(r["status"] == "Failed" for r in rows)
    out = tempfile.mkdtemp(prefix="dash-")
    head = reporting.dashboard_refresh(posted, read_table(spark, scale_dir("sf0.01"), "customers"), out).first()
    assert head["total_spend"] == spend and head["total_transactions"] == len(rows)
    assert head["failed_rate"] == pytest.approx(failed / len(rows))
    for name in ["spend_by_category", "monthly_trend", "spend_by_city", "top_customers"]:
        assert spark.read.parquet(f"{out}/{name}").count() > 0


def test_csv_staging_round_trip(spark, raw):
    from ledgerlens.sources.csv_io import read_csv_staging, write_csv
    from ledgerlens.schemas import EXPORT_COLUMNS
    path = tempfile.mkdtemp(prefix="export-") + "/files"
    texts = raw.select(*EXPORT_COLUMNS)
    write_csv(texts, path)
    staged = read_csv_staging(spark, path)
    assert staged.columns == EXPORT_COLUMNS + ["source_file", "received_at"]
    assert rows_of(staged.select(*EXPORT_COLUMNS)) == rows_of(texts)
    names = {r[0] for r in staged.select("source_file").distinct().collect()}
    assert all(n.endswith(".csv") for n in names)


def test_clean_job_can_refuse_bad_rows(spark, raw):
    with pytest.raises(clean_export.UnparseableRows):
        clean_export.clean_raw_export(raw, tempfile.mkdtemp(prefix="clean-"), on_error="raise")


def test_split_fixed_widths(spark):
    from ledgerlens.operators.cleaning import split_column
    # Made-up rows for the test.
    df = spark.createDataFrame([("T1", " 20240105 "), ("T2", "2024"), ("T3", None)],
                               "transaction_id string, transaction_date string")
    got = {r[0]: tuple(r[2:]) for r in split_column(df, widths=[4, 2, 2]).collect()}
    assert got == {"T1": ("2024", "01", "05"), "T2": ("2024", None, None), "T3": (None, None, None)}


def test_rewriting_a_month_to_nothing_empties_it(spark, posted, tmp_path):
    path = str(tmp_path / "monthly")
    before = publish.publish_tables(posted, path).groupBy("month").count().orderBy("month").collect()
    month = before[0]["month"]
    later = posted.where(F.date_format("transaction_date", "yyyy-MM") != month)
    after = publish.publish_tables(later, path, [month, before[1]["month"]]).groupBy("month").count().orderBy("month").collect()
    assert after == before[1:]


def test_full_overwrite_ignores_the_session_mode(spark, posted, tmp_path):
    path = str(tmp_path / "monthly")
    publish.publish_tables(posted, path).count()
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        kept = posted.where("transaction_date >= '2024-01-01'")
        assert publish.publish_tables(kept, path).count() == kept.count()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_insert_ignore_adds_only_unseen_ids(spark, posted):
    path = tempfile.mkdtemp(prefix="warehouse-") + "/posted"
    warehouse.write_warehouse(posted.where("transaction_date < DATE'2024-01-01'"), path)
    missing = posted.where("transaction_date >= DATE'2024-01-01'").count()
    assert warehouse.insert_ignore(path, posted) == missing > 0
    assert warehouse.insert_ignore(path, posted) == 0
    assert rows_of(warehouse.read_warehouse(spark, path)) == rows_of(posted)


def test_csv_values_with_line_breaks(spark):
    from ledgerlens.sources.csv_io import read_csv_table, write_csv
    branches = spark.createDataFrame([("BR001", "Old\nTown", "Pune", "West")], SCHEMAS["branches"])
    path = tempfile.mkdtemp(prefix="csv-") + "/branches"
    write_csv(branches, path)
    assert rows_of(read_csv_table(spark, path, "branches", line_breaks=True)) == rows_of(branches)
