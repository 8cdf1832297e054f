"""How reported monthly spend changed as late and corrected rows arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.labels import lookup_key
from ledgerlens.functions.parse import month_key, parse_amount, parse_date
from ledgerlens.functions.text import is_blank, trim_ws
from ledgerlens.operators.cleaning import OUTLIER_THRESHOLD
from ledgerlens.operators.statements import month_starts
from ledgerlens.schemas import EXPORT_COLUMNS, MONEY_SUM


def monthly_report_restatements(raw: DataFrame, threshold=OUTLIER_THRESHOLD) -> DataFrame:
    """Each month's spend as reported at the end of every later month.

    A report sees the newest version of each transaction received by then.  A
    version that isn't spend (another type, unreadable, an outlier) still hides
    the older ones.  A month's spend appears from the first report that counted
    rows of it, with ``change`` against the report before.

    Versions are reduced to one per transaction and month of arrival.  Each
    enters the report of its month and leaves that of the next version; sums of
    these entries give every report, so nothing is counted once per report.
    """
    newest = F.max(F.struct("received_at", "source_file", *EXPORT_COLUMNS)).alias("_v")
    versions = (raw.where(~is_blank("transaction_id"))
                .groupBy(trim_ws("transaction_id").alias("_id"), F.trunc(F.to_date("received_at"), "month").alias("report"))
                .agg(newest)
                .withColumn("_until", F.lead("report").over(Window.partitionBy("_id").orderBy("report"))))
    read = versions.select("report", "_until", "_v.*")
    amount = parse_amount("amount")
    spend = (read.where((lookup_key("transaction_type") == "debit") & (amount <= threshold))
             .select("report", "_until", F.trunc(parse_date("transaction_date"), "month").alias("spend"), amount.alias("amount"))
             .where("spend IS NOT NULL"))
    entries = F.array(F.struct(F.col("report"), F.lit(1).alias("sign")), F.struct(F.col("_until").alias("report"), F.lit(-1).alias("sign")))
    moves = (spend.select("spend", "amount", F.inline(entries)).where("report IS NOT NULL")
             .groupBy("spend", "report").agg(F.sum("sign").alias("_rows"), F.sum(F.col("amount") * F.col("sign")).alias("_amount")))
    end = raw.select(F.to_date(F.max("received_at"))).scalar()
    grid = moves.groupBy("spend").agg(F.min("report").alias("first")).select(
        "spend", F.explode(month_starts(F.col("first"), end)).alias("report"))
    so_far = Window.partitionBy("spend").orderBy("report")
    filled = grid.join(moves, ["spend", "report"], "left").withColumn("_amount", F.coalesce("_amount", F.lit(0)))
    return filled.select(
        month_key("report").alias("report_month"), month_key("spend").alias("spend_month"),
        F.sum(F.coalesce("_rows", F.lit(0))).over(so_far).alias("transaction_count"),
        F.sum("_amount").over(so_far).cast(MONEY_SUM).alias("total_spend"), F.col("_amount").cast(MONEY_SUM).alias("change"))
