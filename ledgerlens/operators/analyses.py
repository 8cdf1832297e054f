"""Business questions answered from the transactions: category shares,
seasonality, the traits of top spenders, a calendar table, a per-customer
profile and a monthly spend forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parse import month_key
from ledgerlens.operators.sizing import broadcast_if_small
from ledgerlens.operators.ordering import dense_rank_desc
from ledgerlens.operators.reports import (money_sum, pct_half_up, ratio,
                                          signed_amount, spend_rows, zero_sum)
from ledgerlens.operators.windows import monthly_spend
from ledgerlens.schemas import MONEY_SUM


def top_category_share(tx: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` categories with the most spend and their percentage of all spend."""
    per_category = spend_rows(tx).groupBy("category").agg(money_sum(F.col("amount")).alias("total_spend"))
    total = F.sum("total_spend").over(Window.partitionBy())
    shares = per_category.select("category", "total_spend",
                                 pct_half_up(F.col("total_spend"), total).alias("share_pct"))
    return shares.orderBy(F.col("total_spend").desc_nulls_last(), "category").limit(n)


TOP_CATEGORY_SHARE_SQL = """
WITH c AS (SELECT category, sum(amount) AS total_spend FROM txn_posted
           WHERE transaction_type = 'Debit' AND is_outlier = 0 GROUP BY 1),
s AS (SELECT category, total_spend, CAST(total_spend * 100 AS HUGEINT) AS tc,
             CAST(sum(total_spend) OVER () * 100 AS HUGEINT) AS ac FROM c)
SELECT category, total_spend, ((tc * 20000 + ac) // (2 * ac)) / 100.0 AS share_pct
FROM s ORDER BY total_spend DESC NULLS LAST, category LIMIT 3
"""


def spend_seasonality(tx: DataFrame) -> DataFrame:
    """Mean monthly spend per month of the year and its ratio to the overall monthly mean."""
    d = F.col("transaction_date")
    per_month = (spend_rows(tx).groupBy(F.year(d).alias("_y"), F.month(d).alias("month_of_year"))
                 .agg(F.sum("amount").alias("_total")))
    by_moy = per_month.groupBy("month_of_year").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("_total").alias("_sum"))
    everything = Window.partitionBy()
    overall = F.sum("_sum").over(everything).cast("double") / F.sum("months").over(everything)
    avg = F.col("_sum").cast("double") / F.col("months")
    return by_moy.select(F.col("month_of_year").cast("int"), "months",
                         avg.alias("avg_monthly_spend"),
                         ratio(avg, overall).alias("ratio_to_mean"))


SPEND_SEASONALITY_SQL = """
WITH m AS (SELECT year(transaction_date) AS y, month(transaction_date) AS moy, sum(amount) AS total
           FROM txn_posted WHERE transaction_type = 'Debit' AND is_outlier = 0 GROUP BY 1, 2),
g AS (SELECT moy, count(*) AS months, sum(total) AS s FROM m GROUP BY 1)
SELECT CAST(moy AS INTEGER) AS month_of_year, months, CAST(s AS DOUBLE) / months AS avg_monthly_spend,
  (CAST(s AS DOUBLE) / months) / (CAST(sum(s) OVER () AS DOUBLE) / sum(months) OVER ()) AS ratio_to_mean
FROM g
"""


def top_customer_traits(tx: DataFrame, customers: DataFrame, branches: DataFrame,
                        n: int = 5) -> DataFrame:
    """Counts of gender, age decade, account type, city and region among the
    ``n`` customers with the largest spend."""
    spend = spend_rows(tx).groupBy("customer_id").agg(F.sum("amount").alias("_spend"))
    people = customers.select("customer_id", "gender", "age", "account_type", "city", "branch_code")
    top = (spend.join(people, "customer_id")
           .orderBy(F.col("_spend").desc_nulls_last(), "customer_id").limit(n))
    br = broadcast_if_small(branches.select("branch_code", "region"))
    enriched = top.join(br, "branch_code", "left").select(
        F.col("gender").cast("string").alias("gender"),
        (F.floor(F.col("age") / 10) * 10).cast("int").cast("string").alias("age_decade"),
        "account_type", "city", "region")
    traits = ["gender", "age_decade", "account_type", "city", "region"]
    stacked = enriched.unpivot([], traits, "trait", "value")
    return stacked.groupBy("trait", "value").agg(F.count(F.lit(1)).alias("customers"))


TOP_CUSTOMER_TRAITS_SQL = """
WITH s AS (SELECT customer_id, sum(amount) AS spend FROM txn_posted
           WHERE transaction_type = 'Debit' AND is_outlier = 0 GROUP BY 1),
top AS (SELECT c.*, s.spend FROM s JOIN customers c ON c.customer_id = s.customer_id
        ORDER BY s.spend DESC NULLS LAST, c.customer_id LIMIT 5),
e AS (SELECT top.gender, CAST(CAST(floor(top.age / 10) * 10 AS INTEGER) AS VARCHAR) AS age_decade,
             top.account_type, top.city, b.region
      FROM top LEFT JOIN branches b ON b.branch_code = top.branch_code)
SELECT trait, value, count(*) AS customers FROM (
  SELECT 'gender' AS trait, gender AS value FROM e UNION ALL
  SELECT 'age_decade', age_decade FROM e UNION ALL
  SELECT 'account_type', account_type FROM e UNION ALL
  SELECT 'city', city FROM e UNION ALL
  SELECT 'region', region FROM e) GROUP BY ALL
"""


def calendar_table(tx: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest transaction date."""
    bounds = tx.agg(F.min("transaction_date").alias("_lo"), F.max("transaction_date").alias("_hi"))
    days = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("date"))
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    return days.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), month_key("date").alias("month_key"),
        weekday.alias("weekday"), (weekday >= 6).alias("is_weekend"))


CALENDAR_TABLE_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day, strftime(d, '%Y-%m') AS month_key, CAST(isodow(d) AS INTEGER) AS weekday,
  isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS d
      FROM txn_posted HAVING min(transaction_date) IS NOT NULL)
"""


def customer_profile_report(customers: DataFrame, tx: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per customer: region, activity, spend, net cash flow and spend rank."""
    spend = (F.col("transaction_type") == "Debit") & (F.col("is_outlier") == 0)
    settled = (F.col("status") == "Success") & (F.col("is_outlier") == 0)
    per_customer = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        money_sum(F.when(spend, F.col("amount"))).alias("_spend"),
        zero_sum(F.when(settled, signed_amount())).alias("_net"))
    br = broadcast_if_small(branches.select("branch_code", "region"))
    base = (customers.select("customer_id", "customer_name", "branch_code")
            .join(br, "branch_code", "left")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "customer_name", "region",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("transaction_count"),
                    F.col("_spend").alias("total_spend"),
                    F.coalesce(F.col("_net"), F.lit(0)).cast(MONEY_SUM).alias("net_change")))
    ranked = dense_rank_desc(base, "total_spend", "_rank")
    return ranked.select("customer_id", "customer_name", "region", "transaction_count",
                         "total_spend", "net_change",
                         F.when(F.col("total_spend").isNotNull(), F.col("_rank")).alias("spend_rank"))


CUSTOMER_PROFILE_REPORT_SQL = """
WITH a AS (SELECT customer_id, count(*) AS n,
    sum(CASE WHEN transaction_type = 'Debit' AND is_outlier = 0 THEN amount END) AS spend,
    coalesce(sum(CASE WHEN status = 'Success' AND is_outlier = 0 THEN
      CASE WHEN transaction_type IN ('Credit','Deposit') THEN amount ELSE -amount END END), 0) AS net
  FROM txn_posted GROUP BY 1),
p AS (SELECT c.customer_id, c.customer_name, b.region, coalesce(a.n, 0) AS transaction_count,
        a.spend AS total_spend, coalesce(a.net, 0) AS net_change
      FROM customers c LEFT JOIN branches b ON b.branch_code = c.branch_code
      LEFT JOIN a ON a.customer_id = c.customer_id)
SELECT p.*, CASE WHEN total_spend IS NOT NULL THEN
  CAST(dense_rank() OVER (ORDER BY total_spend DESC NULLS LAST) AS INTEGER) END AS spend_rank
FROM p
"""


def spend_forecast(tx: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast total spend for the ``horizon`` months after the data ends.

    Method: an ordinary least-squares trend over the monthly spend series
    (month index against total), multiplied by the month-of-year seasonal
    index (mean detrended ratio) when the series covers two or more years.
    A month without spend counts as 0.  The last month is left out of the fit if
    the transactions end before its last day, unless it is the only one.  No
    forecast is below 0.  The fit works on one row per month, so its cost does
    not grow with the number of transactions.  Returns month, forecast_spend,
    trend_spend and seasonal_index; nothing if no transaction has a date.
    """
    number = lambda date: F.year(date) * 12 + F.month(date) - 1
    dates = tx.agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    part_filled = (F.col("last") < F.last_day("last")).cast("int")
    ends = dates.where("last IS NOT NULL").select(
        number(F.col("first")).alias("first_x"), number(F.col("last")).alias("end_x"), part_filled.alias("part"))
    spent = monthly_spend(tx).select(
        number(F.to_date("month", "yyyy-MM")).alias("x"), F.col("total_spend").cast("double").alias("spend"))
    months = (ends.select("end_x", F.explode(F.sequence("first_x", F.greatest("first_x", F.col("end_x") - F.col("part")))).alias("x"))
              .join(spent, "x", "left").select("x", "end_x", F.coalesce("spend", F.lit(0.0)).alias("y")))
    fit = months.agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("end_x").alias("last_x"), (F.max("x") - F.min("x") + 1).alias("span"))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(0.0)
    coef = fit.where(F.col("n") > 0).select(
        "last_x", "span", slope.alias("b"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("a"))
    a = coef.select("a").scalar()
    b = coef.select("b").scalar()
    span = coef.select("span").scalar()
    seasonal = (months
                .select((F.col("x") % 12).alias("moy"),
                        F.when(a + b * F.col("x") > 0, F.col("y") / (a + b * F.col("x"))).alias("r"))
                .groupBy("moy").agg(F.avg("r").alias("idx"))
                .select("moy", F.when(span >= 24, F.col("idx")).otherwise(1.0).alias("idx")))
    future = coef.select(F.explode(F.sequence(F.col("last_x") + 1,
                                              F.col("last_x") + horizon)).alias("x"))
    trend = F.greatest(a + b * F.col("x"), F.lit(0.0))
    return (future.join(F.broadcast(seasonal), (F.col("x") % 12) == F.col("moy"), "left")
            .select(F.format_string("%04d-%02d", (F.col("x") / 12).cast("int"),
                                    (F.col("x") % 12 + 1).cast("int")).alias("month"),
                    F.round(trend * F.coalesce(F.col("idx"), F.lit(1.0)), 2)
                    .cast(MONEY_SUM).alias("forecast_spend"),
                    F.round(trend, 2).cast(MONEY_SUM).alias("trend_spend"),
                    F.coalesce(F.col("idx"), F.lit(1.0)).alias("seasonal_index")))
