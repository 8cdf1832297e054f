"""Cleaning steps for the raw transaction export.

Each ``clean_*`` step takes the raw export (all text) and rewrites one concern,
keeping every other column and every row, so steps can be checked one by one
and composed.  ``clean_transactions`` composes them into the typed 14-column
transactions table; ``clean_transactions_sql`` is the stricter variant with the
SQL loader's rules (lower median by raw label, sentence case, fewer aliases).

Everything is a native Spark expression: there is no Python in the row path.
The only shuffles are the exact-duplicate removal (a hash aggregate on the 13
texts) and the median computation, which runs on pre-aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import labels as L
from ledgerlens.functions.parse import (amount_error, parse_amount, parse_date, parse_decimal)
from ledgerlens.functions.text import collapse_ws, is_blank, sentence_case, title_case, trim_ws
from ledgerlens.operators.medians import exact_median, exact_median_counts
from ledgerlens.operators.sizing import broadcast_if_small
from ledgerlens.session import shared_dir
from ledgerlens.schemas import EXPORT_COLUMNS, LANDING_COLUMNS, MONEY

OUTLIER_THRESHOLD = 1_000_000
CREDIT_CARD_KEYS = ["credit card", "cc", "credit", "creditcard"]


def _replace(df: DataFrame, **cols: Column) -> DataFrame:
    """Replace columns in place, keeping column order."""
    return df.withColumns(cols)


# ---------------------------------------------------------------- expressions

def account_type_label(c="account_type") -> Column:
    return L.canonicalise(c, L.ACCOUNT_TYPE_MAP, blank="")


def category_label(c="category") -> Column:
    return L.canonicalise(c, L.CATEGORY_MAP, blank=L.UNCATEGORIZED)


def city_label(c="city") -> Column:
    return L.canonicalise(c, L.CITY_MAP, blank="")


def payment_mode_label(c="payment_mode") -> Column:
    return L.canonicalise(c, L.PAYMENT_MODE_MAP, blank=L.UNKNOWN)


def status_label(c="status") -> Column:
    return L.canonicalise(c, L.STATUS_MAP, blank=L.UNKNOWN)


def customer_name_text(c="customer_name") -> Column:
    return title_case(collapse_ws(c))


def is_credit_card(account_type="account_type") -> Column:
    return L.lookup_key(account_type).isin(CREDIT_CARD_KEYS)


def fixed_balance(balance: Column, account_type="account_type") -> Column:
    return F.when(is_credit_card(account_type) & (balance < 0), -balance).otherwise(balance)


def balance_was_fixed(balance: Column, account_type="account_type") -> Column:
    return F.coalesce(is_credit_card(account_type) & (balance < 0), F.lit(False))


def outlier_flag(amount: Column, threshold=OUTLIER_THRESHOLD) -> Column:
    return F.when(amount > F.lit(threshold), 1).otherwise(0)


# ---------------------------------------------------------- one-concern steps

def clean_text(raw: DataFrame) -> DataFrame:
    """Trim the ids and the time; trim and title-case the transaction type."""
    return _replace(raw,
                    transaction_id=trim_ws("transaction_id"),
                    customer_id=trim_ws("customer_id"),
                    transaction_time=trim_ws("transaction_time"),
                    transaction_type=title_case(trim_ws("transaction_type")))


def clean_customer_name(raw: DataFrame) -> DataFrame:
    """Trim, collapse inner white space and title-case the customer name."""
    return _replace(raw, customer_name=customer_name_text())


def clean_account_type(raw: DataFrame) -> DataFrame:
    """Map account-type spellings to Savings, Current or Credit Card."""
    return _replace(raw, account_type=account_type_label())


def clean_category(raw: DataFrame) -> DataFrame:
    """Map category spellings, typos and blanks to canonical labels."""
    return _replace(raw, category=category_label())


def clean_city(raw: DataFrame) -> DataFrame:
    """Map city spellings to canonical names; title-case unknown ones."""
    return _replace(raw, city=city_label())


def clean_payment_mode(raw: DataFrame) -> DataFrame:
    """Map payment modes to UPI, Card, Net Banking, Cash, Cheque or Unknown."""
    return _replace(raw, payment_mode=payment_mode_label())


def clean_status(raw: DataFrame) -> DataFrame:
    """Map statuses to Success, Failed, Pending or Unknown."""
    return _replace(raw, status=status_label())


def clean_dates(raw: DataFrame) -> DataFrame:
    """Parse dates written in any of the four export layouts."""
    return _replace(raw, transaction_date=parse_date("transaction_date"))


def clean_amounts(raw: DataFrame) -> DataFrame:
    """Parse amount text into money and flag text that does not parse."""
    return raw.withColumns({"amount": parse_amount("amount"),
                            "amount_error": amount_error("amount")})


def clean_balance_sign(raw: DataFrame) -> DataFrame:
    """Make negative credit-card balances positive, flagging the fixed rows."""
    balance = parse_decimal("balance_after_transaction")
    return raw.withColumns({"balance_after_transaction": fixed_balance(balance),
                            "balance_fixed": balance_was_fixed(balance)})


def clean_dedup_exact(raw: DataFrame) -> DataFrame:
    """One row per distinct tuple of the 13 export texts (null equals null)."""
    return raw.select(*EXPORT_COLUMNS).dropDuplicates()


def split_column(raw: DataFrame, column: str = "transaction_date", separators: str = "/-",
                 parts: int = 3, widths: list[int] | None = None) -> DataFrame:
    """Text-to-columns: split trimmed text at any of ``separators``, or into
    fixed-width pieces when ``widths`` is given.

    Returns transaction_id, the column's raw text and ``part_1``..``part_n``;
    a missing piece is null and pieces beyond ``parts`` are dropped.
    """
    text = trim_ws(column)
    if widths:
        starts = [sum(widths[:i]) + 1 for i in range(len(widths))]
        cols = [F.when(F.char_length(text) >= start, F.substring(text, start, width))
                .alias(f"part_{i}") for i, (start, width) in enumerate(zip(starts, widths), 1)]
        return raw.select("transaction_id", column, *cols)
    pattern = "[" + "".join("\\" + s for s in separators) + "]"
    pieces = F.split(text, pattern)
    return raw.select("transaction_id", column,
                      *[F.try_element_at(pieces, F.lit(i)).alias(f"part_{i}")
                        for i in range(1, parts + 1)])


# ------------------------------------------------------------------ medians

def category_values(raw: DataFrame) -> DataFrame:
    """(category label, parsed amount) of every raw row with a parsed amount."""
    return raw.select(category_label().alias("category"),
                      parse_amount("amount").alias("amount")).where(F.col("amount").isNotNull())


def category_median(raw: DataFrame, side: str = "upper") -> DataFrame:
    """Median amount per canonical category plus one overall row (category null).

    Values are all parsed amounts, repeats and outliers included.  The
    per-category and overall value counts come from one scan as a rollup
    over (amount, category); the overall scope is the rollup level without
    the category.
    """
    counted = (category_values(raw).rollup("amount", "category")
               .agg(F.count(F.lit(1)).alias("_c"), F.grouping_id().alias("_level"))
               .where(F.col("_level") < 3)
               .select((F.col("_level") == 1).alias("_overall"), "category", "amount", "_c"))
    medians = exact_median_counts(counted, ["_overall", "category"], "amount", "_c", side)
    return medians.select("category", F.col("median").cast(MONEY).alias("median_amount"),
                          F.col("value_count").cast("bigint").alias("value_count"))


def materialised_medians(raw: DataFrame) -> DataFrame:
    """``category_median`` computed once and checkpointed to the shared folder.

    The table has one row per category label, so this is a small write; it
    lets the imputation join and the overall-median lookup read the same
    result instead of recomputing it, and it cuts the lineage.
    """
    shared_dir(raw.sparkSession)
    return category_median(raw).checkpoint(eager=True)


def _impute(rows: DataFrame, medians: DataFrame, label: Column) -> DataFrame:
    """Join each row to its label's median and to the overall median."""
    overall = medians.where(F.col("category").isNull()).select(
        F.max("median_amount")).scalar()
    by_label = broadcast_if_small(medians.where(F.col("category").isNotNull()).select(
        F.col("category").alias("_label"), F.col("median_amount").alias("_median")))
    return (rows.withColumn("_label", label)
            .join(by_label, "_label", "left")
            .withColumn("_fill", F.coalesce(F.col("_median"), overall))
            .drop("_label", "_median"))


def clean_impute_amount(raw: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Fill blank amounts with their category's median, else the overall median.

    Medians come from all rows, before any deduplication.  Unparseable
    non-blank amounts stay null and are never imputed.
    """
    medians = materialised_medians(raw) if medians is None else medians
    cols = raw.columns
    blank = is_blank("amount")
    with_fill = _impute(raw, medians, category_label())
    return (with_fill
            .withColumns({"amount": F.when(blank, F.col("_fill")).otherwise(parse_amount("amount")),
                          "amount_imputed": blank & F.col("_fill").isNotNull()})
            .select(*cols, "amount_imputed"))


def flag_outliers(raw: DataFrame, threshold=OUTLIER_THRESHOLD,
                  medians: DataFrame | None = None) -> DataFrame:
    """Impute amounts, then flag those strictly above ``threshold``; rows are kept."""
    imputed = clean_impute_amount(raw, medians).drop("amount_imputed")
    return (imputed.withColumn("is_outlier", outlier_flag(F.col("amount"), threshold))
            .withColumn("outlier_label",
                        F.when(F.col("is_outlier") == 1, "Outlier").otherwise("OK")))


# ----------------------------------------------------------- full cleaners

QUARANTINE_REASON = "quarantine_reason"


def _quarantine() -> tuple[Column, Column]:
    """The first column of a raw row that does not parse, and its text; else nulls."""
    unread = [("transaction_date", parse_date("transaction_date").isNull()),
              ("amount", amount_error("amount")),
              ("balance_after_transaction", parse_decimal("balance_after_transaction").isNull())]
    return (F.coalesce(*[F.when(failed, F.lit(c)) for c, failed in unread]),
            F.coalesce(*[F.when(failed, F.struct(F.col(c).alias("text"))) for c, failed in unread])["text"])


def quarantine_reason() -> Column:
    """The first of date, amount and balance that keeps a raw row out of the
    transactions table because it does not parse; null for a usable row."""
    return _quarantine()[0]


def typed_transactions(rows: DataFrame, medians: DataFrame, threshold=OUTLIER_THRESHOLD) -> DataFrame:
    """Turn each raw row into the 14 transaction columns, ``amount_imputed``,
    ``balance_fixed``, ``quarantine_reason`` and ``rejected_text``.

    ``medians`` comes from ``category_median``, usually over more rows than
    these.  Of the other columns of ``rows`` all but the landing columns stay.
    """
    others = [c for c in rows.columns if c not in EXPORT_COLUMNS and c not in LANDING_COLUMNS]
    balance = parse_decimal("balance_after_transaction")
    amount_blank = is_blank("amount")
    amount = F.when(amount_blank, F.col("_fill")).otherwise(parse_amount("amount"))
    reason, text = _quarantine()
    return _impute(rows, medians, category_label()).select(
        trim_ws("transaction_id").alias("transaction_id"),
        trim_ws("customer_id").alias("customer_id"),
        customer_name_text().alias("customer_name"),
        account_type_label().alias("account_type"),
        parse_date("transaction_date").alias("transaction_date"),
        trim_ws("transaction_time").alias("transaction_time"),
        title_case(trim_ws("transaction_type")).alias("transaction_type"),
        category_label().alias("category"),
        amount.alias("amount"),
        fixed_balance(balance).alias("balance_after_transaction"),
        city_label().alias("city"),
        payment_mode_label().alias("payment_mode"),
        status_label().alias("status"),
        outlier_flag(amount, threshold).alias("is_outlier"),
        *others,
        (amount_blank & F.col("_fill").isNotNull()).alias("amount_imputed"),
        balance_was_fixed(balance).alias("balance_fixed"),
        reason.alias(QUARANTINE_REASON),
        text.alias("rejected_text"),
    )


def clean_transactions(raw: DataFrame, threshold=OUTLIER_THRESHOLD) -> DataFrame:
    """The main cleaner: raw export to typed transactions, with row flags.

    Exact copies (all 13 texts equal) are dropped first; medians are taken
    over all rows before that.  The result has the 14 transaction columns plus
    ``copies`` (raw rows folded into the row), ``amount_imputed``,
    ``balance_fixed``, ``quarantine_reason`` (null for good rows, else the
    first column that failed to parse: transaction_date, amount or
    balance_after_transaction) and ``rejected_text`` (that column's raw text).
    """
    distinct = raw.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return typed_transactions(distinct, materialised_medians(raw), threshold)


def cleaning_counters(flagged: DataFrame) -> DataFrame:
    """The four cleaning counters from ``clean_transactions`` output.

    duplicates_removed counts raw rows folded into another row; the other
    three count output rows (quarantine excluded).
    """
    good = F.col(QUARANTINE_REASON).isNull()
    return flagged.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.count_if(good & F.col("amount_imputed")).cast("bigint").alias("missing_amount_imputed"),
        F.count_if(good & F.col("balance_fixed")).cast("bigint").alias("negative_balances_fixed"),
        F.count_if(good & (F.col("is_outlier") == 1)).cast("bigint").alias("outliers_flagged"),
    )


def clean_stats(raw: DataFrame) -> DataFrame:
    """The four cleaning counters of the main cleaner over ``raw``."""
    return cleaning_counters(clean_transactions(raw))


def raw_label_medians(raw: DataFrame) -> DataFrame:
    """Lower median of the parsed amounts per raw category text (``_key``: trimmed,
    lower-cased, blank as ''), checkpointed to the shared folder."""
    shared_dir(raw.sparkSession)
    values = raw.select(_raw_label().alias("_key"), parse_amount("amount").alias("_amount"))
    return (exact_median(values, ["_key"], "_amount", side="lower")
            .select("_key", F.col("median").cast(MONEY).alias("_median")).checkpoint(eager=True))


def _raw_label() -> Column:
    return F.coalesce(L.lookup_key("category"), F.lit(""))


def clean_transactions_sql(raw: DataFrame, threshold=OUTLIER_THRESHOLD,
                           medians: DataFrame | None = None) -> DataFrame:
    """Clean every raw row (repeats kept) by the SQL loader's rules.

    Differences from ``clean_transactions``: names keep their case, labels
    fall back to sentence case, fewer aliases, unknown account types are only
    trimmed, and a blank amount takes the lower median of the parsed amounts
    that share the row's raw category text (trimmed, lower-cased, blank as
    ''), with no overall fallback.  The median table (one row per raw label)
    is checkpointed and broadcast when small, so a label holding a large
    share of the rows never concentrates them in one join partition.
    ``medians`` (from ``raw_label_medians``) can come from more rows than ``raw``.
    """
    medians = broadcast_if_small(raw_label_medians(raw) if medians is None else medians)
    amount = F.coalesce(parse_amount("amount"), F.col("_median"))
    balance = parse_decimal("balance_after_transaction")
    return (raw.withColumn("_key", _raw_label()).join(medians, "_key", "left").select(
        trim_ws("transaction_id").alias("transaction_id"),
        trim_ws("customer_id").alias("customer_id"),
        F.regexp_replace(trim_ws("customer_name"), "  ", " ").alias("customer_name"),
        L.canonicalise("account_type", L.ACCOUNT_TYPE_MAP, blank="", fallback="trim").alias("account_type"),
        parse_date("transaction_date").alias("transaction_date"),
        trim_ws("transaction_time").alias("transaction_time"),
        sentence_case(trim_ws("transaction_type")).alias("transaction_type"),
        L.canonicalise("category", L.SQL_CATEGORY_MAP, blank=L.UNCATEGORIZED,
                       fallback="sentence").alias("category"),
        amount.alias("amount"),
        fixed_balance(balance).alias("balance_after_transaction"),
        L.canonicalise("city", L.SQL_CITY_ALIASES, blank="keep", fallback="sentence").alias("city"),
        L.canonicalise("payment_mode", L.SQL_PAYMENT_MODE_MAP, blank=L.UNKNOWN,
                       fallback="sentence").alias("payment_mode"),
        sentence_case(trim_ws("status")).alias("status"),
        outlier_flag(amount, threshold).alias("is_outlier"),
    ))


def correction_history(raw: DataFrame) -> DataFrame:
    """Every version of a transaction that arrived with more than one version.

    A version is a distinct (parsed amount, canonical status) of a trimmed,
    non-blank transaction id.  One row per id and version: transaction_id,
    amount, status, copies (raw rows carrying it), first_received and
    last_received.  Ids received in one version only are left out, so the
    result lists the corrections an auditor has to look at.  Versions are
    counted per id with a window partitioned by id; an id has only a few
    versions.
    """
    versions = (raw.where(~is_blank("transaction_id"))
                .groupBy(trim_ws("transaction_id").alias("transaction_id"),
                         parse_amount("amount").alias("amount"), status_label().alias("status"))
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("received_at").alias("first_received"),
                     F.max("received_at").alias("last_received")))
    per_id = F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))
    return versions.withColumn("_versions", per_id).where(F.col("_versions") > 1).drop("_versions")
