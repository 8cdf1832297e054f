"""Raw-like test data built from clean transactions.

These operators create realistic defects (fat-finger outliers, exact
copies, spelling variants, mixed date layouts, formatted amounts, sign
errors) so the quality checks and the cleaner can be exercised on tables
of any size.  Every choice is a pure function of the row's key through
a hash of it, so results do not depend on partitioning and can be
reproduced by any engine.  All of them are narrow projections except the
outlier injection, which needs a top-k and one global maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import labels as L
from ledgerlens.functions.draws import draw, key_number
from ledgerlens.schemas import EXPORT_COLUMNS, MONEY

FAT_FINGER_AMOUNT = "99999999.00"
OUTLIER_CATEGORIES = ["Shopping", "Travel", "Investment"]


def _pick(options: list[str], u: Column) -> Column:
    """Choose one of ``options`` by a draw from 0 to 999."""
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (u % len(options) + 1).cast("int"))


# ------------------------------------------------------------ injections

def inject_outliers(tx: DataFrame, n: int = 20) -> DataFrame:
    """Append ``n`` successful debits of 99,999,999.00 with new ids.

    The rows copied are the ``n`` with the smallest (u(k,11), k); the i-th
    gets id 'T' + (largest k + i) padded to 9 digits, a category by
    u(k,12) mod 3 and payment mode Card when u(k,13) < 500, else Net Banking.
    """
    keyed = tx.withColumn("_k", key_number("transaction_id"))
    top_k = keyed.select(F.max("_k")).scalar()
    picked = (keyed.where(F.col("_k").isNotNull())
              .orderBy(draw(F.col("_k"), 11), F.col("_k")).limit(n)
              .withColumn("_i", F.row_number().over(Window.orderBy(draw(F.col("_k"), 11), "_k"))))
    new_rows = picked.select(
        F.format_string("T%09d", top_k + F.col("_i")).alias("transaction_id"),
        "customer_id", "customer_name", "account_type", "transaction_date", "transaction_time",
        F.lit("Debit").alias("transaction_type"),
        _pick(OUTLIER_CATEGORIES, draw(F.col("_k"), 12)).alias("category"),
        F.lit(FAT_FINGER_AMOUNT).cast(MONEY).alias("amount"),
        "balance_after_transaction", "city",
        F.when(draw(F.col("_k"), 13) < 500, "Card").otherwise("Net Banking").alias("payment_mode"),
        F.lit("Success").alias("status"),
        F.lit(1).alias("is_outlier"))
    return tx.unionByName(new_rows)


def inject_duplicates(raw: DataFrame, first_rate: int = 25, second_rate: int = 100) -> DataFrame:
    """Every raw row plus exact copies: one when u(k,14) < ``first_rate``, a
    second when also u(k,15) < ``second_rate`` (draws are per mille)."""
    k = F.col("_k")
    first = F.coalesce(draw(k, 14) < first_rate, F.lit(False))
    second = first & F.coalesce(draw(k, 15) < second_rate, F.lit(False))
    copies = F.when(second, 2).when(first, 1).otherwise(0)
    return (raw.withColumn("_k", key_number("transaction_id"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), copies)))
            .drop("_copy", "_k"))


# ------------------------------------------------------------ corruption

#: Share of rows, in thousandths, that get each defect.  Defects of one column
#: exclude each other, in this order.
DEFECT_RATES = {
    "misspelt": 60,         # a spelling that cleaning knows, in any label column
    "blank_category": 15,
    "blank_payment_mode": 15,
    "shouted": 50,          # all capitals
    "padded": 40,           # a tab before and a no-break space after the text
    "other_date": 300,      # a date layout other than year-month-day
    "impossible_date": 2,   # the 31st of February
    "grouped_amount": 50,   # rupee sign and thousands commas
    "blank_amount": 20,
    "unreadable_amount": 2,
    "flipped_balance": 200,  # the sign of a credit card's balance
}
OTHER_DATE_LAYOUTS = ["dd/MM/yyyy", "MM-dd-yyyy", "dd-MMM-yyyy"]

#: What cleaning maps to canonical labels, and so what can be misspelt.
KNOWN_ALIASES = {
    "account_type": L.ACCOUNT_TYPE_ALIASES,
    "category": L.CATEGORY_ALIASES,
    "city": L.CITY_ALIASES,
    "payment_mode": L.PAYMENT_MODE_ALIASES,
}
LABEL_COLUMNS = ["customer_name", "account_type", "transaction_type", "category", "city", "payment_mode", "status"]


def _defects(column: str, clean: Column, options: list[tuple[int, Column]]) -> Column:
    """Give each row at most one of ``options`` (thousandths of rows, text) by a
    draw for the column; a null text leaves the value as it is."""
    drawn = F.pmod(F.xxhash64("transaction_id", F.lit(column)), F.lit(1000))
    out, upto = F.lit(None).cast("string"), 0
    for rate, text in options:
        out = F.coalesce(out, F.when((drawn >= upto) & (drawn < upto + rate), text))
        upto += rate
    return F.coalesce(out, clean)


def _misspelt(column: str) -> Column:
    """One of the known aliases of the row's label, or null."""
    by_label: dict[str, list[str]] = {}
    for alias, label in KNOWN_ALIASES.get(column, {}).items():
        by_label.setdefault(label, []).append(alias)
    out = F.lit(None).cast("string")
    for label, aliases in by_label.items():
        out = F.when(F.col(column) == label, _pick(aliases, F.pmod(F.xxhash64("transaction_id"), F.lit(1000)))).otherwise(out)
    return out


def _dirty_label(column: str, rates: dict[str, int]) -> Column:
    text = F.col(column)
    shouted = F.when(F.lower(F.upper(text)) == F.lower(text), F.upper(text))  # not where letters are lost
    return _defects(column, text, [
        (rates["misspelt"], _misspelt(column)), (rates.get(f"blank_{column}", 0), F.lit("")), (rates["shouted"], shouted),
        (rates["padded"], F.concat(F.lit("\t"), text, F.lit("\u00a0")))])


def _dirty_values(rates: dict[str, int]) -> dict[str, Column]:
    day, amount, balance = F.col("transaction_date"), F.col("amount"), F.col("balance_after_transaction")
    layouts = [(rates["other_date"] // len(OTHER_DATE_LAYOUTS), F.date_format(day, layout)) for layout in OTHER_DATE_LAYOUTS]
    return {
        "transaction_date": _defects("transaction_date", day.cast("string"), [
            *layouts, (rates["impossible_date"], F.concat(F.lit("31/02/"), F.year(day).cast("string")))]),
        "amount": _defects("amount", amount.cast("string"), [
            (rates["grouped_amount"], F.concat(F.lit("₹"), F.format_number(amount, 2))),
            (rates["blank_amount"], F.lit("")), (rates["unreadable_amount"], F.lit("n/a"))]),
        "balance_after_transaction": _defects("balance_after_transaction", balance.cast("string"), [
            (rates["flipped_balance"], F.when(F.col("account_type") == "Credit Card", (-balance).cast("string")))]),
    }


def _as_export(tx: DataFrame, rates: dict[str, int] | None, labels: bool, values: bool) -> DataFrame:
    unknown = set(rates or {}) - set(DEFECT_RATES)
    if unknown:
        raise ValueError(f"no such defects: {sorted(unknown)}")
    rates = DEFECT_RATES | (rates or {})
    columns = {c: F.col(c).cast("string") for c in EXPORT_COLUMNS}
    if values:
        columns |= _dirty_values(rates)
    if labels:
        columns |= {c: _dirty_label(c, rates) for c in LABEL_COLUMNS}
    return tx.select(*(columns[c].alias(c) for c in EXPORT_COLUMNS))


def corrupt_labels(tx: DataFrame, rates: dict[str, int] | None = None) -> DataFrame:
    """Typed transactions as export text with dirty labels; ``rates`` replaces
    entries of DEFECT_RATES."""
    return _as_export(tx, rates, labels=True, values=False)


def corrupt_values(tx: DataFrame, rates: dict[str, int] | None = None) -> DataFrame:
    """Typed transactions as export text with dirty dates, amounts and balances."""
    return _as_export(tx, rates, labels=False, values=True)


def corrupt_transactions(tx: DataFrame, rates: dict[str, int] | None = None) -> DataFrame:
    """Both at once: a full raw-like export."""
    return _as_export(tx, rates, labels=True, values=True)
