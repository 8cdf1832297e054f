"""Canonical labels and the alias dictionaries that map raw spellings to them.

A raw label is canonicalised by trimming it, lower-casing it and looking the
result up here; a miss falls back to a case rule (title case by default).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_blank, sentence_case, title_case, trim_ws

TRANSACTION_TYPES = ["Debit", "Credit", "Transfer", "Withdrawal", "Deposit"]
ACCOUNT_TYPES = ["Savings", "Current", "Credit Card"]
CATEGORIES = [
    "Groceries", "Dining", "Fuel & Transport", "Shopping", "Utilities", "Rent",
    "Entertainment", "Travel", "Healthcare", "Investment", "Loan Payment", "Salary",
    "Refund", "Personal Transfer", "Cash Withdrawal", "Cash Deposit",
]
PAYMENT_MODES = ["UPI", "Card", "Net Banking", "Cash", "Cheque"]
STATUSES = ["Success", "Failed", "Pending"]
CITIES = [
    "Mumbai", "Delhi", "Bengaluru", "Hyderabad", "Chennai", "Kolkata", "Pune", "Ahmedabad",
    "Jaipur", "Lucknow", "Chandigarh", "Kochi", "Bhopal", "Patna", "Indore",
]
UNCATEGORIZED = "Uncategorized"
UNKNOWN = "Unknown"

# Raw spellings (trimmed, lower-cased) and the canonical label each stands for.
ACCOUNT_TYPE_ALIASES = {
    "sav": "Savings", "saving": "Savings",
    "cur": "Current", "curr": "Current",
    "cc": "Credit Card", "credit": "Credit Card", "creditcard": "Credit Card",
}
CATEGORY_ALIASES = {
    "grocery": "Groceries", "grocries": "Groceries", "groceires": "Groceries",
    "diningg": "Dining",
    "fuel": "Fuel & Transport", "transport": "Fuel & Transport",
    "fuel and transport": "Fuel & Transport",
    "shooping": "Shopping",
    "utilitiies": "Utilities", "utility": "Utilities",
    "entertainmnt": "Entertainment",
    "travl": "Travel",
    "healtcare": "Healthcare",
    "loanpay": "Loan Payment", "loan": "Loan Payment",
    "transfer": "Personal Transfer", "trnsfer": "Personal Transfer",
    "withdrawal": "Cash Withdrawal",
    "deposit": "Cash Deposit",
}
CITY_ALIASES = {
    "bangalore": "Bengaluru", "bengluru": "Bengaluru",
    "hydrabad": "Hyderabad",
    "chenai": "Chennai",
    "jaipr": "Jaipur",
    "cochin": "Kochi",
}
PAYMENT_MODE_ALIASES = {"netbanking": "Net Banking", "internet banking": "Net Banking"}

# The SQL cleaning variant knows fewer aliases than the default cleaner.
SQL_CATEGORY_ALIASES_MISSING = [
    "diningg", "fuel", "transport", "fuel and transport", "utility", "loan", "trnsfer",
]
SQL_CITY_ALIASES = {
    "bengluru": "Bengaluru", "bangalore": "Bengaluru", "chenai": "Chennai",
    "hydrabad": "Hyderabad", "jaipr": "Jaipur",
}


def with_own_labels(labels: list[str], aliases: dict[str, str]) -> dict[str, str]:
    """The alias dictionary plus every canonical label's own lower case."""
    table = {label.lower(): label for label in labels}
    table.update(aliases)
    return table


ACCOUNT_TYPE_MAP = with_own_labels(ACCOUNT_TYPES, ACCOUNT_TYPE_ALIASES)
CATEGORY_MAP = with_own_labels(CATEGORIES, CATEGORY_ALIASES)
CITY_MAP = with_own_labels(CITIES, CITY_ALIASES)
PAYMENT_MODE_MAP = with_own_labels(PAYMENT_MODES, PAYMENT_MODE_ALIASES)
STATUS_MAP = with_own_labels(STATUSES, {})
SQL_CATEGORY_MAP = {k: v for k, v in CATEGORY_MAP.items() if k not in SQL_CATEGORY_ALIASES_MISSING}
SQL_PAYMENT_MODE_MAP = dict(PAYMENT_MODE_ALIASES)


def literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])


def lookup_key(c) -> Column:
    """The lookup key of a raw label: trimmed and lower-cased."""
    return F.lower(trim_ws(c))


def canonicalise(c, mapping: dict[str, str], blank: str | None = "",
                 fallback: str = "title") -> Column:
    """Map a raw label through ``mapping``.

    ``blank`` is the result for null or white-space-only text (``None`` gives
    null, ``"keep"`` applies the fallback, so null stays null and white space
    becomes the empty string).  A miss gives the trimmed text in ``fallback`` case: ``"title"``,
    ``"sentence"`` or ``"trim"`` (trimmed, case kept).
    """
    trimmed = trim_ws(c)
    key = F.lower(trimmed)
    if fallback == "title":
        miss = title_case(trimmed)
    elif fallback == "sentence":
        miss = sentence_case(trimmed)
    else:
        miss = trimmed
    hit = F.try_element_at(literal_map(mapping), key)
    if blank == "keep":
        return F.coalesce(hit, miss)
    blank_value = F.lit(blank) if blank is not None else F.lit(None).cast("string")
    return F.when(is_blank(c), blank_value).otherwise(F.coalesce(hit, miss))
