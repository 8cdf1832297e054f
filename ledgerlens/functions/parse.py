"""Parsers from raw export text to typed values.

Each parser guards the text with a shape pattern before converting it, so a
malformed value becomes null (and can be reported) instead of failing the job
or being read in a surprising way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import col_of, is_blank, trim_ws
from ledgerlens.schemas import MONEY

#: A plain decimal number with at most two decimals, optionally signed.
AMOUNT_SHAPE = r"^[+-]?([0-9]+\.?[0-9]{0,2}|\.[0-9]{1,2})$"
#: A plain decimal number, optionally signed.
DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

#: Accepted date layouts, tried in this order: (shape, Spark pattern).
#: Slashes are day first; dashes with a numeric month are month first unless
#: the year leads; the fourth layout has an English month abbreviation.
DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy"),
]


def strip_amount_text(c) -> Column:
    """Amount text without rupee signs and thousands commas, trimmed."""
    return trim_ws(F.translate(col_of(c), "₹,", ""))


def parse_amount(c) -> Column:
    """Money from amount text such as ``₹1,234.50``; null when blank or unreadable."""
    text = strip_amount_text(c)
    return F.when(text.rlike(AMOUNT_SHAPE), text.try_cast(MONEY))


def amount_error(c) -> Column:
    """True when the amount text is not blank but does not parse."""
    return (~is_blank(c)) & parse_amount(c).isNull()


def parse_decimal(c, dtype=MONEY) -> Column:
    """A signed plain decimal from trimmed text; null when unreadable."""
    text = trim_ws(c)
    return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast(dtype))


def parse_date(c) -> Column:
    """A date from text in one of ``DATE_FORMATS``; null for impossible dates,
    blanks and anything else."""
    text = trim_ws(c)
    return F.coalesce(*[
        F.when(text.rlike(shape), F.try_to_date(text, fmt)) for shape, fmt in DATE_FORMATS
    ])


def month_key(c) -> Column:
    """The ``yyyy-MM`` text of a date."""
    return F.date_format(col_of(c), "yyyy-MM")
