"""Row-by-row Python statements of the cleaning rules, used as a brute-force
check of the Spark jobs.  Deliberately simple and slow."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

EXPORT = ["transaction_id", "customer_id", "customer_name", "account_type", "transaction_date",
          "transaction_time", "transaction_type", "category", "amount",
          "balance_after_transaction", "city", "payment_mode", "status"]

ACCOUNT = {"savings": "Savings", "sav": "Savings", "saving": "Savings", "current": "Current",
           "cur": "Current", "curr": "Current", "credit card": "Credit Card", "cc": "Credit Card",
           "credit": "Credit Card", "creditcard": "Credit Card"}
CANON_CATEGORIES = ["Groceries", "Dining", "Fuel & Transport", "Shopping", "Utilities", "Rent",
                    "Entertainment", "Travel", "Healthcare", "Investment", "Loan Payment", "Salary",
                    "Refund", "Personal Transfer", "Cash Withdrawal", "Cash Deposit"]
CAT_ALIAS = {"grocery": "Groceries", "grocries": "Groceries", "groceires": "Groceries",
             "diningg": "Dining", "fuel": "Fuel & Transport", "transport": "Fuel & Transport",
             "fuel and transport": "Fuel & Transport", "shooping": "Shopping",
             "utilitiies": "Utilities", "utility": "Utilities", "entertainmnt": "Entertainment",
             "travl": "Travel", "healtcare": "Healthcare", "loanpay": "Loan Payment",
             "loan": "Loan Payment", "transfer": "Personal Transfer", "trnsfer": "Personal Transfer",
             "withdrawal": "Cash Withdrawal", "deposit": "Cash Deposit"}
CATEGORY = {c.lower(): c for c in CANON_CATEGORIES} | CAT_ALIAS
SQL_CATEGORY = {k: v for k, v in CATEGORY.items()
                if k not in {"diningg", "fuel", "transport", "fuel and transport", "utility", "loan", "trnsfer"}}
CITIES = ["Mumbai", "Delhi", "Bengaluru", "Hyderabad", "Chennai", "Kolkata", "Pune", "Ahmedabad",
          "Jaipur", "Lucknow", "Chandigarh", "Kochi", "Bhopal", "Patna", "Indore"]
CITY = {c.lower(): c for c in CITIES} | {"bangalore": "Bengaluru", "bengluru": "Bengaluru",
                                          "hydrabad": "Hyderabad", "chenai": "Chennai",
                                          "jaipr": "Jaipur", "cochin": "Kochi"}
SQL_CITY = {"bengluru": "Bengaluru", "bangalore": "Bengaluru", "chenai": "Chennai",
            "hydrabad": "Hyderabad", "jaipr": "Jaipur"}
MODE = {"upi": "UPI", "card": "Card", "net banking": "Net Banking", "netbanking": "Net Banking",
        "internet banking": "Net Banking", "cash": "Cash", "cheque": "Cheque"}
STATUS = {"success": "Success", "failed": "Failed", "pending": "Pending"}
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
CENT = Decimal("0.01")
MAX_MONEY = Decimal("9999999999.99")


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def blank(s):
    return s is None or s.strip() == ""


def trim(s):
    return None if s is None else s.strip()


def title(s):
    if s is None:
        return None
    parts = re.split(r"(\s+)", s)
    return "".join(p if (not p or p[0].isspace()) else p[:1].upper() + p[1:].lower() for p in parts)


def sentence(s):
    return None if s is None else s[:1].upper() + s[1:].lower()


def canon(s, table, blank_value, fallback=title):
    if blank(s):
        return blank_value
    t = s.strip()
    return table.get(t.lower(), fallback(t))


def parse_amount(s):
    """(value, error) of amount text."""
    if blank(s):
        return None, False
    t = s.replace("₹", "").replace(",", "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]{0,2}|\.[0-9]{1,2})", t):
        return None, True
    v = Decimal(t).quantize(CENT)
    if abs(v) > MAX_MONEY:
        return None, True
    return v, False


def parse_decimal(s):
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    try:
        v = Decimal(t).quantize(CENT, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return None if abs(v) > MAX_MONEY else v


def parse_date(s):
    if s is None:
        return None
    t = s.strip()
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", t):
            y, m, d = t.split("-")
            return dt.date(int(y), int(m), int(d))
        if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", t):
            d, m, y = t.split("/")
            return dt.date(int(y), int(m), int(d))
        if re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", t):
            m, d, y = t.split("-")
            return dt.date(int(y), int(m), int(d))
        if re.fullmatch(r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", t):
            d, mon, y = t.split("-")
            if mon.lower() not in MONTHS:
                return None
            return dt.date(int(y), MONTHS.index(mon.lower()) + 1, int(d))
    except ValueError:
        return None
    return None


def is_card(account_type):
    return account_type is not None and account_type.strip().lower() in (
        "credit card", "cc", "credit", "creditcard")


def fix_balance(balance, account_type):
    if balance is not None and balance < 0 and is_card(account_type):
        return -balance, True
    return balance, False


def category_label(s):
    return canon(s, CATEGORY, "Uncategorized")


def median(values, side="upper"):
    values = sorted(values)
    n = len(values)
    return values[n // 2] if side == "upper" else values[(n + 1) // 2 - 1]


def category_medians(rows):
    groups: dict = {}
    everything = []
    for r in rows:
        v, _ = parse_amount(r["amount"])
        if v is not None:
            groups.setdefault(category_label(r["category"]), []).append(v)
            everything.append(v)
    out = {k: (median(v), len(v)) for k, v in groups.items()}
    if everything:
        out[None] = (median(everything), len(everything))
    return out


def clean_row(r, medians):
    """The main cleaner's row: (14 columns, imputed, fixed, quarantine reason)."""
    date = parse_date(r["transaction_date"])
    amount, error = parse_amount(r["amount"])
    imputed = False
    if blank(r["amount"]):
        label = category_label(r["category"])
        m = medians.get(label, medians.get(None))
        amount = m[0] if m else None
        imputed = amount is not None
    balance, fixed = fix_balance(parse_decimal(r["balance_after_transaction"]), r["account_type"])
    reason = ("transaction_date" if date is None else "amount" if error
              else "balance_after_transaction" if balance is None else None)
    name = r["customer_name"]
    name = None if name is None else title(re.sub(r"\s+", " ", name.strip()))
    row = (trim(r["transaction_id"]), trim(r["customer_id"]), name,
           canon(r["account_type"], ACCOUNT, ""), date, trim(r["transaction_time"]),
           None if r["transaction_type"] is None else title(r["transaction_type"].strip()),
           category_label(r["category"]), amount, balance, canon(r["city"], CITY, ""),
           canon(r["payment_mode"], MODE, "Unknown"), canon(r["status"], STATUS, "Unknown"),
           1 if amount is not None and amount > 1_000_000 else 0)
    return row, imputed, fixed, reason


def clean_export(rows):
    medians = category_medians(rows)
    seen = {}
    for r in rows:
        seen[tuple(r[c] for c in EXPORT)] = r
    return [clean_row(r, medians) for r in seen.values()], len(rows) - len(seen)


def sql_medians(rows):
    groups: dict = {}
    for r in rows:
        v, _ = parse_amount(r["amount"])
        key = "" if r["category"] is None else r["category"].strip().lower()
        if v is not None:
            groups.setdefault(key, []).append(v)
    return {k: median(v, "lower") for k, v in groups.items()}


def sql_row(r, medians):
    amount, _ = parse_amount(r["amount"])
    if amount is None:
        amount = medians.get("" if r["category"] is None else r["category"].strip().lower())
    balance, _ = fix_balance(parse_decimal(r["balance_after_transaction"]), r["account_type"])
    name = r["customer_name"]
    return (trim(r["transaction_id"]), trim(r["customer_id"]),
            None if name is None else name.strip().replace("  ", " "),
            canon(r["account_type"], ACCOUNT, "", lambda t: t),
            parse_date(r["transaction_date"]), trim(r["transaction_time"]),
            sentence(trim(r["transaction_type"])),
            canon(r["category"], SQL_CATEGORY, "Uncategorized", sentence),
            amount, balance,
            None if r["city"] is None else SQL_CITY.get(r["city"].strip().lower(), sentence(r["city"].strip())),
            canon(r["payment_mode"], {"netbanking": "Net Banking", "internet banking": "Net Banking"},
                  "Unknown", sentence),
            sentence(trim(r["status"])),
            1 if amount is not None and amount > 1_000_000 else 0)
