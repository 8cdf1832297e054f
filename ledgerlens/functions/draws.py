"""Deterministic pseudo-random draws keyed by a transaction id.

Synthetic test data (injected outliers, duplicates, corrupted labels) must not
depend on partitioning or on the engine, so every "random" choice is a pure
function of the row's key: ``u(k, s)`` is a number from 0 to 999 computed with
64-bit integer arithmetic from the key number ``k`` and a salt ``s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import col_of, trim_ws

#: Constants of the draw: a prime modulus and two multipliers.
DRAW_MODULUS = 1000003
KEY_MULTIPLIER = 7919
SALT_MULTIPLIER = 104729


def key_number(transaction_id) -> Column:
    """The number after the 'T' of a trimmed transaction id, else null."""
    digits = F.regexp_extract(trim_ws(transaction_id), r"^T([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def draw(k, salt: int) -> Column:
    """``u(k, s) = ((x * x) mod 1000003) mod 1000`` with
    ``x = (k * 7919 + s * 104729) mod 1000003``."""
    x = F.pmod(col_of(k) * F.lit(KEY_MULTIPLIER) + F.lit(salt * SALT_MULTIPLIER),
               F.lit(DRAW_MODULUS))
    return F.pmod(F.pmod(x * x, F.lit(DRAW_MODULUS)), F.lit(1000))


def draw_py(k: int, salt: int) -> int:
    """The same draw in plain Python, for tests and small lookups."""
    x = (k * KEY_MULTIPLIER + salt * SALT_MULTIPLIER) % DRAW_MODULUS
    return (x * x % DRAW_MODULUS) % 1000
