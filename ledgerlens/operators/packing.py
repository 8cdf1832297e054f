"""Text columns joined into one, for rows that move between tasks.

Each text column costs a moving row an offset, a length and padding, which
compress badly: transactions take about a third more room with their texts apart
than with them joined.  Every value comes back as it was, nulls and control characters
included, and joined texts sort as their columns do one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACKED = "_texts"

#: A text starts with TEXT, a null is empty, and both stop at END.  Inside a text,
#: ESCAPE and a second character stand for END and for ESCAPE itself.
END, ESCAPE, TEXT = "\x00", "\x01", "\x02"
ESCAPED = [(ESCAPE, ESCAPE + "\x03"), (END, ESCAPE + "\x02")]


def join_texts(columns: list[str]) -> Column:
    """One text that holds the texts of ``columns``."""
    parts = []
    for text in map(F.col, columns):
        for plain, escaped in ESCAPED:
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        parts += [F.coalesce(F.concat(F.lit(TEXT), text), F.lit("")), F.lit(END)]
    return F.concat(*parts)


def split_texts(joined: str, columns: list[str]) -> list[Column]:
    """The columns that ``join_texts`` was given, from the column named ``joined``."""
    found = []
    for i, name in enumerate(columns, 1):
        part = F.split_part(F.col(joined), F.lit(END), F.lit(i))
        text = F.substring(part, 2, 1 << 30)
        for plain, escaped in reversed(ESCAPED):
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        found.append(F.when(part != "", text).alias(name))
    return found


def packed_texts(df: DataFrame, keep: list[str]) -> list[str]:
    """The text columns of ``df`` besides ``keep``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in keep]


def pack(df: DataFrame, keep: list[str]) -> DataFrame:
    """``df`` with its text columns, but for ``keep``, joined in ``_texts``."""
    texts = packed_texts(df, keep)
    return df.select(*[c for c in df.columns if c not in texts], join_texts(texts).alias(PACKED))


def unpacked(like: DataFrame, keep: list[str], within: str = "") -> list[Column]:
    """The columns of ``like``, in their order, from the rows of ``pack(like, keep)``.

    ``within`` goes before the names of packed columns that are fields of a struct.
    """
    texts = packed_texts(like, keep)
    split = dict(zip(texts, split_texts(within + PACKED, texts)))
    return [split.get(c, F.col(within + c)) for c in like.columns]
