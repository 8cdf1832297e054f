"""White space and letter-case expressions.

Export files pad values with spaces, tabs and no-break spaces, so "white space"
here is the full Unicode set (what Python's ``str.isspace`` accepts), not just
the ASCII space that Spark's ``trim`` removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character treated as white space: tab, line feed, vertical tab, form
#: feed, carriage return, the four ASCII separators, space, next line, no-break
#: space, ogham space mark, the en quad to hair space range, line and paragraph
#: separators, narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

#: The same set as a regular-expression character class (Java and RE2 syntax).
WS_CLASS = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE) + "]"
NON_WS_CLASS = "[^" + WS_CLASS[1:]

#: The ASCII control characters that count as white space.
ASCII_CONTROL_WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove white space at both ends; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True when the value is null or holds only white space."""
    return F.coalesce(trim_ws(c) == F.lit(""), F.lit(True))


def blank_to_null(c) -> Column:
    t = trim_ws(c)
    return F.when(t != F.lit(""), t)


def is_plain_ascii(c) -> Column:
    """True for text of printable ASCII only, where the only white space is
    the space character.  Such text takes the cheap code paths below."""
    x = col_of(c)
    return (F.length(x) == F.octet_length(x)) & (
        F.length(F.translate(x, ASCII_CONTROL_WS, "")) == F.length(x))


def collapse_ws(c) -> Column:
    """Trim, then replace every inner run of white space by one space."""
    t = trim_ws(c)
    return F.when(is_plain_ascii(t) & (F.instr(t, "  ") == 0), t).otherwise(
        F.regexp_replace(t, WS_CLASS + "+", " "))


def title_case(c) -> Column:
    """Upper-case the first character of each white-space-separated word and
    lower-case the rest, keeping the white space between words as it is.

    Plain ASCII text uses Spark's ``initcap``, which gives the same result
    there; other text is split into word and white-space runs and each word
    is cased on its own (so a tab or no-break space also separates words).
    """
    x = col_of(c)
    tokens = F.regexp_extract_all(x, F.lit(f"{WS_CLASS}+|{NON_WS_CLASS}+"), 0)
    cased = F.transform(
        tokens,
        lambda w: F.when(w.rlike(f"^{WS_CLASS}"), w).otherwise(
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
    )
    return F.when(is_plain_ascii(x), F.initcap(x)).when(x.isNotNull(), F.array_join(cased, ""))


def sentence_case(c) -> Column:
    """Upper-case the first character and lower-case the rest."""
    x = col_of(c)
    return F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))
