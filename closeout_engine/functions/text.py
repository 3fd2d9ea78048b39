"""Text and number helpers shared by every operator.

All helpers build Catalyst expressions, so they run inside whole-stage
code generation on the executors; nothing here evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() treats as white space: the Unicode
# White_Space set plus the four ASCII information separators U+001C-U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain finite decimal number in ASCII digits, optional sign and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for null, empty and white-space-only text."""
    c = col(c)
    return c.isNull() | (strip(c) == F.lit(""))


def blank_to_null_cell(c: Column | str) -> Column:
    """The cell itself, or null when it is empty or only white space."""
    c = col(c)
    return F.when(strip(c) != F.lit(""), c)


def num(c: Column | str) -> Column:
    """Parse a plain finite number such as ``-3``, ``1e3`` or `` 7 ``.

    Thousands separators, brackets, ``nan``, ``inf``, type suffixes such as
    ``5d`` and non-ASCII digits all give null, unlike a bare cast.
    """
    s = strip(c)
    value = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def named(header: Column | str, cells: Column | str, name: str) -> Column:
    """The cell under the first header entry equal to ``name`` (case-sensitive).

    Null when the header has no such entry or the row is too short.
    """
    pos = F.array_position(col(header), F.lit(name)).cast("int")
    return F.get(col(cells), pos - F.lit(1))


def cell(cells: Column | str, i: int) -> Column:
    """Zero-based cell access that gives null past the end of the row."""
    return F.get(col(cells), F.lit(i))
