"""Strict number parsing.

Spark's casts are lenient: they trim spaces and accept ``inf`` or a ``d``
suffix.  The text formats here are plain, so each cast is guarded by a regular
expression that says exactly which spellings are numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing else.
INT_TEXT = r"^[+-]?[0-9]+\z"

# Optional sign, then NaN, Infinity, or decimal digits with an optional point
# and exponent.  Exponents beyond the double range give an infinity.
DOUBLE_TEXT = r"^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int32(c: Column | str) -> Column:
    """A signed 32-bit integer written plainly, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def parse_decimal_double(c: Column | str) -> Column:
    """A double written as a plain decimal (or NaN/Infinity), else null."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_TEXT), c.try_cast("double"))
