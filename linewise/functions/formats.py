"""Number renderings used by the text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_grouped_count(c: Column) -> Column:
    """An integer with comma digit grouping: 1234 -> '1,234'."""
    return F.format_number(c, 0)


def format_mean(c: Column, exact: bool = False) -> Column:
    """Exactly three decimals, no leading zero below 1 and no grouping.

    0.5 prints as '.500' and -0.25 as '-.250'.  A double rounds half-even on
    its exact binary value; with ``exact=True`` the column is a decimal and
    rounds half-even on its digits.  Non-finite doubles print as 'NaN',
    'Infinity' or '-Infinity'.
    """
    text = F.call_function("format_number", c, F.lit(".000"))
    if exact:
        return text
    return (
        F.when(F.isnan(c), F.lit("NaN"))
        .when(c == float("inf"), F.lit("Infinity"))
        .when(c == float("-inf"), F.lit("-Infinity"))
        .otherwise(text)
    )
