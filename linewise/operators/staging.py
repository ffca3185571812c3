"""Computing derived columns exactly once per row.

Catalyst pushes a filter below the projections it sits on and substitutes
the projected expressions into the condition.  For a parser that means a
filter on a parsed field parses each line a second time, and staged
intermediate columns are copied into the condition once per reference.
Columns produced by a generator cannot be substituted, so computing the
parsed fields in a one-element ``inline`` keeps every later filter above the
parse: each line is parsed once, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    fields = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(fields)))
