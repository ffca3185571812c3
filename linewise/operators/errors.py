"""What a parser does with a line it cannot read.

``on_error="drop"`` skips the line; ``on_error="fail"`` makes the job fail on
it.  Either way the same lines can be listed by the parser's ``*_rejects``
companion, so a quarantine never depends on the policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR = ("fail", "drop")


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def keep_good(df: DataFrame, ok: Column, on_error: str, message: Column) -> DataFrame:
    """Keep rows where ``ok`` is true; other rows are dropped or raise ``message``.

    The check is a filter, not a projected column, so Catalyst cannot prune it
    away when the result's columns are not used.
    """
    check_on_error(on_error)
    ok = F.coalesce(ok, F.lit(False))
    if on_error == "drop":
        return df.where(ok)
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))


def bad_line_message(kind: str) -> Column:
    """Error text naming the file and line of a bad row, when the input has them."""
    return F.concat(
        F.lit(f"bad {kind} line at "),
        F.coalesce(F.col("file_name").cast("string"), F.lit("?")),
        F.lit(":"),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
    )
