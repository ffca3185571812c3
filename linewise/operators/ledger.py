"""Wallet export lines: ``<yyyy-MM-dd>,<signed integer amount>[,<memo>]``.

The line is split on commas with trailing empty fields dropped.  The month is
characters 6-7 of the first field, never validated, and the year is dropped:
totals are per month of year.  Amounts are 32-bit integers written plainly and
are summed in 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.numbers import parse_int32
from linewise.functions.text import clean_line, java_split
from linewise.operators.aggregates import sum_by
from linewise.operators.errors import bad_line_message, keep_good
from linewise.operators.staging import evaluate_once


def with_ledger_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``date_text``, ``month``, ``amount`` and helpers ``_has_comma`` / ``_ok``."""
    df = lines.withColumn("_s", clean_line(F.col(line_col)))
    df = df.withColumn("_fields", java_split(F.col("_s"), ","))
    df = df.withColumns({
        "_first": F.get(F.col("_fields"), 0),
        "_amount": parse_int32(F.get(F.col("_fields"), 1)),
    })
    ok = F.coalesce((F.length("_first") >= 7) & F.col("_amount").isNotNull(), F.lit(False))
    df = df.withColumn("_okv", ok)
    good = F.col("_okv")
    return evaluate_once(df, {
        "date_text": F.when(good, F.col("_first")),
        "month": F.when(good, F.substring("_first", 6, 2)),
        "amount": F.when(good, F.col("_amount")),
        "_has_comma": F.col("_s").contains(","),
        "_ok": good,
    }).drop("_s", "_fields", "_first", "_amount", "_okv")


def parse_ledger(lines: DataFrame, on_error: str = "fail", line_col: str = "line") -> DataFrame:
    """Typed ledger rows: input columns plus ``date_text``, ``month``, ``amount``.

    Lines without a comma are skipped.  A line with a comma is bad when its
    first field is shorter than 7 characters, it has no second field, or the
    second field is not a plain 32-bit integer.
    """
    df = with_ledger_fields(lines, line_col).where(F.col("_has_comma"))
    df = keep_good(df, F.col("_ok"), on_error, bad_line_message("ledger"))
    return df.drop("_has_comma", "_ok")


def ledger_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with a comma that the ledger parser cannot read, unchanged."""
    df = with_ledger_fields(lines, line_col)
    return df.where(F.col("_has_comma") & ~F.col("_ok")).select(*lines.columns)


def wrap_int32(total: Column) -> Column:
    """Two's-complement wrap of a 64-bit value into the signed 32-bit range."""
    return (F.pmod(total + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Exact signed total per month of year, all years and wallets together."""
    return sum_by(ledger, ["month"], "amount")
