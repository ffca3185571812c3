"""Call detail records: ``<caller> <callee> <duration>`` on single spaces.

Fields are split on single spaces with trailing empty fields dropped, so a
trailing space is harmless while a doubled inner space adds a field.  A line
needs exactly three fields; the duration is a plain decimal double (NaN and
Infinity allowed).  Names are kept exactly, so ``(a, b)`` and ``(b, a)`` are
different pairs and so are ``(a$b, c)`` and ``(a, b$c)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.formats import format_grouped_count, format_mean
from linewise.functions.numbers import parse_decimal_double
from linewise.functions.text import clean_line, java_split
from linewise.operators.errors import bad_line_message, keep_good
from linewise.operators.staging import evaluate_once


def with_call_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``caller``, ``callee``, ``duration`` and helper ``_fields_ok`` / ``_duration_ok``."""
    df = lines.withColumn("_s", clean_line(F.col(line_col)))
    df = df.withColumn("_fields", java_split(F.col("_s"), " "))
    df = df.withColumn("_three", F.size("_fields") == 3)
    df = df.withColumn("_d", F.when(F.col("_three"), parse_decimal_double(F.get(F.col("_fields"), 2))))
    three = F.col("_three")
    return evaluate_once(df, {
        "caller": F.when(three, F.get(F.col("_fields"), 0)),
        "callee": F.when(three, F.get(F.col("_fields"), 1)),
        "duration": F.col("_d"),
        "_fields_ok": three,
        "_duration_ok": three & F.col("_d").isNotNull(),
    }).drop("_s", "_fields", "_three", "_d")


def parse_calls(lines: DataFrame, on_error: str = "drop", line_col: str = "line") -> DataFrame:
    """Typed calls: input columns plus ``caller``, ``callee``, ``duration``.

    Lines with other than three fields are always skipped.  A three-field line
    whose duration is not a number is skipped under ``on_error="drop"`` (the
    call statistics job) and fails the job under ``"fail"``.
    """
    df = with_call_fields(lines, line_col).where(F.col("_fields_ok"))
    df = keep_good(df, F.col("_duration_ok"), on_error, bad_line_message("call"))
    return df.drop("_fields_ok", "_duration_ok")


def call_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines the call parser skips, with ``reason`` 'field_count' or 'duration'."""
    df = with_call_fields(lines, line_col)
    reason = F.when(~F.col("_fields_ok"), F.lit("field_count")).when(
        ~F.col("_duration_ok"), F.lit("duration")
    )
    return df.where(reason.isNotNull()).select(*lines.columns, reason.alias("reason"))


def call_pair_stats(calls: DataFrame) -> DataFrame:
    """Calls and mean duration per directed (caller, callee) pair."""
    return calls.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("duration").alias("avg_duration"),
    )


def call_measure_vectors(calls: DataFrame) -> DataFrame:
    """One ``[1.0, duration]`` measure vector per call, not aggregated."""
    return calls.select(
        *[c for c in calls.columns if c not in ("caller", "callee", "duration")],
        "caller",
        "callee",
        F.array(F.lit(1.0), F.col("duration")).alias("measures"),
    )


def pair_report(stats: DataFrame, mean_col: str = "avg_duration", exact: bool = False) -> DataFrame:
    """Render pair statistics as ``key = 'caller callee'`` and ``value = 'calls mean'``.

    The count is digit-grouped ('1,234') and the mean has three decimals with
    no leading zero ('.500').  Rows keep their other columns for ordering.
    """
    return stats.select(
        "*",
        F.concat_ws(" ", "caller", "callee").alias("key"),
        F.concat_ws(" ", format_grouped_count(F.col("calls")), format_mean(F.col(mean_col), exact)).alias(
            "value"
        ),
    )


def call_pair_report(calls: DataFrame) -> DataFrame:
    """The text report per directed pair, with repeatable means.

    ``key`` is 'caller callee'; ``value`` is the digit-grouped call count and
    the mean with three decimals.  When all of a pair's durations are finite
    the mean is computed exactly in decimal and rounded half-even, so the
    report does not depend on summation order or partitioning; durations too
    large for that, NaN and infinities go through the double mean.  Other columns:
    ``caller``, ``callee``, ``calls``, ``avg_duration``.
    """
    finite = ~F.isnan("duration") & (F.abs("duration") != float("inf"))
    exact = F.col("duration").try_cast("decimal(38,10)")
    summary = calls.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("duration").alias("avg_duration"),
        F.try_sum(F.when(finite, exact)).alias("_exact_sum"),
        F.bool_and(finite & exact.isNotNull()).alias("_exact"),
    )
    exact_mean = F.bround(F.col("_exact_sum") / F.col("calls").cast("decimal(20,0)"), 3)
    mean_text = F.when(F.col("_exact") & exact_mean.isNotNull(), format_mean(exact_mean, exact=True)).otherwise(
        format_mean(F.col("avg_duration"))
    )
    return summary.select(
        "caller",
        "callee",
        "calls",
        "avg_duration",
        F.concat_ws(" ", "caller", "callee").alias("key"),
        F.concat_ws(" ", format_grouped_count(F.col("calls")), mean_text).alias("value"),
    )
