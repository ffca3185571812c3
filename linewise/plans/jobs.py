"""End-to-end jobs: read raw lines, compute, and write a sorted text report.

Each job takes its input and output locations as arguments, writes
``key TAB value`` lines sorted by key into a folder that must not exist yet,
and lets any failure propagate, so a failed step is never reported as
success.  Input is either a parquet table with ``file_name``, ``line_no`` and
``line`` columns, or text files (``input_format="text"``), whose lines get
the file path as ``file_name``.

Jobs that read dirty input take ``on_error``: ``"fail"`` (the default) stops
on the first bad line, ``"drop"`` skips bad lines.  With ``rejects_path`` the
bad lines are also written there as a parquet quarantine table, before the
report, so that they can be inspected when a bad line stops the job.  Bad
lines of text files are kept with their byte offset and line number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import access_log as access_ops
from linewise.operators import calls as call_ops
from linewise.operators import ledger as ledger_ops
from linewise.operators import lines as line_ops
from linewise.operators import pairs as pair_ops
from linewise.operators.errors import check_on_error
from linewise.sources.positioned import read_positioned_lines
from linewise.sources.text import read_lines, write_key_value_text

INPUT_FORMATS = ("parquet", "text")


def read_raw_lines(spark: SparkSession, input_path: str | Sequence[str], input_format: str = "parquet") -> DataFrame:
    """Raw lines with ``file_name``, ``line_no`` and ``line`` (plus any other table columns)."""
    if input_format == "parquet":
        paths = [input_path] if isinstance(input_path, str) else list(input_path)
        return spark.read.parquet(*paths)
    if input_format == "text":
        raw = read_lines(spark, input_path, with_source=True)
        return raw.select("file_name", F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    raise ValueError(f"input_format must be one of {INPUT_FORMATS}")


def _write_rejects(spark: SparkSession, input_path: str | Sequence[str], input_format: str,
                   rejects_of: Callable[[DataFrame], DataFrame], rejects_path: str | None) -> None:
    if rejects_path:
        lines = (read_positioned_lines(spark, input_path) if input_format == "text"
                 else read_raw_lines(spark, input_path, input_format))
        rejects_of(lines).write.mode("errorifexists").parquet(rejects_path)


def run_access_log_job(spark: SparkSession, input_path: str, output_path: str, *, on_error: str = "fail",
                       log_format: str = "common", methods: Sequence[str] = access_ops.METHODS,
                       protocols: Sequence[str] = access_ops.PROTOCOLS, rejects_path: str | None = None,
                       input_format: str = "parquet") -> DataFrame:
    """Daily non-404 hits per last three segments of four-segment paths.

    Writes ``day TAB seg1 TAB seg2 TAB seg3 TAB hits`` sorted by key and
    returns the counts.
    """
    check_on_error(on_error)
    lines = read_raw_lines(spark, input_path, input_format)
    counts = access_ops.access_log_counts(lines, on_error, log_format, methods, protocols)
    keys = ["day", "seg1", "seg2", "seg3"]
    _write_rejects(spark, input_path, input_format, lambda rows: access_ops.access_log_rejects(rows, log_format),
                   rejects_path)
    write_key_value_text(counts.orderBy(*keys), output_path, keys, ["hits"])
    return counts


def run_call_stats_job(spark: SparkSession, input_path: str, output_path: str, *,
                       input_format: str = "parquet") -> DataFrame:
    """Calls and mean duration per directed pair; unparsable lines are skipped.

    Writes ``caller callee TAB calls mean`` lines sorted by caller then callee
    (counts digit-grouped, exact means with three decimals) and returns the
    typed statistics.
    """
    lines = read_raw_lines(spark, input_path, input_format)
    calls = call_ops.parse_calls(lines, on_error="drop")
    report = call_ops.call_pair_report(calls).orderBy("caller", "callee")
    write_key_value_text(report, output_path, ["key"], ["value"])
    return call_ops.call_pair_stats(calls)


def run_call_vectors_job(spark: SparkSession, input_path: str, output_path: str, *, on_error: str = "fail",
                         rejects_path: str | None = None, input_format: str = "parquet") -> DataFrame:
    """One ``[1.0, duration]`` vector per call, stored as a parquet table for later jobs.

    Lines without exactly three fields are skipped; ``on_error`` decides about
    durations that are not numbers, and only those lines are quarantined.
    """
    lines = read_raw_lines(spark, input_path, input_format)
    vectors = call_ops.call_measure_vectors(call_ops.parse_calls(lines, on_error))
    _write_rejects(spark, input_path, input_format,
                   lambda rows: call_ops.call_rejects(rows).where("reason = 'duration'"), rejects_path)
    vectors.select("caller", "callee", "measures").write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def run_monthly_totals_job(spark: SparkSession, input_path: str, output_path: str, *, on_error: str = "fail",
                           rejects_path: str | None = None, input_format: str = "parquet") -> DataFrame:
    """Signed total per month of year; writes ``month TAB total`` sorted by month."""
    lines = read_raw_lines(spark, input_path, input_format)
    totals = ledger_ops.monthly_totals(ledger_ops.parse_ledger(lines, on_error=on_error))
    _write_rejects(spark, input_path, input_format, ledger_ops.ledger_rejects, rejects_path)
    write_key_value_text(totals.orderBy("month"), output_path, ["month"], ["total"])
    return totals


def run_line_counts_job(spark: SparkSession, input_path: str, output_path: str, *,
                        input_format: str = "parquet") -> DataFrame:
    """Occurrences of each distinct whole line; writes ``line TAB n`` sorted by line."""
    lines = read_raw_lines(spark, input_path, input_format)
    counts = line_ops.line_counts(lines)
    write_key_value_text(counts.orderBy("line"), output_path, ["line"], ["n"])
    return counts


def run_secondary_sort_job(spark: SparkSession, input_path: str, output_path: str, *, on_error: str = "fail",
                           rejects_path: str | None = None, input_format: str = "parquet") -> DataFrame:
    """Integer pairs in ascending order of first then second; writes ``first TAB second``.

    Part files read in name order are globally sorted.
    """
    lines = read_raw_lines(spark, input_path, input_format)
    pairs = pair_ops.parse_int_pairs(lines, on_error=on_error).select("first", "second").orderBy("first", "second")
    _write_rejects(spark, input_path, input_format, pair_ops.int_pair_rejects, rejects_path)
    write_key_value_text(pairs, output_path, ["first"], ["second"])
    return pairs


JOBS = {
    "access-log": run_access_log_job,
    "call-stats": run_call_stats_job,
    "call-vectors": run_call_vectors_job,
    "monthly-totals": run_monthly_totals_job,
    "line-counts": run_line_counts_job,
    "secondary-sort": run_secondary_sort_job,
}
