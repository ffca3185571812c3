"""The line jobs as streaming queries over a landing folder of raw line files.

Each function starts its queries and returns them.  By default they process
every file available in ``landing`` and stop; with ``every`` (such as
``"10 seconds"``) they keep running and pick up files as they land.  Starting
again with the same ``state`` folder resumes from the checkpoints and processes
only files that arrived since.
Results go under ``out``; the ``read_*`` functions return them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linewise.functions.text import clean_line
from linewise.operators import access_log as access_ops
from linewise.operators import calls as call_ops
from linewise.operators import ledger as ledger_ops
from linewise.operators import lines as line_ops
from linewise.streaming.runner import AppendSink, append_files, landing_stream, read_changelog, start, update, upsert

PATH_KEYS = ["day", "seg1", "seg2", "seg3"]
PAIR_KEYS = ["caller", "callee"]


def stream_access_log_counts(spark: SparkSession, landing: str, schema: StructType, out: str, state: str,
        every: str | None = None) -> list[StreamingQuery]:
    """Day and path hits kept current; bad lines go to ``out/rejects`` instead of stopping the stream."""
    lines = landing_stream(spark, landing, schema)
    counts = access_ops.access_log_counts(lines, on_error="drop")
    queries = [start(upsert(counts, f"{out}/counts", f"{state}/counts", "access_log_counts", PATH_KEYS), every)]
    rejects = access_ops.access_log_rejects(landing_stream(spark, landing, schema))
    queries.append(start(append_files(rejects.select("file_name", "line_no", "line"), f"{out}/rejects",
                               f"{state}/rejects", "access_log_rejects"), every))
    return queries


def read_access_log_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, f"{out}/counts", PATH_KEYS, ["hits"])


def stream_access_rejects(spark: SparkSession, landing: str, schema: StructType, out: str, state: str,
        every: str | None = None) -> list[StreamingQuery]:
    """Append-only quarantine feed of access lines the parser cannot read."""
    rejects = access_ops.access_log_rejects(landing_stream(spark, landing, schema))
    queries = [start(append_files(rejects.select("file_name", "line_no", "line"), f"{out}/rejects",
                               f"{state}/rejects", "access_rejects"), every)]
    return queries


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Rows committed by an append stream (only files recorded in its metadata log)."""
    return spark.read.parquet(path)


def stream_call_pair_stats(spark: SparkSession, landing: str, schema: StructType, out: str, state: str,
        every: str | None = None) -> list[StreamingQuery]:
    """Calls and mean duration per directed pair, kept current."""
    calls = call_ops.parse_calls(landing_stream(spark, landing, schema), on_error="drop")
    stats = calls.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("duration").alias("avg_duration")
    )
    queries = [start(upsert(stats, f"{out}/stats", f"{state}/stats", "call_pair_stats", PAIR_KEYS), every)]
    return queries


def read_call_pair_stats(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, f"{out}/stats", PAIR_KEYS, ["calls", "avg_duration"])


def stream_monthly_totals(spark: SparkSession, landing: str, schema: StructType, out: str, state: str,
        every: str | None = None) -> list[StreamingQuery]:
    """Month-of-year totals kept current; bad lines go to ``out/rejects``."""
    ledger = ledger_ops.parse_ledger(landing_stream(spark, landing, schema), on_error="drop")
    totals = ledger_ops.monthly_totals(ledger)
    queries = [start(upsert(totals, f"{out}/totals", f"{state}/totals", "monthly_totals", ["month"]), every)]
    rejects = ledger_ops.ledger_rejects(landing_stream(spark, landing, schema))
    queries.append(start(append_files(rejects, f"{out}/rejects", f"{state}/rejects", "ledger_rejects"), every))
    return queries


def read_monthly_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, f"{out}/totals", ["month"], ["total"])


def stream_line_counts(spark: SparkSession, landing: str, schema: StructType, out: str, state: str,
        every: str | None = None) -> list[StreamingQuery]:
    """Whole-line counts kept current as lines arrive."""
    counts = line_ops.line_counts(landing_stream(spark, landing, schema))
    queries = [start(upsert(counts, f"{out}/counts", f"{state}/counts", "line_counts", ["line"]), every)]
    return queries


def read_line_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, f"{out}/counts", ["line"], ["n"])


def stream_regex_alerts(spark: SparkSession, landing: str, schema: StructType, rules: Sequence[tuple[int, str]],
                        out: str, state: str,
        every: str | None = None) -> list[StreamingQuery]:
    """Append one alert per (enabled rule, arriving line) where the rule matches."""
    lines = landing_stream(spark, landing, schema)
    alerts = line_ops.scan_rule_matches(lines, rules, clean_line(F.col("line")), ["file_name", "line_no"])
    queries = [start(append_files(alerts, f"{out}/alerts", f"{state}/alerts", "regex_alerts"), every)]
    return queries


def stream_dedup_access_lines(spark: SparkSession, landing: str, schema: StructType, out: str, state: str,
        every: str | None = None, files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append each (file_name, line_no) once: the delivery that arrives first.

    Of deliveries in one micro-batch, the one with the earliest ``loaded_at``
    counts, unstamped ones first, whatever the order of rows and files.  So
    files that belong together should arrive in one micro-batch, which by
    default takes all that have landed.  However late a line is delivered
    again, it isn't appended again.
    """
    # The same for all rows of a micro-batch, also when it is replayed.
    lines = landing_stream(spark, landing, schema, files_per_trigger, None).withColumn("_batch", F.current_timestamp())
    first = lines.groupBy("file_name", "line_no").agg(
        F.min(F.struct("loaded_at", "line")).alias("_first"), F.min("_batch").alias("_began"), F.max("_batch").alias("_now"))
    new = first.where("_began = _now").select("file_name", "line_no", "_first.line", "_first.loaded_at")
    return [start(update(new, AppendSink(f"{out}/first"), f"{state}/first", "dedup_access_lines"), every)]


def read_first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/first").drop("batch_id")
