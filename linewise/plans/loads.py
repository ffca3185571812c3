"""Loads of raw line tables into typed tables, with rejected lines kept aside.

Each load writes two parquet tables under a target folder: ``typed`` with
one row per readable line and ``rejects`` with the lines the parser could not
read.  Re-running a load for the same input replaces what it wrote: the
access-log table is partitioned by day and only the days present in the run
are overwritten, together with the rejects of the run's files; the other
tables are replaced whole.  The functions return
the typed table as read back from storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import access_log as access_ops
from linewise.operators import calls as call_ops
from linewise.operators import ledger as ledger_ops
from linewise.session import new_work_path
from linewise.sources.tables import read_table, write_table

ACCESS_COLUMNS = ["file_name", "line_no", "day", "client", "method", "status", "request", "loaded_at"]
CALL_COLUMNS = ["file_name", "line_no", "caller", "callee", "duration", "loaded_at"]
LEDGER_COLUMNS = ["wallet_id", "file_name", "line_no", "date_text", "month", "amount", "loaded_at"]


def load_access_log(lines: DataFrame, target: str) -> None:
    """Typed access lines partitioned by day, plus the rejects table."""
    parsed = access_ops.parse_access_log(lines, on_error="drop")
    typed = parsed.select(
        "file_name",
        "line_no",
        "day",
        access_ops.client_of(F.col("line")).alias("client"),
        F.when(F.col("request").contains(" "), F.substring_index("request", " ", 1))
        .otherwise(F.lit("")).alias("method"),
        "status",
        "request",
        "loaded_at",
    )
    write_table(typed, f"{target}/typed", partition_by=["day"])
    _replace_rejects(access_ops.access_log_rejects(lines), lines.select("file_name").distinct(), f"{target}/rejects")


def _replace_rejects(rejects: DataFrame, files: DataFrame, path: str) -> None:
    """Put ``rejects`` in the place of those that the table at ``path`` has of ``files``."""
    spark = rejects.sparkSession
    try:
        others = spark.read.schema(rejects.schema).parquet(path).join(files, "file_name", "left_anti")
        rejects = rejects.unionByName(others.select(*rejects.columns))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    # A table can't be overwritten while it is read.
    staged = new_work_path(spark, "rejects")
    rejects.write.parquet(staged)
    write_table(spark.read.parquet(staged), path)


def load_call_records(lines: DataFrame, target: str) -> None:
    """Typed call records plus the rejects table with each line's reason."""
    calls = call_ops.parse_calls(lines, on_error="drop").select(*CALL_COLUMNS)
    write_table(calls, f"{target}/typed")
    write_table(call_ops.call_rejects(lines), f"{target}/rejects")


def load_ledger(lines: DataFrame, target: str) -> None:
    """Typed ledger rows (with the raw date text) plus the rejects table."""
    ledger = ledger_ops.parse_ledger(lines, on_error="drop").select(*LEDGER_COLUMNS)
    write_table(ledger, f"{target}/typed")
    write_table(ledger_ops.ledger_rejects(lines), f"{target}/rejects")


def access_log_typed_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load ``access_log`` into a day-partitioned typed table and return it."""
    target = target or new_work_path(spark, "access-log-load")
    load_access_log(read_table(spark, data_dir, "access_log"), target)
    typed = spark.read.parquet(f"{target}/typed")
    return typed.withColumn("day", F.col("day").cast("date")).select(*ACCESS_COLUMNS)


def call_records_typed_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load ``call_log`` into a typed table and return it."""
    target = target or new_work_path(spark, "call-log-load")
    load_call_records(read_table(spark, data_dir, "call_log"), target)
    return spark.read.parquet(f"{target}/typed").select(*CALL_COLUMNS)


def ledger_typed_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load ``ledger_lines`` into a typed table and return it."""
    target = target or new_work_path(spark, "ledger-load")
    load_ledger(read_table(spark, data_dir, "ledger_lines"), target)
    return spark.read.parquet(f"{target}/typed").select(*LEDGER_COLUMNS)
