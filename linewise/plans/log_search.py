"""An access log stored for two kinds of search: by client and by time.

The table's files form a grid: each holds one range of client hashes and one
span of time.  A search for a client reads only the files of its hashes, and a
search for a span only the files of that time, since Spark skips files and row
groups by the ranges in their footers.  A client with many requests simply has
more files, each with a shorter span.
"""

from __future__ import annotations

import datetime as dt
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import access_log as ops
from linewise.session import new_work_path
from linewise.sources.tables import read_table

COLUMNS = ["file_name", "line_no", "client", "log_time", "status", "request"]


def store_log(lines: DataFrame, target: str, rows_per_file: int = 2_000_000, least_files: int = 64) -> None:
    """Store each readable line once in ``target/lines``, and the others in ``target/bad_lines``.

    Both folders must be new.  Of repeated deliveries of a file line the first
    one counts, so delivering a line again changes nothing.  Empty lines count
    as bad.  ``bad_lines`` has ``file_name``, ``line_no`` and ``line``.
    """
    spark, work = lines.sparkSession, new_work_path(lines.sparkSession, "log-search")
    fields = F.struct(ops.client_of(F.col("line")).alias("client"), F.col("time").alias("log_time"), "status", "request")
    readable = F.col("_ok") & ~F.col("_empty")
    (ops.with_access_fields(lines, "combined")
     # Nulls come first in the order of structs, and so do unstamped deliveries.
     .select("file_name", "line_no", F.struct("loaded_at", F.when(readable, fields).alias("read"),
                                              F.when(~readable, F.col("line")).alias("line")).alias("delivery"))
     .groupBy("file_name", "line_no").agg(F.min("delivery").alias("first"))
     .select("file_name", "line_no", "first.read", "first.line").write.parquet(work))
    first = spark.read.parquet(work)
    first.where("read IS NULL").select("file_name", "line_no", "line").write.parquet(f"{target}/bad_lines")

    good = first.where("read IS NOT NULL").select("file_name", "line_no", "read.*")
    good = good.withColumn("client_hash", F.xxhash64("client"))
    files = max(good.count() // rows_per_file, least_files)
    # As many ranges of hashes as spans of time.
    hash_range = F.shiftright("client_hash", 64 - round(log2(files) / 2))
    (good.repartitionByRange(files, hash_range, "log_time", "file_name", "line_no")
     .sortWithinPartitions("client_hash", "log_time").write.parquet(f"{target}/lines"))


def search_log(spark: SparkSession, target: str, client: str | None = None, start: dt.datetime | None = None,
               end: dt.datetime | None = None) -> DataFrame:
    """Stored lines of ``client``, from ``start`` up to but not including ``end``; what is None doesn't matter.

    Times are compared as written in the log, without a time zone.
    """
    found = spark.read.parquet(f"{target}/lines")
    if client is not None:
        found = found.where((F.col("client_hash") == F.xxhash64(F.lit(client))) & (F.col("client") == client))
    if start is not None:
        found = found.where(F.col("log_time") >= F.lit(start.isoformat()).cast("timestamp_ntz"))
    if end is not None:
        found = found.where(F.col("log_time") < F.lit(end.isoformat()).cast("timestamp_ntz"))
    return found.select(*COLUMNS)


def log_search_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the ``access_log`` table for searches and return what was stored."""
    target = target or new_work_path(spark, "stored-log")
    store_log(read_table(spark, data_dir, "access_log"), target)
    return search_log(spark, target)
