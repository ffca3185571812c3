"""Merging the many small hourly access log files into one file per host and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.plans.access_log import file_host, file_hour_text
from linewise.session import new_work_path
from linewise.sources.tables import read_table, write_table

PLACE = ["host", "day", "hour", "line_no"]


def archive_daily_logs(lines: DataFrame, target: str) -> DataFrame:
    """Write each line of ``lines`` once into its host's and day's text file, in its original order.

    Host, day and hour come from the file name, and of repeated deliveries of
    a file line the first one is archived.  The files lie in
    ``target/days/host=<host>/day=<day>``; a later run replaces those of the
    hosts and days it has lines for, so it should be given all of a day's
    lines.  Rows with other file names go to the table ``target/other_names``.

    Returns what was archived, with ``position``, the line's number in its
    day's file.  One task writes one file at a time, which is a day of one host.
    """
    named = lines.withColumns({
        "host": F.coalesce(file_host(), F.lit("")), "hour": file_hour_text().try_cast("timestamp_ntz")})
    write_table(named.where("hour IS NULL").select(*lines.columns), f"{target}/other_names")
    # Nulls come first in the order of structs, and so do unstamped deliveries.
    first = named.where("hour IS NOT NULL").groupBy("host", "hour", "file_name", "line_no").agg(
        F.min(F.struct("loaded_at", "line")).alias("first"))
    first = first.select("host", F.to_date("hour").alias("day"), "hour", "file_name", "line_no", "first.line")
    ordered = first.repartition("host", "day").sortWithinPartitions(*PLACE)
    (ordered.select("host", "day", "line").write.partitionBy("host", "day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").text(f"{target}/days"))
    place = F.row_number().over(Window.partitionBy("host", "day").orderBy("hour", "line_no")).cast("long")
    return first.select("host", "day", place.alias("position"), "file_name", "line_no", "line")


def daily_log_archive(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One text file per host and day with that day's access lines; returns each line's place in it."""
    target = target or new_work_path(spark, "daily-logs")
    return archive_daily_logs(read_table(spark, data_dir, "access_log"), target)
