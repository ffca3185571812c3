"""Building small line tables inside tests."""

from __future__ import annotations


def line_table(spark, lines, partitions: int = 1):
    """A raw line table (file_name, line_no, line) with one row per given line, in order."""
    rows = [("f.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(partitions)
