"""Text lines that know where they stand: file, byte offset and line number.

Large files are read in ranges by many tasks.  A task knows how far into its
range a line starts, and how many lines come before it there.  One pass sums
both up for every range, so a second pass can place each line in its file.  The
text itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Names of files whose size on disk is not that of their text.
COMPRESSED = r"\.(?:gz|gzip|bz2|deflate|zst|lz4|snappy)\z"

BOM_BYTES = 3


def _running(values: np.ndarray, starts: np.ndarray, run: np.ndarray, carried: int) -> np.ndarray:
    """Sum of the values before each one within its run; the first run starts at ``carried``."""
    before = np.cumsum(values) - values
    base = before[starts]
    base[0] -= carried
    return before - base[run]


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each record's bytes and lines before it in its range; records arrive in file order."""
    last, bytes_before, lines_before = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files, ranges = batch.column(0), batch.column(1).to_numpy()
        names = files.dictionary_encode().indices.to_numpy()
        sizes = pc.binary_length(batch.column(2)).to_numpy().astype(np.int64) + 1
        lines = batch.column(3).to_numpy().astype(np.int64)
        new = np.append(True, (names[1:] != names[:-1]) | (ranges[1:] != ranges[:-1]))
        if last != (files[0].as_py(), ranges[0]):
            bytes_before, lines_before = 0, 0
        starts, run = np.flatnonzero(new), np.cumsum(new) - 1
        at = _running(sizes, starts, run, bytes_before)
        line = _running(lines, starts, run, lines_before)
        last, bytes_before, lines_before = (files[-1].as_py(), ranges[-1]), at[-1] + sizes[-1], line[-1] + lines[-1]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(at), pa.array(line)],
                                         names=["file_name", "range", "record", "bytes", "lines"])


def read_positioned_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``file_name, byte_offset, line_no, line`` of every line of every non-hidden file under ``paths``.

    ``byte_offset`` is where the line's first byte stands in its file, from 0,
    and ``line_no`` counts from 1.  Lines end at LF, CR or CRLF; the end of a
    file adds none.  A byte-order mark at the start of a file is not part of
    the first line, which keeps offset 0, but its three bytes count for the
    others.  Invalid UTF-8 is replaced by U+FFFD after counting.  Folders are
    read recursively, and ``file_name`` is the file's full path.

    Offsets in compressed files are those of the text inside, without a
    byte-order mark.  How files are divided for reading changes nothing.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    # Records end at LF only, so that their length in bytes is known; other line ends are found inside them.
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("range"),
        F.col("_metadata.file_size").alias("size"), "value")
    value = F.col("value")
    returns = F.octet_length(value) - F.octet_length(F.replace(value, F.lit("\r"), F.lit("")))
    lines = (returns + F.when(value.endswith("\r"), 0).otherwise(1)).cast("long")

    ranges = raw.groupBy("file_name", "size", "range").agg(
        F.sum(F.octet_length("value") + F.lit(1).cast("long")).alias("bytes"), F.sum(lines).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_name")
    # The reader drops a byte-order mark, and counts an LF that the last line may not have.
    unread = F.col("size") - F.sum("bytes").over(whole)
    marked = unread.isin(BOM_BYTES, BOM_BYTES - 1) & ~F.col("file_name").rlike(COMPRESSED)
    starts = ranges.select(
        F.col("file_name").alias("_file"), F.col("range").alias("_range"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes"),
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("_lines"),
        F.when(marked, BOM_BYTES).otherwise(0).alias("_mark"))

    placed = raw.select("file_name", "range", value.cast("binary").alias("record"), lines.alias("lines")).mapInArrow(
        _place, "file_name string, range long, record binary, bytes long, lines long")
    # One row per range of a file, about as many as Spark's driver lists to plan the scan.
    placed = placed.join(F.broadcast(starts), (F.col("file_name") == F.col("_file")) & (F.col("range") == F.col("_range")))
    record = F.col("record").cast("string")
    body = F.when(record.endswith("\r"), F.expr("left(cast(record AS string), length(cast(record AS string)) - 1)"))
    rows = placed.withColumn("body", F.coalesce(body, record)).select(
        "*", F.posexplode(F.split("body", "\r")).alias("piece", "line"))
    inside = F.when(F.col("piece") == 0, 0).otherwise(
        F.octet_length(F.expr("substring_index(body, '\r', piece)")) + 1)
    offset = F.col("_bytes") + F.col("bytes") + inside
    return rows.select(
        "file_name", F.when(offset > 0, offset + F.col("_mark")).otherwise(offset).alias("byte_offset"),
        (F.col("_lines") + F.col("lines") + F.col("piece") + 1).alias("line_no"),
        F.make_valid_utf8("line").alias("line"))
