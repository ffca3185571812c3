"""Line-oriented text input and key/value text output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    with_source: bool = False,
) -> DataFrame:
    """One row per line of every non-hidden file under ``paths``.

    Lines end at LF, CR or CRLF; a final line without a terminator counts and
    a terminator at the end of a file adds no empty row.  A byte-order mark at
    the start of a file is dropped, gzip files are read transparently, and
    files whose names start with ``_`` or ``.`` are skipped.  Invalid UTF-8 is
    replaced by U+FFFD.  ``paths`` may be a file, a folder or a list of them;
    folders are read recursively.

    With ``with_source=True`` a ``file_name`` column holds each line's file.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("recursiveFileLookup", "true").text(list(paths))
    cols = [F.make_valid_utf8("value").alias("value")]
    if with_source:
        cols.append(F.col("_metadata.file_path").alias("file_name"))
    return raw.select(*cols)


def write_key_value_text(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    values: Sequence[str],
) -> None:
    """Write unquoted ``key TAB value`` lines into a new folder.

    Key columns come first, then value columns, each rendered as text and
    joined with TAB; nothing is quoted or escaped and a null renders as an
    empty field.  Rows keep the order of ``df``: part files read in name order
    give the rows in that order.  An existing folder is refused and left
    unchanged, and a ``_SUCCESS`` marker is written on completion.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in [*keys, *values]]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("errorifexists").text(path)
