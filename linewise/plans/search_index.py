"""A stored index from each word to the text files and lines that hold it.

The index is a parquet table sorted by word over all its files.  A search
filters on the word, so Spark reads only the row groups whose range of words
includes it, and never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import drop_bom, whitespace_tokens
from linewise.session import new_work_path
from linewise.sources.tables import read_table


def index_words(lines: DataFrame) -> DataFrame:
    """Per word and file: its occurrences ``n`` and the ascending ``line_nos`` that hold it.

    Occurrences are counted per line before a file's line numbers are
    gathered, so one row holds at most as many numbers as its file has lines.
    """
    words = lines.select("file_name", "line_no", F.explode(whitespace_tokens(drop_bom(F.col("line")))).alias("word"))
    per_line = words.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def write_index(lines: DataFrame, path: str) -> None:
    """Store the index of ``lines`` in a new folder; a frequent word may span several files."""
    index_words(lines).orderBy("word", "file_name").write.mode("errorifexists").parquet(path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files and lines that hold ``word``, from the stored index."""
    return spark.read.parquet(path).where(F.col("word") == word)


def text_search_index(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Index the ``text_lines`` table and return the stored index."""
    path = output_path or new_work_path(spark, "search-index")
    write_index(read_table(spark, data_dir, "text_lines"), path)
    return spark.read.parquet(path)
