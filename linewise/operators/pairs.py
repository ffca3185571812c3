"""Integer pair lines: whitespace-separated ``<first> [<second>] ...``.

Tokens are maximal runs of characters other than space, tab, LF, CR and FF.
The first two tokens are read as 32-bit integers; a missing second token means
0, while a malformed one makes the line bad.  Later tokens are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.numbers import parse_int32
from linewise.functions.text import clean_line
from linewise.operators.errors import bad_line_message, keep_good
from linewise.operators.staging import evaluate_once

_SEP = r"[ \t\n\r\f]"
_TOKEN = r"[^ \t\n\r\f]+"
FIRST_TOKEN = rf"^{_SEP}*({_TOKEN})"
SECOND_TOKEN = rf"^{_SEP}*{_TOKEN}{_SEP}+({_TOKEN})"


def with_pair_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``first``, ``second`` and helpers ``_has_token`` / ``_ok``."""
    df = lines.withColumn("_s", clean_line(F.col(line_col)))
    df = df.withColumns({
        "_t1": F.regexp_extract("_s", FIRST_TOKEN, 1),
        "_t2": F.regexp_extract("_s", SECOND_TOKEN, 1),
    })
    df = df.withColumns({
        "_first": parse_int32(F.col("_t1")),
        "_second": F.when(F.col("_t2") == "", F.lit(0)).otherwise(parse_int32(F.col("_t2"))),
    })
    ok = F.col("_first").isNotNull() & F.col("_second").isNotNull()
    return evaluate_once(df, {
        "first": F.when(ok, F.col("_first")),
        "second": F.when(ok, F.col("_second")),
        "_has_token": F.col("_t1") != "",
        "_ok": ok,
    }).drop("_s", "_t1", "_t2", "_first", "_second")


def parse_int_pairs(lines: DataFrame, on_error: str = "fail", line_col: str = "line") -> DataFrame:
    """Typed pairs: input columns plus ``first`` and ``second`` (INT)."""
    df = with_pair_fields(lines, line_col).where(F.col("_has_token"))
    df = keep_good(df, F.col("_ok"), on_error, bad_line_message("pair"))
    return df.drop("_has_token", "_ok")


def int_pair_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with a token where token 1 or 2 is not a 32-bit integer, unchanged."""
    df = with_pair_fields(lines, line_col)
    return df.where(F.col("_has_token") & ~F.col("_ok")).select(*lines.columns)
