"""String expressions with the splitting and trimming rules of the source files.

The lines come from Java programs' inputs, so the rules follow Java's
``String.split`` (trailing empty fields vanish) and ``String.trim`` (every
character up to U+0020 is whitespace) rather than Spark's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# Characters that separate whitespace tokens: space, tab, LF, CR and FF.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Java's String.trim strips every code point from U+0000 to U+0020.
_JAVA_WHITESPACE = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_bom(line: Column | str) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    line = _col(line)
    return F.when(line.startswith(BOM), line.substr(F.lit(2), F.length(line))).otherwise(line)


def clean_line(line: Column | str) -> Column:
    """The line as a reader sees it: one leading BOM and one trailing CR removed."""
    line = _col(line)
    start = F.when(line.startswith(BOM), F.lit(2)).otherwise(F.lit(1))
    end = F.when(line.endswith("\r"), F.length(line) - 1).otherwise(F.length(line))
    return F.when(end >= start, line.substr(start, end - start + 1)).otherwise(F.lit(""))


def java_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020, as ``String.trim`` does."""
    return F.trim(_col(c), F.lit(_JAVA_WHITESPACE))


def _quote(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def java_split(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty fields.

    Leading and inner empty fields are kept.  The empty string gives one empty
    field, and a string made only of separators gives no fields.
    """
    c = _col(c)
    quoted = _quote(sep)
    stripped = F.regexp_replace(c, "(?:" + quoted + ")+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted))
    )


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)
