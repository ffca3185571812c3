"""Web access log lines: parsing, segmenting and the path hit counts.

A common-format line looks like::

    10.0.0.1 - - [9/Mar/2017:00:33:14 +0800] "GET /a/b/c/d HTTP/1.1" 200 5

The time sits between the first ``[`` and the first ``+0800]`` and is kept as
written, with no zone conversion.  In the common format the request runs from
the first to the last double quote and the status is the first token after
the last quote.  The combined format appends referrer and user agent, so there
the request is the first quoted field that is followed by a space and a token,
and the status is that token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.text import clean_line, drop_bom, java_split, java_trim
from linewise.functions.times import parse_log_time
from linewise.operators.errors import bad_line_message, check_on_error, keep_good
from linewise.operators.staging import evaluate_once

# Default methods and protocol stripped from a request.
METHODS = ("GET", "POST")
PROTOCOLS = ("HTTP/1.1",)

# Every method and protocol seen in the logs, for clean path counts.
ALL_METHODS = ("GET", "POST", "HEAD", "PUT", "DELETE", "OPTIONS")
ALL_PROTOCOLS = ("HTTP/1.1", "HTTP/1.0", "HTTP/2.0")

TIME_END = "+0800]"
COMBINED_REQUEST = r'"([^"]*)" ([^ ]+)'
LOG_FORMATS = ("common", "combined")


#: What :func:`with_access_fields` can tell of a line.
ACCESS_FIELDS = ("time", "day", "status", "request", "_ok", "_empty")


def with_access_fields(lines: DataFrame, log_format: str = "common", line_col: str = "line",
                       fields: Sequence[str] = ACCESS_FIELDS) -> DataFrame:
    """Add ``_s`` (cleaned line), ``time``, ``day``, ``status``, ``request``, ``_ok`` and ``_empty``.

    Only those named in ``fields`` are computed: Spark doesn't leave out the others by itself.
    Intermediate positions are staged as columns so that each expression is
    computed once per row.  Helper columns start with an underscore; callers
    drop them.
    """
    if log_format not in LOG_FORMATS:
        raise ValueError(f"log_format must be one of {LOG_FORMATS}")
    s = F.col("_s")
    df = lines.withColumn("_s", clean_line(F.col(line_col))).withColumns({
        "_open": F.instr(s, "["),
        "_close": F.instr(s, TIME_END),
    })
    time_text = java_trim(s.substr(F.col("_open") + 1, F.col("_close") - F.col("_open") - 1))
    df = df.withColumn("_tt", F.when((F.col("_open") > 0) & (F.col("_close") > F.col("_open")), time_text))
    df = df.withColumns({"_q1": F.lit(None).cast("int"), "_ql": F.lit(None).cast("int"),
                         "_rq": F.lit(None).cast("array<string>")})
    if log_format == "common":
        df = df.withColumns({
            "_q1": F.instr(s, '"'),
            "_ql": F.length(s) - F.length(F.substring_index(s, '"', -1)),
        })
        has_request = (F.col("_q1") > 0) & (F.col("_ql") > F.col("_q1"))
        request = s.substr(F.col("_q1") + 1, F.col("_ql") - F.col("_q1") - 1)
        status = F.substring_index(java_trim(F.substring_index(s, '"', -1)), " ", 1)
    else:
        df = df.withColumn("_rq", F.regexp_extract_all(s, F.lit(COMBINED_REQUEST), 0))
        first = F.get(F.col("_rq"), 0)
        has_request = F.size("_rq") > 0
        request = F.regexp_extract(first, COMBINED_REQUEST, 1)
        status = F.regexp_extract(first, COMBINED_REQUEST, 2)
    df = df.withColumn("_hr", has_request).withColumn("_t", parse_log_time(F.col("_tt")))
    found = {
        "time": F.col("_t"),
        "day": F.col("_t").cast("date"),
        "status": F.when(F.col("_hr"), status),
        "request": F.when(F.col("_hr"), request),
        "_ok": F.col("_t").isNotNull() & F.col("_hr"),
        "_empty": F.col("_s") == "",
    }
    df = evaluate_once(df.select(*lines.columns, "_s", "_t", "_hr", "_q1", "_ql", "_rq"),
                       {name: found[name] for name in fields})
    return df.drop("_t", "_hr", "_q1", "_ql", "_rq")


def parse_access_log(lines: DataFrame, on_error: str = "fail", log_format: str = "common",
                     line_col: str = "line") -> DataFrame:
    """Typed access lines: input columns plus ``time``, ``day``, ``status``, ``request``.

    ``time`` is the TIMESTAMP_NTZ written in the line and ``day`` its date.
    Empty lines (after dropping a BOM and a trailing CR) yield nothing.  A
    non-empty line without a real ``[... +0800]`` time or a request is bad:
    ``on_error="fail"`` raises, ``"drop"`` skips it.
    """
    df = with_access_fields(lines, log_format, line_col).where(~F.col("_empty"))
    df = keep_good(df, F.col("_ok"), on_error, bad_line_message("access log"))
    return df.drop("_s", "_ok", "_empty")


def access_log_rejects(lines: DataFrame, log_format: str = "common", line_col: str = "line") -> DataFrame:
    """Rows the access parser calls bad, with all input columns unchanged."""
    df = with_access_fields(lines, log_format, line_col, fields=("_ok", "_empty"))
    bad = df.where(~F.col("_empty") & ~F.col("_ok"))
    return bad.select(*lines.columns)


def client_of(line: Column) -> Column:
    """The text before the first space, after dropping a leading BOM."""
    return F.substring_index(drop_bom(line), " ", 1)


def referrer_of(line: Column) -> Column:
    """In a combined-format line, the quoted field after the status; '' if there is none."""
    return F.regexp_extract(_after_status(line), '^[^"]*"([^"]*)"', 1)


def _after_status(line: Column) -> Column:
    line = clean_line(line)
    request = F.regexp_extract(line, COMBINED_REQUEST, 0)
    return line.substr(F.position(request, line) + F.length(request), F.length(line))


def response_size(line: Column) -> Column:
    """In a combined-format line, the number after the status and a space; null if there is none within 64 bits."""
    return F.regexp_extract(_after_status(line), r"^ ([0-9]+)(?: |\z)", 1).try_cast("bigint")


def request_target(request: Column) -> Column:
    """The request between its first and last space, or all of it with fewer than two spaces."""
    return F.regexp_replace(request, r"(?s)^[^ ]* (.*) [^ ]*\z", "$1")


def _alternatives(words: Sequence[str]) -> str:
    return "(?:" + "|".join("\\Q" + w + "\\E" for w in words) + ")"


def strip_request(request: Column, methods: Sequence[str] = METHODS,
                  protocols: Sequence[str] = PROTOCOLS) -> Column:
    """Remove a leading ``<method> /`` and then a trailing `` <protocol>``.

    Matching is case-sensitive, so requests with other methods keep them.
    """
    rest = request
    if methods:
        rest = F.regexp_replace(rest, "^" + _alternatives(methods) + " /", "")
    if protocols:
        rest = F.regexp_replace(rest, " " + _alternatives(protocols) + "\\z", "")
    return rest


def request_segments(parsed: DataFrame, methods: Sequence[str] = METHODS,
                     protocols: Sequence[str] = PROTOCOLS, request_col: str = "request") -> DataFrame:
    """Add ``segments``: the stripped request split on ``/``.

    Leading and inner empty segments are kept and trailing ones dropped, so a
    rest of only slashes has no segments and an empty rest has one empty
    segment.  Nothing is decoded; a query string stays in its segment.
    """
    staged = parsed.withColumn("_rest", strip_request(F.col(request_col), methods, protocols))
    return evaluate_once(staged, {"segments": java_split(F.col("_rest"), "/")}).drop("_rest")


def count_paths(segmented: DataFrame, depth: int = 4, excluded_status: str | None = "404",
                by: Sequence[str] = ()) -> DataFrame:
    """Hits per day and last ``depth - 1`` segments of ``depth``-segment paths.

    A row counts when it has exactly ``depth`` segments and its status is not
    ``excluded_status``.  Columns named in ``by`` are counted apart.  Output:
    ``by`` columns, ``day, seg1 .. seg{depth-1}, hits``.
    """
    keep = F.size("segments") == depth
    if excluded_status is not None:
        keep = keep & (F.col("status") != excluded_status)
    segs = [F.get(F.col("segments"), i).alias(f"seg{i}") for i in range(1, depth)]
    return (
        segmented.where(keep)
        .select(*by, "day", *segs)
        .groupBy(*by, "day", *[f"seg{i}" for i in range(1, depth)])
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def access_log_counts(lines: DataFrame, on_error: str = "fail", log_format: str = "common",
                      methods: Sequence[str] = METHODS, protocols: Sequence[str] = PROTOCOLS,
                      by: Sequence[str] = ()) -> DataFrame:
    """The log job: non-404 hits per day and last three segments of four-segment paths, apart for each ``by``."""
    check_on_error(on_error)
    parsed = parse_access_log(lines, on_error=on_error, log_format=log_format)
    return count_paths(request_segments(parsed, methods, protocols), by=by)
