"""Reference SQL (DuckDB dialect) for the call-record queries in :mod:`linewise.plans.calls`."""

_PARSE = r"""
WITH src AS (
  SELECT file_name, line_no, line, loaded_at,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS s
  FROM call_log
), split AS (
  SELECT *,
    CASE WHEN s = '' THEN [''] WHEN rtrim(s, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(s, ' '), ' ') END AS fields
  FROM src
), typed AS (
  SELECT *, len(fields) = 3 AS three,
    CASE WHEN len(fields) = 3
          AND regexp_full_match(fields[3], '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
      THEN TRY_CAST(fields[3] AS DOUBLE) END AS duration
  FROM split
), calls AS (
  SELECT file_name, line_no, line, loaded_at, fields[1] AS caller, fields[2] AS callee, duration
  FROM typed WHERE three AND duration IS NOT NULL
)
"""

_STATS = "SELECT caller, callee, count(*) AS calls, avg(duration) AS avg_duration FROM calls GROUP BY ALL"

PARSE_CALLS = _PARSE + "SELECT file_name, line_no, caller, callee, duration FROM calls"

CALL_REJECTS = _PARSE + """
SELECT file_name, line_no, line, CASE WHEN NOT three THEN 'field_count' ELSE 'duration' END AS reason
FROM typed WHERE NOT three OR duration IS NULL
"""

CALL_PAIR_STATS = _PARSE + _STATS

CALL_PAIR_STATS_DEDUP = _PARSE.replace(
    "FROM call_log",
    "FROM (SELECT * FROM call_log QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1)",
) + _STATS

# Exact means in integer arithmetic: sum in units of 1e-10, then round
# half-even to thousandths.
CALL_PAIR_REPORT = _PARSE + """
, agg AS (
  SELECT caller, callee, count(*) AS calls, avg(duration) AS m,
    bool_and(NOT isnan(duration) AND NOT isinf(duration)) AS fin,
    sum(CASE WHEN NOT isnan(duration) AND NOT isinf(duration)
             THEN CAST(round(duration * 10000000000) AS HUGEINT) END) AS s10
  FROM calls GROUP BY ALL
), div AS (
  SELECT *, CAST(calls AS HUGEINT) * 10000000 AS den FROM agg
), parts AS (
  SELECT *, ((s10 % den) + den) % den AS rem FROM div
), rounded AS (
  SELECT *, (s10 - rem) // den AS fl FROM parts
), thousandths AS (
  SELECT *, CASE WHEN 2 * rem > den OR (2 * rem = den AND fl % 2 <> 0) THEN fl + 1 ELSE fl END AS k
  FROM rounded
)
SELECT caller || ' ' || callee AS key,
  format('{:,}', calls) || ' ' ||
  CASE WHEN fin THEN (CASE WHEN k < 0 THEN '-' ELSE '' END)
                     || (CASE WHEN abs(k) >= 1000 THEN CAST(abs(k) // 1000 AS VARCHAR) ELSE '' END)
                     || '.' || lpad(CAST(abs(k) % 1000 AS VARCHAR), 3, '0')
       WHEN isnan(m) THEN 'NaN' WHEN m > 0 THEN 'Infinity' ELSE '-Infinity' END AS value
FROM thousandths
"""

CALL_MEASURE_VECTORS = _PARSE + "SELECT caller, callee, [1.0, duration] AS measures FROM calls"

CALLER_TOTALS = _PARSE + """
SELECT caller, count(*) AS calls, count(DISTINCT callee) AS callees, sum(duration) AS total_duration,
       sum(duration) / count(*) AS avg_duration
FROM calls GROUP BY caller
"""

CALLEE_TOTALS = _PARSE + """
SELECT callee, count(*) AS calls, count(DISTINCT caller) AS callers, avg(duration) AS avg_duration
FROM calls GROUP BY callee
"""

RECIPROCAL_CALL_PAIRS = _PARSE + ", stats AS (" + _STATS + """)
SELECT ab.caller AS a, ab.callee AS b, ab.calls AS calls_ab, ba.calls AS calls_ba
FROM stats ab JOIN stats ba ON ab.caller = ba.callee AND ab.callee = ba.caller
WHERE ab.caller COLLATE "C" < ab.callee COLLATE "C"
"""

DAILY_CALL_SUMMARIES = _PARSE + """
SELECT file_name, caller, callee, count(*) AS n, sum(duration) AS total_duration FROM calls GROUP BY ALL
"""

MERGE_CALL_SUMMARIES = _PARSE + """
SELECT caller, callee, count(*) AS calls, sum(duration) AS total_duration,
       sum(duration) / count(*) AS avg_duration
FROM calls GROUP BY ALL
"""

DURATION_OUTLIERS = _PARSE + """
, finite AS (SELECT * FROM calls WHERE NOT isnan(duration) AND NOT isinf(duration))
, stats AS (
  SELECT caller, callee, count(*) AS n, avg(duration) AS m, stddev_pop(duration) AS sd
  FROM finite GROUP BY ALL HAVING count(*) >= 5 AND stddev_pop(duration) > 0
)
SELECT f.file_name, f.line_no, f.caller, f.callee, f.duration, (f.duration - s.m) / s.sd AS z
FROM finite f JOIN stats s ON f.caller = s.caller AND f.callee = s.callee
WHERE abs(f.duration - s.m) > 3 * s.sd
"""

CALL_DURATION_HISTOGRAM = _PARSE + """
SELECT caller, CAST(floor(log10(duration)) AS INTEGER) AS bucket, count(*) AS calls,
       sum(duration) AS total_duration
FROM calls WHERE duration > 0 AND NOT isnan(duration) AND NOT isinf(duration)
GROUP BY ALL
"""

