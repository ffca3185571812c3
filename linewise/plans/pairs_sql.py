"""Reference SQL (DuckDB dialect) for the integer-pair queries in :mod:`linewise.plans.pairs`."""

_PARSE = r"""
WITH src AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS s
  FROM int_pairs
), toks AS (
  SELECT *, regexp_extract_all(s, '[^ \t\n\r\f]+') AS tok FROM src
), typed AS (
  SELECT *, len(tok) > 0 AS has_token,
    CASE WHEN regexp_full_match(tok[1], '[+-]?[0-9]+') THEN TRY_CAST(tok[1] AS INTEGER) END AS f1,
    CASE WHEN len(tok) < 2 THEN 0
         WHEN regexp_full_match(tok[2], '[+-]?[0-9]+') THEN TRY_CAST(tok[2] AS INTEGER) END AS f2
  FROM toks
), pairs AS (
  SELECT file_name, line_no, f1 AS first, f2 AS second FROM typed
  WHERE has_token AND f1 IS NOT NULL AND f2 IS NOT NULL
)
"""

PARSE_INT_PAIRS = _PARSE + "SELECT file_name, line_no, first, second FROM pairs"

INT_PAIR_REJECTS = _PARSE + """
SELECT file_name, line_no, line FROM typed WHERE has_token AND (f1 IS NULL OR f2 IS NULL)
"""

SECONDARY_SORT = _PARSE + "SELECT first, second FROM pairs ORDER BY first, second"

ORDERED_VALUES_BY_FIRST = _PARSE + "SELECT first, list_sort(list(second)) AS seconds FROM pairs GROUP BY first"

PAIR_GROUP_STATS = _PARSE + """
SELECT first, count(*) AS n, min(second) AS min_second, max(second) AS max_second,
       CAST(sum(second) AS BIGINT) AS sum_second
FROM pairs GROUP BY first
"""
