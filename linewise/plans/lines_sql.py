"""Reference SQL (DuckDB dialect) for the text-line queries in :mod:`linewise.plans.lines`.

The regular-expression queries use the pattern text from ``scan_rules``;
DuckDB evaluates it with RE2, which agrees with Java on these patterns.
"""

_CLEAN = r"""
WITH src AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS s
  FROM text_lines
)
"""

LINE_COUNTS = _CLEAN + "SELECT s AS line, count(*) AS n FROM src GROUP BY s"

WORD_COUNTS = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''), '[^ \t\n\r\f]+')) AS word
  FROM text_lines
) GROUP BY word
"""

REPEATED_LINES_PER_FILE = _CLEAN + """
SELECT file_name, s AS line, count(*) AS n, min(line_no) AS first_line_no
FROM src GROUP BY file_name, s HAVING count(*) >= 2
"""

# Rule 1 finds dotted quads and captures their four numbers.
REGEX_SCAN = _CLEAN + r"""
SELECT file_name, line_no, line,
  [regexp_extract(s, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})', 1),
   regexp_extract(s, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})', 2),
   regexp_extract(s, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})', 3),
   regexp_extract(s, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})', 4)] AS groups
FROM src WHERE regexp_matches(s, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
"""

REGEX_RULE_MATCH_COUNTS = _CLEAN + """
SELECT r.rule_id, r.name, count(src.s) AS matched_rows, count(DISTINCT src.s) AS distinct_lines
FROM (SELECT * FROM scan_rules WHERE enabled) r
LEFT JOIN src ON regexp_matches(src.s, r.pattern)
GROUP BY r.rule_id, r.name
"""
