"""Reference SQL (DuckDB dialect) for the access-log queries.

Each constant computes the same rows as the query of the same name in
:mod:`linewise.plans.access_log`, straight from the ``access_log`` table,
with DuckDB's own string and time functions.  The tests run both and compare.
"""

# Cleaned line, time text, quote positions and the parsed fields of every row.
_PARSE = r"""
WITH src AS (
  SELECT file_name, line_no, line, loaded_at,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS s
  FROM access_log
), pos AS (
  SELECT *, instr(s, '[') AS o, instr(s, '+0800]') AS c,
         instr(s, '"') AS q1, length(s) - instr(reverse(s), '"') + 1 AS ql
  FROM src
), tt AS (
  SELECT *,
    CASE WHEN o > 0 AND c > o
      THEN regexp_replace(substr(s, o + 1, c - o - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS ttext
  FROM pos
), fields AS (
  SELECT *,
    CASE WHEN regexp_full_match(ttext, '[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(ttext, '%d/%b/%Y:%H:%M:%S') END AS t,
    (q1 > 0 AND ql > q1) AS hr,
    substr(s, q1 + 1, ql - q1 - 1) AS req,
    split_part(regexp_replace(substr(s, ql + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ', 1) AS st
  FROM tt
), parsed AS (
  SELECT file_name, line_no, line, loaded_at, s, t, CAST(t AS DATE) AS day, st AS status, req AS request
  FROM fields WHERE s <> '' AND t IS NOT NULL AND hr
), segmented AS (
  SELECT *,
    CASE WHEN rest = '' THEN [''] WHEN rtrim(rest, '/') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(rest, '/'), '/') END AS segments
  FROM (SELECT *, regexp_replace(regexp_replace(request, '^(GET|POST) /', ''), ' (HTTP/1\.1)$', '') AS rest
        FROM parsed)
)
"""

_COUNT = """
SELECT day, segments[2] AS seg1, segments[3] AS seg2, segments[4] AS seg3, count(*) AS hits
FROM segmented WHERE len(segments) = 4 AND status <> '404'
GROUP BY ALL
"""

PARSE_ACCESS_LOG = _PARSE + "SELECT file_name, line_no, day, status, request FROM parsed"

ACCESS_LOG_REJECTS = _PARSE + """
SELECT file_name, line_no, line FROM fields
WHERE s <> '' AND NOT (t IS NOT NULL AND hr)
"""

REQUEST_SEGMENTS = _PARSE + "SELECT file_name, line_no, day, status, segments FROM segmented"

ACCESS_LOG_COUNTS = _PARSE + _COUNT

ACCESS_LOG_COUNTS_DEDUP = _PARSE.replace(
    "FROM access_log",
    "FROM (SELECT * FROM access_log QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1)",
) + _COUNT

ACCESS_LOG_COUNTS_ALL_METHODS = _PARSE.replace(
    r"'^(GET|POST) /'", r"'^(GET|POST|HEAD|PUT|DELETE|OPTIONS) /'"
).replace(r"' (HTTP/1\.1)$'", r"' (HTTP/1\.1|HTTP/1\.0|HTTP/2\.0)$'") + _COUNT

ACCESS_LOG_COUNTS_COMBINED = _PARSE.replace(
    "(q1 > 0 AND ql > q1) AS hr",
    """regexp_matches(s, '"([^"]*)" ([^ ]+)') AS hr""",
).replace(
    "substr(s, q1 + 1, ql - q1 - 1) AS req",
    """regexp_extract(s, '"([^"]*)" ([^ ]+)', 1) AS req""",
).replace(
    "split_part(regexp_replace(substr(s, ql + 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ' ', 1) AS st",
    """regexp_extract(s, '"([^"]*)" ([^ ]+)', 2) AS st""",
) + _COUNT

MERGE_DAILY_ACCESS_COUNTS = ACCESS_LOG_COUNTS

HITS_BY_DAY_STATUS = _PARSE + "SELECT day, status, count(*) AS hits FROM parsed GROUP BY ALL"

HITS_BY_CLIENT = _PARSE + """
SELECT split_part(regexp_replace(line, '^\\x{FEFF}', ''), ' ', 1) AS client,
       count(*) AS hits, min(day) AS first_day, max(day) AS last_day
FROM parsed GROUP BY 1
"""

DAILY_TRAFFIC = _PARSE + r"""
SELECT day, count(*) AS requests,
  count(*) FILTER (WHERE length(status) = 3 AND starts_with(status, '5')) AS server_errors,
  CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_total,
  count(*) FILTER (WHERE bytes IS NULL) AS bytes_missing
FROM (
  SELECT day, status,
    CASE WHEN regexp_full_match(tok, '[0-9]+') THEN TRY_CAST(tok AS BIGINT) END AS bytes
  FROM (SELECT *, string_split(
          regexp_replace(substr(s, length(s) - instr(reverse(s), '"') + 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
          ' ')[2] AS tok
        FROM parsed)
) GROUP BY day
"""

DISTINCT_CLIENTS_PER_DAY = _PARSE + """
SELECT day, count(DISTINCT split_part(regexp_replace(line, '^\\x{FEFF}', ''), ' ', 1)) AS clients
FROM parsed GROUP BY day
"""

HOURLY_HITS = _PARSE + "SELECT day, CAST(hour(t) AS INTEGER) AS hour, count(*) AS hits FROM parsed GROUP BY ALL"

TOP_PATHS_PER_DAY = _PARSE + """
, counts AS (""" + _COUNT + """)
SELECT day, CAST(rnk AS INTEGER) AS rank, seg1, seg2, seg3, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, seg1 COLLATE "C", seg2 COLLATE "C",
                               seg3 COLLATE "C") AS rnk
  FROM counts) WHERE rnk <= 10
"""

REJECT_RATES_BY_FILE = _PARSE + """
SELECT file_name, count(*) AS rows,
  count(*) FILTER (WHERE s <> '' AND t IS NOT NULL AND hr) AS parsed,
  count(*) FILTER (WHERE s = '') AS empty,
  count(*) FILTER (WHERE s <> '' AND NOT (t IS NOT NULL AND hr)) AS rejected
FROM fields GROUP BY file_name
"""

DELIVERY_LAG_BY_FILE = r"""
SELECT file_name, file_hour, first_loaded, last_loaded,
  CAST(floor(epoch_us(first_loaded) / 1e6 - epoch_us(file_hour) / 1e6) AS BIGINT) AS lag_seconds, unstamped
FROM (
  SELECT file_name,
    strptime(regexp_extract(file_name, 'access-([0-9]{10})', 1) || '+0800', '%Y%m%d%H%z')
      + INTERVAL 1 HOUR AS file_hour,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
    count(*) FILTER (WHERE loaded_at IS NULL) AS unstamped
  FROM access_log GROUP BY file_name
) WHERE first_loaded IS NOT NULL
"""

SORT_ACCESS_REQUESTS = _PARSE + """
SELECT day, status, request, file_name, line_no FROM parsed
ORDER BY day, status COLLATE "C", request COLLATE "C", file_name COLLATE "C", line_no
"""

CLIENT_REQUEST_SESSIONS = _PARSE.replace(
    "FROM access_log",
    "FROM (SELECT * FROM access_log QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1)",
) + """
, marked AS (
  SELECT client, t,
    CASE WHEN lag(t) OVER w IS NULL OR t > lag(t) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM (SELECT split_part(regexp_replace(line, '^\\x{FEFF}', ''), ' ', 1) AS client, t FROM parsed)
  WINDOW w AS (PARTITION BY client ORDER BY t)
), numbered AS (
  SELECT client, t, sum(starts) OVER (PARTITION BY client ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked
)
SELECT client, min(t) AS session_start, max(t) AS session_end, count(*) AS requests
FROM numbered GROUP BY client, sid
"""

FILE_PATH_COUNTS = _PARSE + """
SELECT file_name, day, segments[2] AS seg1, segments[3] AS seg2, segments[4] AS seg3, count(*) AS hits
FROM segmented WHERE len(segments) = 4 AND status <> '404'
GROUP BY ALL
"""

STATUS_CLASS_HITS = _PARSE + """
SELECT day,
  CASE WHEN regexp_full_match(status, '[1-5][0-9][0-9]') THEN substr(status, 1, 1) || 'xx' ELSE 'other' END
    AS status_class,
  count(*) AS hits
FROM parsed GROUP BY ALL
"""

PATH_BYTES = _PARSE + r"""
SELECT segments[2] AS seg1, segments[3] AS seg2, segments[4] AS seg3, count(*) AS hits,
  CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_total,
  count(*) FILTER (WHERE bytes IS NULL) AS bytes_missing
FROM (
  SELECT *, CASE WHEN regexp_full_match(tok, '[0-9]+') THEN TRY_CAST(tok AS BIGINT) END AS bytes
  FROM (SELECT *, string_split(
          regexp_replace(substr(s, length(s) - instr(reverse(s), '"') + 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
          ' ')[2] AS tok
        FROM segmented)
) WHERE len(segments) = 4 AND status <> '404'
GROUP BY ALL
"""
