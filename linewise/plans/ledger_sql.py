"""Reference SQL (DuckDB dialect) for the ledger queries in :mod:`linewise.plans.ledger`."""

_PARSE = r"""
WITH src AS (
  SELECT wallet_id, file_name, line_no, line, loaded_at,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS s
  FROM ledger_lines
), split AS (
  SELECT *, contains(s, ',') AS has_comma,
    CASE WHEN s = '' THEN [''] WHEN rtrim(s, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(s, ','), ',') END AS fields
  FROM src
), typed AS (
  SELECT *, fields[1] AS date_text,
    CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS INTEGER) END AS amount
  FROM split
), ledger AS (
  SELECT wallet_id, file_name, line_no, line, loaded_at, date_text, substr(date_text, 6, 2) AS month, amount
  FROM typed WHERE has_comma AND length(date_text) >= 7 AND amount IS NOT NULL
)
"""

PARSE_LEDGER = _PARSE + "SELECT wallet_id, file_name, line_no, month, amount FROM ledger"

LEDGER_REJECTS = _PARSE + """
SELECT wallet_id, file_name, line_no, line FROM typed
WHERE has_comma AND NOT coalesce(length(date_text) >= 7 AND amount IS NOT NULL, false)
"""

MONTHLY_TOTALS = _PARSE + "SELECT month, CAST(sum(amount) AS BIGINT) AS total FROM ledger GROUP BY month"

MONTHLY_TOTALS_BY_YEAR = _PARSE + """
SELECT substr(date_text, 1, 4) AS year, month, CAST(sum(amount) AS BIGINT) AS total, count(*) AS entries
FROM ledger GROUP BY ALL
"""

WALLET_MONTHLY_TOTALS = _PARSE + """
SELECT wallet_id, month, CAST(sum(amount) AS BIGINT) AS total, count(*) AS entries FROM ledger GROUP BY ALL
"""

WALLET_RUNNING_BALANCE = _PARSE + """
, daily AS (
  SELECT wallet_id, d AS entry_date, CAST(sum(amount) AS BIGINT) AS day_total
  FROM (SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS d FROM ledger)
  WHERE d IS NOT NULL GROUP BY ALL
)
SELECT wallet_id, entry_date, day_total,
  CAST(sum(day_total) OVER (PARTITION BY wallet_id ORDER BY entry_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM daily
"""

LEDGER_OVERFLOW_MONTHS = _PARSE + """
SELECT month, total, CAST(((total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER)
  AS wrapped
FROM (SELECT month, CAST(sum(amount) AS BIGINT) AS total FROM ledger GROUP BY month)
WHERE total NOT BETWEEN -2147483648 AND 2147483647
"""

WALLET_DAILY_OUTFLOW_SPIKES = _PARSE + """
, spend AS (
  SELECT wallet_id, d AS entry_date, CAST(-sum(amount) AS BIGINT) AS spend
  FROM (SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS d FROM ledger)
  WHERE d IS NOT NULL AND amount < 0 GROUP BY ALL
), medians AS (
  SELECT wallet_id, quantile_cont(spend, 0.5) AS median_spend FROM spend GROUP BY wallet_id
)
SELECT s.wallet_id, s.entry_date, s.spend, m.median_spend
FROM spend s JOIN medians m USING (wallet_id)
WHERE s.spend > 5 * m.median_spend
"""

