"""Independent SQL statements (DuckDB dialect) for the daily loading jobs.

Each statement reads the stored tables as views named after them and states
the same result as the matching job in :mod:`barpanel.plans.landing`. They
are test material, not part of any job.
"""

from __future__ import annotations

from barpanel.plans.features_sql import PRICE_ACTION_FEATURES_SQL

_BAR = "ticker, date, open, high, low, close, volume, closeadj, closeunadj, lastupdated"
_MARK = "(SELECT max(date) FROM price_bars)"
_FILE_DATE = "CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"

SCAN_DAILY_FILES_SQL = f"""
SELECT file_name, {_FILE_DATE} AS file_date, timezone('UTC', min(landed_at)) AS first_landed_at,
  CAST(count(DISTINCT landed_at) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS rows,
  min(date) AS min_row_date, max(date) AS max_row_date
FROM landed_bars
WHERE {_MARK} IS NULL OR {_FILE_DATE} > {_MARK}
GROUP BY file_name
"""

DELTA_SQL = f"""
SELECT DISTINCT {_BAR} FROM landed_bars
WHERE {_MARK} IS NULL OR ({_FILE_DATE} > {_MARK} AND date > {_MARK})
"""

REFRESH_BARS_SQL = f"""
SELECT {_BAR} FROM price_bars
UNION ALL
SELECT * FROM ({DELTA_SQL})
"""

IGNORED_CORRECTIONS_SQL = f"""
WITH old AS (
  SELECT DISTINCT file_name, {_BAR} FROM landed_bars WHERE date <= {_MARK}
),
counts AS (SELECT ticker, date, count(*) AS n FROM price_bars GROUP BY ticker, date)
SELECT o.file_name, o.ticker, o.date, o.open, o.high, o.low, o.close, o.volume, o.closeadj,
  o.closeunadj, o.lastupdated, CAST(coalesce(c.n, 0) AS BIGINT) AS base_rows
FROM old o
LEFT JOIN counts c ON o.ticker = c.ticker AND o.date = c.date
WHERE NOT EXISTS (
  SELECT 1 FROM price_bars b
  WHERE b.ticker = o.ticker AND b.date = o.date
    AND b.open IS NOT DISTINCT FROM o.open AND b.high IS NOT DISTINCT FROM o.high
    AND b.low IS NOT DISTINCT FROM o.low AND b.close IS NOT DISTINCT FROM o.close
    AND b.volume IS NOT DISTINCT FROM o.volume AND b.closeadj IS NOT DISTINCT FROM o.closeadj
    AND b.closeunadj IS NOT DISTINCT FROM o.closeunadj
    AND b.lastupdated IS NOT DISTINCT FROM o.lastupdated
)
"""

_METRICS = "ticker, date, lastupdated, volumeavg1m, volumeavg3m, marketcap, ev, pe, pb, ps"

APPEND_METRICS_SQL = f"""
SELECT {_METRICS} FROM daily_metrics
UNION ALL
SELECT {_METRICS} FROM metric_updates WHERE date > (SELECT max(date) FROM daily_metrics)
"""

INCREMENTAL_PRICE_ACTION_FEATURES_SQL = (
    "WITH price_bars AS (" + REFRESH_BARS_SQL + ")\n"
    + "SELECT * FROM (" + PRICE_ACTION_FEATURES_SQL + ") f\n"
    + "WHERE f.date > (SELECT max(date) FROM main.price_bars)"
)

_NUMERIC = ["open", "high", "low", "close", "volume", "closeadj", "closeunadj"]


def _field(name: str) -> str:
    return f"(CASE WHEN list_position(h.header, '{name}') > 0 THEN fields[list_position(h.header, '{name}')] END)"


_NUM_OK = " AND ".join(
    f"({_field(c)} IS NOT NULL AND ({_field(c)} = '' OR regexp_full_match({_field(c)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')))"
    for c in _NUMERIC
)
_DATE_OK = " AND ".join(
    f"(regexp_full_match(coalesce({_field(c)}, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"AND try_strptime({_field(c)}, '%Y-%m-%d') IS NOT NULL)"
    for c in ("date", "lastupdated")
)

CLASSIFIED_LINES_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line,
    list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                   lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS fields
  FROM raw_price_lines
),
h AS (SELECT file_name, fields AS header FROM l WHERE line_no = 1)
SELECT l.file_name, l.line_no, l.line, fields, h.header,
  (h.header IS NOT NULL AND len(fields) = len(h.header)
   AND coalesce({_field('ticker')} <> '', false) AND {_DATE_OK} AND {_NUM_OK}) AS valid
FROM l LEFT JOIN h ON l.file_name = h.file_name
WHERE l.line_no > 1 AND regexp_replace(l.line, '\\r$', '') <> ''
"""

INGEST_DAILY_CSV_SQL = f"""
SELECT file_name, line_no, {_field('ticker')} AS ticker,
  CAST(strptime({_field('date')}, '%Y-%m-%d') AS DATE) AS date,
  {", ".join(f"CAST(nullif({_field(c)}, '') AS DOUBLE) AS {c}" for c in _NUMERIC)},
  CAST(strptime({_field('lastupdated')}, '%Y-%m-%d') AS DATE) AS lastupdated
FROM ({CLASSIFIED_LINES_SQL}) h
WHERE valid
"""

DAILY_UPDATE_SQL = f"""
SELECT DISTINCT {_BAR} FROM ({INGEST_DAILY_CSV_SQL})
WHERE {_MARK} IS NULL OR date > {_MARK}
"""

# Deliveries applied one at a time, in landing order, by a recursive walk:
# each appends its distinct rows dated after the mark it finds, then the mark
# becomes the greatest date in the table.
STREAM_DAILY_MERGE_SQL = f"""
WITH RECURSIVE d AS (
  SELECT file_name, landed_at, max(date) AS max_date,
         row_number() OVER (ORDER BY landed_at, file_name) AS k
  FROM landed_bars GROUP BY file_name, landed_at
),
walk(k, mark_before, mark_after) AS (
  SELECT CAST(0 AS BIGINT), CAST(NULL AS DATE), (SELECT max(date) FROM price_bars)
  UNION ALL
  SELECT d.k, w.mark_after,
         CASE WHEN w.mark_after IS NULL OR d.max_date > w.mark_after THEN d.max_date ELSE w.mark_after END
  FROM walk w JOIN d ON d.k = w.k + 1
),
appended AS (
  SELECT DISTINCT l.file_name, l.landed_at, {", ".join("l." + c for c in _BAR.split(", "))}
  FROM landed_bars l
  JOIN d ON l.file_name = d.file_name AND l.landed_at = d.landed_at
  JOIN walk w ON w.k = d.k
  WHERE w.mark_before IS NULL OR l.date > w.mark_before
)
SELECT {_BAR} FROM price_bars
UNION ALL
SELECT {_BAR} FROM appended
"""

# The same walk, reported per delivery.
STREAM_DAILY_MERGE_AUDIT_SQL = f"""
WITH RECURSIVE d AS (
  SELECT file_name, landed_at, max(date) AS max_date,
         row_number() OVER (ORDER BY landed_at, file_name) AS k
  FROM landed_bars GROUP BY file_name, landed_at
),
walk(k, mark_before, mark_after) AS (
  SELECT CAST(0 AS BIGINT), CAST(NULL AS DATE), (SELECT max(date) FROM price_bars)
  UNION ALL
  SELECT d.k, w.mark_after,
         CASE WHEN w.mark_after IS NULL OR d.max_date > w.mark_after THEN d.max_date ELSE w.mark_after END
  FROM walk w JOIN d ON d.k = w.k + 1
),
tagged AS (
  SELECT l.*, w.mark_before, (w.mark_before IS NULL OR l.date > w.mark_before) AS fresh
  FROM landed_bars l
  JOIN d ON l.file_name = d.file_name AND l.landed_at = d.landed_at
  JOIN walk w ON w.k = d.k
)
SELECT t.file_name, timezone('UTC', t.landed_at) AS landed_at, any_value(t.mark_before) AS mark_before,
  CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {_BAR} FROM tagged x
        WHERE x.file_name = t.file_name AND x.landed_at = t.landed_at AND x.fresh)) AS BIGINT) AS appended,
  CAST(count(*) FILTER (WHERE NOT t.fresh) AS BIGINT) AS ignored
FROM tagged t GROUP BY t.file_name, t.landed_at
"""
