"""Independent SQL statements (DuckDB dialect) for the universe and data-quality jobs.

Each statement reads the stored tables as views named after them and states
the same result as the matching job in :mod:`barpanel.plans.universe`. They
are test material, not part of any job.
"""

from __future__ import annotations

LATEST_METRICS_SQL = """
SELECT ticker, date, lastupdated, volumeavg1m, volumeavg3m, marketcap, ev, pe, pb, ps
FROM daily_metrics m
WHERE date IS NOT NULL
  AND date = (SELECT max(date) FROM daily_metrics x WHERE x.ticker = m.ticker)
"""

LISTED_COMMON_STOCKS_SQL = """
SELECT ticker, table_name, permaticker, category, isdelisted
FROM ticker_master
WHERE lower(category) LIKE '%common stock%'
  AND coalesce(lower(isdelisted), 'false') IN ('false', '0', 'n', 'no')
"""

CANDIDATE_TICKERS_SQL = f"""
SELECT DISTINCT l.ticker
FROM ({LISTED_COMMON_STOCKS_SQL}) l
JOIN ({LATEST_METRICS_SQL}) m ON l.ticker = m.ticker
WHERE m.volumeavg1m >= 1000000
"""

TRADING_DAY_COVERAGE_SQL = """
SELECT ticker, CAST(count(DISTINCT date) AS BIGINT) AS weekdays
FROM price_bars
WHERE date >= DATE '1998-01-01' AND dayofweek(date) BETWEEN 1 AND 5
GROUP BY ticker
HAVING count(DISTINCT date) >= 252
"""

SELECT_UNIVERSE_SQL = f"""
SELECT c.ticker FROM ({CANDIDATE_TICKERS_SQL}) c
WHERE c.ticker IN (SELECT ticker FROM ({TRADING_DAY_COVERAGE_SQL}))
"""

EXPORT_FILTERED_BARS_SQL = """
SELECT ticker, date, open, high, low, close, volume, closeadj, closeunadj, lastupdated
FROM price_bars
WHERE date >= DATE '1998-01-01' AND ticker IN (SELECT ticker FROM universe_members)
ORDER BY ticker, date
"""

BARS_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ticker) AS BIGINT) AS tickers,
       min(date) AS first_date, max(date) AS last_date
FROM price_bars
"""

TICKER_HISTORY_PROFILE_SQL = """
WITH d AS (
  SELECT ticker, date, open, high, low, close, volume, closeadj, closeunadj, lastupdated,
         count(*) AS copies
  FROM price_bars
  GROUP BY ALL
),
per_date AS (
  SELECT ticker, date, sum(copies) AS rows, count(*) AS versions,
    sum(CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                  OR volume IS NULL OR closeadj IS NULL THEN copies ELSE 0 END) AS null_rows,
    sum(CASE WHEN volume = 0 THEN copies ELSE 0 END) AS zero_volume_rows,
    sum(CASE WHEN open = high AND high = low AND low = close THEN copies ELSE 0 END) AS flat_rows
  FROM d GROUP BY ticker, date
),
g AS (
  SELECT *, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM per_date
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date,
  CAST(sum(rows) AS BIGINT) AS rows,
  CAST(count(*) AS BIGINT) AS distinct_dates,
  CAST(sum(rows) - sum(versions) AS BIGINT) AS repeated_rows,
  CAST(count(*) FILTER (WHERE versions >= 2) AS BIGINT) AS conflicting_dates,
  CAST(count(*) FILTER (WHERE dayofweek(date) IN (0, 6)) AS BIGINT) AS weekend_dates,
  CAST(sum(null_rows) AS BIGINT) AS null_rows,
  CAST(sum(zero_volume_rows) AS BIGINT) AS zero_volume_rows,
  CAST(sum(flat_rows) AS BIGINT) AS flat_rows,
  CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap_days
FROM g GROUP BY ticker
"""

METRICS_STALENESS_SQL = f"""
WITH latest AS (
  SELECT ticker, max(date) AS latest_date, count(*) AS latest_rows, max(volumeavg1m) AS latest_volume
  FROM ({LATEST_METRICS_SQL}) GROUP BY ticker
)
SELECT t.ticker, l.latest_date,
  CAST((SELECT max(date) FROM daily_metrics) - l.latest_date AS INTEGER) AS lag_days,
  CAST(coalesce(l.latest_rows, 0) AS BIGINT) AS latest_rows,
  l.latest_volume
FROM (SELECT DISTINCT ticker FROM ticker_master) t
LEFT JOIN latest l ON t.ticker = l.ticker
"""

UNIVERSE_COVERAGE_CHECK_SQL = """
WITH u AS (SELECT ticker, count(*) AS listed_times FROM universe_members GROUP BY ticker),
b AS (SELECT ticker, count(*) AS bar_rows, max(date) AS last_bar_date FROM price_bars GROUP BY ticker)
SELECT u.ticker, CAST(u.listed_times AS BIGINT) AS listed_times,
  CAST(coalesce(b.bar_rows, 0) AS BIGINT) AS bar_rows, b.last_bar_date,
  u.ticker IN (SELECT ticker FROM ticker_master) AS in_master
FROM u LEFT JOIN b ON u.ticker = b.ticker
"""

QUARANTINE_BAD_BARS_SQL = """
WITH d AS (
  SELECT DISTINCT ticker, date, open, high, low, close, volume, closeadj, closeunadj, lastupdated
  FROM price_bars
),
v AS (SELECT *, count(*) OVER (PARTITION BY ticker, date) AS versions FROM d)
SELECT ticker, date, open, high, low, close, volume, closeadj, closeunadj, lastupdated,
  CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
         OR closeadj IS NULL THEN 'null_field'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR closeadj <= 0 OR volume < 0
         THEN 'non_positive'
    WHEN high < open OR high < close OR low > open OR low > close THEN 'bad_range'
    WHEN dayofweek(date) IN (0, 6) THEN 'weekend'
    WHEN versions > 1 THEN 'conflicting_key'
  END AS reason
FROM v
"""
