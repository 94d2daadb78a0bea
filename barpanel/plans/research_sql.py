"""Independent SQL statements (DuckDB dialect) for restated bars, the universe's history and the research jobs."""

from __future__ import annotations

from barpanel.plans.features_sql import FEATURE_MATRIX_SQL, FORWARD_TARGETS_SQL, STATISTICAL_FEATURES_SQL
from barpanel.plans.frames_sql import CAUSAL_CHANNELS_SQL

_VALUES = "open, high, low, close, volume, closeadj, closeunadj, lastupdated"

RESTATE_BARS_SQL = f"""
WITH c AS (
  SELECT ticker, date, {_VALUES}, 1 AS stored, NULL AS landed_at FROM price_bars
  UNION ALL SELECT ticker, date, {_VALUES}, 0, landed_at FROM landed_bars
),
r AS (
  SELECT *, max(stored) OVER (PARTITION BY ticker, date) AS known,
    row_number() OVER (PARTITION BY ticker, date ORDER BY lastupdated DESC NULLS LAST, stored DESC,
      landed_at DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
      low DESC NULLS LAST, volume DESC NULLS LAST, closeadj DESC NULLS LAST, closeunadj DESC NULLS LAST) AS place
  FROM c
)
SELECT ticker, date, {_VALUES},
  CASE WHEN stored = 1 THEN 'kept' WHEN known = 1 THEN 'restated' ELSE 'added' END AS change
FROM r WHERE place = 1
"""

# Every test is asked anew for each pair of month and ticker.
UNIVERSE_HISTORY_SQL = """
WITH months AS (SELECT DISTINCT last_day(date) AS month_end FROM price_bars WHERE date >= DATE '1998-01-01'),
pairs AS (SELECT month_end, ticker FROM months, (SELECT DISTINCT ticker FROM listing_history)),
listed AS (
  SELECT p.month_end, p.ticker FROM pairs p JOIN listing_history l ON l.ticker = p.ticker AND l.known_on = (
    SELECT max(known_on) FROM listing_history x WHERE x.ticker = p.ticker AND x.known_on <= p.month_end)
  WHERE lower(l.category) LIKE '%common stock%'
    AND coalesce(lower(l.isdelisted), 'false') IN ('false', '0', 'n', 'no')
),
liquid AS (
  SELECT p.month_end, p.ticker FROM pairs p
  JOIN daily_metrics m ON m.ticker = p.ticker AND m.lastupdated <= p.month_end AND m.date = (
    SELECT max(date) FROM daily_metrics x
    WHERE x.ticker = p.ticker AND x.date <= p.month_end AND x.lastupdated <= p.month_end)
  WHERE m.volumeavg1m >= 1000000 AND NOT isnan(m.volumeavg1m)
),
days AS (
  SELECT DISTINCT ticker, date FROM price_bars WHERE date >= DATE '1998-01-01' AND dayofweek(date) BETWEEN 1 AND 5
),
seasoned AS (
  SELECT p.month_end, p.ticker FROM pairs p JOIN days d ON d.ticker = p.ticker AND d.date <= p.month_end
  GROUP BY ALL HAVING count(*) >= 252
)
SELECT * FROM listed INTERSECT SELECT * FROM liquid INTERSECT SELECT * FROM seasoned
"""

FEATURE_MATRIX_CAUSAL_SQL = f"""
SELECT m.* EXCLUDE (ret_1d_f, ret_5d_f, label_5d_up), c.log_return, c.volume_z, c.price_norm,
  m.ret_1d_f, m.ret_5d_f, m.label_5d_up
FROM ({FEATURE_MATRIX_SQL}) m JOIN ({CAUSAL_CHANNELS_SQL}) c ON c.ticker = m.ticker AND c.date = m.date
"""

FEATURE_RANK_CORRELATIONS_SQL = f"""
WITH m AS MATERIALIZED ({FEATURE_MATRIX_SQL}),
f AS (
  UNPIVOT (SELECT ticker, date, CAST(COLUMNS(* EXCLUDE (ticker, date, open, high, low, close, volume, closeadj,
    closeunadj, lastupdated, ret_1d_f, ret_5d_f, label_5d_up)) AS DOUBLE) FROM m)
  ON COLUMNS(* EXCLUDE (ticker, date)) INTO NAME feature VALUE x
),
t AS (UNPIVOT (SELECT ticker, date, ret_1d_f, ret_5d_f FROM m) ON ret_1d_f, ret_5d_f INTO NAME target VALUE y),
p AS (
  SELECT feature, target, date, CASE WHEN isinf(x) THEN x ELSE round(x, 9) END AS x,
    CASE WHEN isinf(y) THEN y ELSE round(y, 9) END AS y
  FROM f JOIN t USING (ticker, date)
),
r AS (
  SELECT feature, target, date,
    rank() OVER (PARTITION BY feature, target, date ORDER BY x)
      + (count(*) OVER (PARTITION BY feature, target, date, x) - 1) / 2 AS rx,
    rank() OVER (PARTITION BY feature, target, date ORDER BY y)
      + (count(*) OVER (PARTITION BY feature, target, date, y) - 1) / 2 AS ry
  FROM p
),
d AS (
  SELECT feature, target, date, corr(rx, ry) AS c FROM r GROUP BY ALL HAVING min(rx) < max(rx) AND min(ry) < max(ry)
)
SELECT feature, target, count(*) AS dates, avg(c) AS mean_corr, stddev_samp(c) AS sd_corr FROM d GROUP BY ALL
"""

MEAN_REVERSION_BACKTEST_SQL = f"""
WITH d AS (
  SELECT s.date, s.mean_reversion_flag = 1 AS signal, t.ret_5d_f AS r
  FROM ({STATISTICAL_FEATURES_SQL}) s
  JOIN ({FORWARD_TARGETS_SQL}) t ON t.ticker = s.ticker AND t.date = s.date
  JOIN ({UNIVERSE_HISTORY_SQL}) u ON u.ticker = s.ticker AND last_day(s.date) = last_day(u.month_end + 1)
  WHERE t.ret_5d_f IS NOT NULL AND NOT isinf(t.ret_5d_f)
)
SELECT CAST(year(date) AS INTEGER) AS year,
  count(*) FILTER (WHERE signal) AS signals, count(*) FILTER (WHERE NOT signal) AS others,
  avg(r) FILTER (WHERE signal) AS signal_return, avg(r) FILTER (WHERE NOT signal) AS other_return,
  avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE signal) AS signal_up_share
FROM d GROUP BY 1
"""
