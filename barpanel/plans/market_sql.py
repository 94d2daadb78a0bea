"""Independent DuckDB statements of what the market jobs return, by brute force."""

_VALUES = "open, high, low, close, volume, closeadj, closeunadj, lastupdated"
_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in "close open high low volume closeadj closeunadj".split())

# Every row competes anew on each day on which something about its bar became known.
BARS_AS_KNOWN_SQL = f"""
WITH c AS (
  SELECT ticker, date, {_VALUES}, 1 AS stored, NULL AS landed_at, lastupdated AS known FROM price_bars
  UNION ALL
  SELECT ticker, date, {_VALUES}, 0, landed_at, greatest(lastupdated, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) FROM landed_bars
),
days AS (SELECT DISTINCT ticker, date, known FROM c),
versions AS (
  SELECT c.* REPLACE (d.known AS known), row_number() OVER (PARTITION BY d.ticker, d.date, d.known
    ORDER BY lastupdated DESC NULLS LAST, stored DESC, landed_at DESC NULLS LAST, {_TIES}) AS place
  FROM days d JOIN c ON c.ticker = d.ticker AND c.date = d.date AND c.known <= d.known
),
marked AS (
  SELECT *, ROW({_VALUES}) AS bar, lag(ROW({_VALUES})) OVER (PARTITION BY ticker, date ORDER BY known) AS before,
    row_number() OVER (PARTITION BY ticker, date ORDER BY known) AS n
  FROM versions WHERE place = 1
)
SELECT ticker, date, {_VALUES}, known AS valid_from,
  lead(known) OVER (PARTITION BY ticker, date ORDER BY known) AS valid_to
FROM marked WHERE n = 1 OR bar IS DISTINCT FROM before
"""

_METRICS = "volumeavg1m, volumeavg3m, marketcap, ev, pe, pb, ps"
_LARGER = ", ".join(f"m.{c} DESC NULLS LAST" for c in _METRICS.split(", "))

BARS_WITH_KNOWN_METRICS_SQL = f"""
WITH b AS (SELECT *, row_number() OVER () AS id FROM price_bars),
known AS (
  SELECT b.id, m.*, row_number() OVER (PARTITION BY b.id ORDER BY m.date DESC, m.lastupdated DESC, {_LARGER}) AS place
  FROM b JOIN daily_metrics m ON m.ticker = b.ticker AND m.date <= b.date AND m.lastupdated <= b.date
)
SELECT b.ticker, b.date, {", ".join("b." + c for c in _VALUES.split(", "))},
  k.date AS metrics_date, CAST(b.date - k.date AS INTEGER) AS metrics_age, {_METRICS}
FROM b LEFT JOIN known k ON k.id = b.id AND k.place = 1
"""

# Lays out every market day of every ticker and looks for islands of halted ones.
TRADING_HALTS_SQL = f"""
WITH s AS (
  SELECT ticker, date, first(close ORDER BY lastupdated DESC NULLS LAST, {_TIES}) AS close,
    bool_or(volume IS DISTINCT FROM 0) AS traded
  FROM price_bars GROUP BY ALL
),
spans AS (SELECT ticker, min(date) AS first, max(date) AS last FROM s GROUP BY ALL),
market AS (
  SELECT d.date, row_number() OVER (ORDER BY d.date) AS n
  FROM (SELECT date, count(*) AS present FROM s GROUP BY ALL) d
  WHERE isodow(d.date) <= 5 AND 2 * d.present >= (SELECT count(*) FROM spans WHERE d.date BETWEEN first AND last)
),
grid AS (
  SELECT p.ticker, m.n, m.date, s.date IS NULL AS missing, coalesce(s.traded, false) AS traded, s.close
  FROM spans p JOIN market m ON m.date BETWEEN p.first AND p.last LEFT JOIN s ON s.ticker = p.ticker AND s.date = m.date
),
halted AS (SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS island FROM grid WHERE NOT traded),
runs AS (
  SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS market_days,
    count_if(missing)::BIGINT AS missing_days, min(n) - 1 AS before, max(n) + 1 AS after
  FROM halted GROUP BY ticker, island
)
SELECT r.ticker, start_date, end_date, market_days, missing_days,
  CASE WHEN b.close <> 0 THEN a.close / b.close WHEN a.close <> 0 THEN sign(a.close) * 'Infinity'::DOUBLE END - 1 AS return_across
FROM runs r LEFT JOIN grid b ON b.ticker = r.ticker AND b.n = r.before LEFT JOIN grid a ON a.ticker = r.ticker AND a.n = r.after
"""
