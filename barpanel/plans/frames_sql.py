"""Independent SQL statements (DuckDB dialect) for the framing, split and window jobs.

Each statement reads the stored tables as views named after them and states
the same result as the matching job in :mod:`barpanel.plans.frames`, with
scalar columns only (array-valued outputs are checked by tests that explode
them). They are test material, not part of any job.
"""

from __future__ import annotations

from barpanel.plans.features_sql import SERIES_SQL, _div

CHANNELS_SQL = f"""
WITH s AS ({SERIES_SQL}),
a AS (
  SELECT ticker, date, closeadj, volume,
    lead(closeadj) OVER (PARTITION BY ticker ORDER BY date) AS next_closeadj,
    lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date,
    first_value(closeadj) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_closeadj,
    coalesce(volume, 0) AS v
  FROM s
),
b AS (
  SELECT *, avg(v) OVER (PARTITION BY ticker) AS v_mean, stddev_samp(v) OVER (PARTITION BY ticker) AS v_sd,
    {_div('next_closeadj', 'closeadj')} AS ratio
  FROM a
)
SELECT ticker, date, closeadj, next_closeadj, next_date,
  CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return,
  coalesce(CASE WHEN v_sd <> 0 THEN (v - v_mean) / v_sd END, 0.0) AS volume_z,
  {_div('closeadj', 'first_closeadj')} AS price_norm
FROM b
"""

FRAME_FEATURES_SQL = f"""
SELECT ticker, date, log_return, volume_z, price_norm FROM ({CHANNELS_SQL})
"""

NUMBERED_SQL = f"""
SELECT *, CAST(floor((row_number() OVER (PARTITION BY ticker ORDER BY date) - 1) / 252) AS BIGINT) AS frame_id,
  count(*) OVER (PARTITION BY ticker) AS n
FROM ({CHANNELS_SQL})
"""

TUMBLING_FRAMES_SQL = f"""
SELECT ticker, frame_id, date, log_return, volume_z, price_norm, CAST(252 AS INTEGER) AS size, 'frame' AS kind
FROM ({NUMBERED_SQL}) WHERE n >= 252 AND frame_id < floor(n / 252)
"""

FRAME_REMAINDER_SQL = f"""
SELECT ticker, frame_id, date, log_return, volume_z, price_norm, CAST(252 AS INTEGER) AS size, 'remainder' AS kind
FROM ({NUMBERED_SQL}) WHERE n >= 252 AND frame_id >= floor(n / 252)
"""

SAMPLE_KEYS_SQL = f"""
WITH f AS ({TUMBLING_FRAMES_SQL.replace("SELECT ticker, frame_id, date, log_return,", "SELECT ticker, frame_id, date, closeadj, next_closeadj, next_date, log_return,")}),
last AS (
  SELECT ticker, frame_id, arg_max_null(closeadj, date) AS c, arg_max_null(next_closeadj, date) AS nc,
         count(*) AS rows_in_frame
  FROM f GROUP BY ticker, frame_id
)
SELECT ticker, frame_id FROM last WHERE rows_in_frame = 252 AND c > 0 AND nc > 0
"""

ORDERED_SPLIT_SQL = f"""
WITH k AS ({SAMPLE_KEYS_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY ticker COLLATE "C", frame_id) - 1 AS pos, count(*) OVER () AS n FROM k)
SELECT ticker, frame_id, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM o
"""

MISSING_CELL_COUNT_SQL = f"""
WITH k AS ({SAMPLE_KEYS_SQL}),
f AS ({TUMBLING_FRAMES_SQL})
SELECT CAST((SELECT count(*) FROM k) AS BIGINT) AS samples,
  CAST((SELECT count(*) FROM k) * 756 AS BIGINT) AS cells,
  CAST(coalesce(sum((log_return IS NULL)::INT + (volume_z IS NULL)::INT + (price_norm IS NULL)::INT), 0) AS BIGINT)
    AS missing_cells
FROM f JOIN k USING (ticker, frame_id)
"""

IMPUTATION_MEANS_SQL = f"""
WITH s AS ({ORDERED_SPLIT_SQL}),
f AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, frame_id ORDER BY date) - 1 AS step
  FROM ({TUMBLING_FRAMES_SQL})
),
cells AS (
  SELECT 3 * step + 0 AS position, CAST(CAST(log_return AS FLOAT) AS DOUBLE) AS v FROM f JOIN s USING (ticker, frame_id) WHERE split = 'train'
  UNION ALL
  SELECT 3 * step + 1, CAST(CAST(volume_z AS FLOAT) AS DOUBLE) FROM f JOIN s USING (ticker, frame_id) WHERE split = 'train'
  UNION ALL
  SELECT 3 * step + 2, CAST(CAST(price_norm AS FLOAT) AS DOUBLE) FROM f JOIN s USING (ticker, frame_id) WHERE split = 'train'
),
m AS (SELECT position, avg(v) FILTER (WHERE isfinite(v)) AS mean FROM cells GROUP BY position)
SELECT CAST(p.position AS INTEGER) AS position, coalesce(m.mean, 0.0) AS mean
FROM range(756) p(position) LEFT JOIN m ON m.position = p.position
"""

WINDOW_CHANNELS_SQL = f"""
WITH s AS ({SERIES_SQL}),
u AS (SELECT * FROM s WHERE ticker IN (SELECT ticker FROM universe_members)),
a AS (
  SELECT *, count(*) OVER (PARTITION BY ticker) AS n, avg(close) OVER (PARTITION BY ticker) AS mean_close,
    {_div('close', 'lag(close) OVER (PARTITION BY ticker ORDER BY date)')} - 1 AS log_return,
    CASE WHEN count(CASE WHEN isfinite(volume) THEN volume END) OVER w21 = 21
         THEN volume - avg(CASE WHEN isfinite(volume) THEN volume END) OVER w21 END AS volume_delta
  FROM u
  WINDOW w21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, CAST(year(date) AS INTEGER) AS year, log_return, volume_delta,
  {_div('close', 'mean_close')} AS price_norm
FROM a WHERE n >= 252
"""

WINDOW_FEATURES_SQL = WINDOW_CHANNELS_SQL

TICKER_YEAR_COVERAGE_SQL = f"""
SELECT ticker, year, CAST(count(*) AS BIGINT) AS rows,
  CASE WHEN count(*) < 252 THEN 'below' WHEN count(*) = 252 THEN 'at' ELSE 'above' END AS band,
  CAST(CASE WHEN count(*) > 252 THEN count(*) - 252 ELSE 0 END AS BIGINT) AS windows
FROM ({WINDOW_CHANNELS_SQL}) GROUP BY ticker, year
"""

BUILD_TRAINING_SET_SQL = f"""
WITH f AS ({TUMBLING_FRAMES_SQL.replace("SELECT ticker, frame_id, date, log_return,", "SELECT ticker, frame_id, date, closeadj, next_closeadj, next_date, log_return,")}),
g AS (
  SELECT ticker, frame_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n,
    arg_max_null(closeadj, date) AS c, arg_max_null(next_closeadj, date) AS nc, arg_max_null(next_date, date) AS nd,
    list([log_return, volume_z, price_norm] ORDER BY date) AS x
  FROM f GROUP BY ticker, frame_id
)
SELECT ticker, frame_id, start_date, end_date, nd AS target_date, CAST(x AS FLOAT[][]) AS x,
  CAST(ln(nc / c) AS FLOAT) AS y
FROM g WHERE n = 252 AND c > 0 AND nc > 0
"""

_CHANNELS_NULL = "(log_return IS NULL OR isnan(log_return) OR volume_delta IS NULL OR isnan(volume_delta) OR price_norm IS NULL OR isnan(price_norm))"

SLIDING_WINDOWS_SQL = f"""
WITH c AS ({WINDOW_CHANNELS_SQL}),
w AS (
  SELECT ticker, year, date,
    count(*) OVER (PARTITION BY ticker, year) AS h,
    row_number() OVER (PARTITION BY ticker, year ORDER BY date) AS i,
    sum(CASE WHEN {_CHANNELS_NULL} THEN 1 ELSE 0 END) OVER ahead AS nulls,
    list([log_return, volume_delta, price_norm]) OVER ahead AS x
  FROM c
  WINDOW ahead AS (PARTITION BY ticker, year ORDER BY date ROWS BETWEEN CURRENT ROW AND 251 FOLLOWING)
)
SELECT ticker, year, date AS start_date, 'window' AS kind, x
FROM w WHERE h > 252 AND i <= h - 252 AND nulls = 0
"""

YEAR_REMAINDER_SQL = f"""
WITH c AS ({WINDOW_CHANNELS_SQL}),
h AS (SELECT *, count(*) OVER (PARTITION BY ticker, year) AS h FROM c)
SELECT ticker, year, min(date) AS start_date, 'remainder' AS kind,
  list([log_return, volume_delta, price_norm] ORDER BY date) AS x
FROM h WHERE h < 252 AND NOT {_CHANNELS_NULL}
GROUP BY ticker, year
"""

BUILD_YEARLY_WINDOWS_SQL = f"""
SELECT ticker, year, kind, start_date, x FROM ({SLIDING_WINDOWS_SQL})
UNION ALL
SELECT ticker, year, kind, start_date, x FROM ({YEAR_REMAINDER_SQL})
"""

# Leak-free channels: trailing log return and expanding volume statistics.
CAUSAL_CHANNELS_SQL = CHANNELS_SQL.replace(
    f"{_div('next_closeadj', 'closeadj')} AS ratio",
    f"{_div('closeadj', 'lag(closeadj) OVER (PARTITION BY ticker ORDER BY date)')} AS ratio",
).replace(
    "SELECT *, avg(v) OVER (PARTITION BY ticker) AS v_mean, stddev_samp(v) OVER (PARTITION BY ticker) AS v_sd,",
    "SELECT *, avg(v) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    " AS v_mean, stddev_samp(v) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND"
    " CURRENT ROW) AS v_sd,",
)
CAUSAL_TRAINING_SET_SQL = BUILD_TRAINING_SET_SQL.replace(CHANNELS_SQL, CAUSAL_CHANNELS_SQL)
