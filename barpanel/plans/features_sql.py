"""Independent SQL statements (DuckDB dialect) for the feature jobs, used as test oracles.

Each statement reads the stored tables as views named after them and states
the same result as the matching job in :mod:`barpanel.plans.features`,
written independently with SQL window functions. They are test material, not
part of any job.
"""

from __future__ import annotations


def _div(a: str, b: str) -> str:
    """SQL text for a / b: NULL for 0/0, +-Infinity for x/0."""
    return (
        f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) "
        f"WHEN ({b}) = 0 AND ({a}) <> 0 THEN ({a}) * CAST('inf' AS DOUBLE) END)"
    )


def _full(agg: str, x: str, n: int) -> str:
    """Trailing n-row statistic, NULL unless all n values are present and finite."""
    fx = f"(CASE WHEN isfinite({x}) THEN {x} END)"
    w = f"OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"(CASE WHEN count({fx}) {w} = {n} THEN {agg}({fx}) {w} END)"


def _lag(x: str, k: int) -> str:
    return f"lag({x}, {k}) OVER (PARTITION BY ticker ORDER BY date)"


def _lead(x: str, k: int) -> str:
    return f"lead({x}, {k}) OVER (PARTITION BY ticker ORDER BY date)"


# One row per (ticker, date): latest lastupdated, then the larger close.
SERIES_SQL = """
SELECT ticker, date, open, high, low, close, volume, closeadj, closeunadj, lastupdated
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY lastupdated DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, volume DESC NULLS LAST, closeadj DESC NULLS LAST,
             closeunadj DESC NULLS LAST) AS rn
  FROM price_bars WHERE ticker IS NOT NULL AND date IS NOT NULL
) WHERE rn = 1
"""

_BAR = "ticker, date, open, high, low, close, volume, closeadj, closeunadj, lastupdated"


def _not_null(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL AND NOT (CAST({c} AS DOUBLE) <> CAST({c} AS DOUBLE))"
                        if c not in ("ticker", "date", "lastupdated") else f"{c} IS NOT NULL"
                        for c in cols)


PRICE_ACTION_COLUMNS = ["ret_1d", "ret_5d", "ret_21d", "hl_ratio", "co_ratio", "true_range", "range_pct"]

PRICE_ACTION_FEATURES_SQL = f"""
WITH s AS ({SERIES_SQL}),
f AS (
  SELECT {_BAR},
    {_div('close', _lag('close', 1))} - 1 AS ret_1d,
    {_div('close', _lag('close', 5))} - 1 AS ret_5d,
    {_div('close', _lag('close', 21))} - 1 AS ret_21d,
    {_div('high', 'low')} AS hl_ratio,
    {_div('close', 'open')} AS co_ratio,
    high - low AS true_range,
    {_div('high - low', 'open')} AS range_pct
  FROM s
)
SELECT * FROM f WHERE {_not_null(_BAR.split(', ') + PRICE_ACTION_COLUMNS)}
"""

VOLUME_VOLATILITY_COLUMNS = [
    "dollar_volume", "vol_zscore_21d", "volume_pct_change_1d", "ret_1d",
    "ret_std_5d", "ret_std_21d", "true_range", "atr_14d",
]

VOLUME_VOLATILITY_FEATURES_SQL = f"""
WITH s AS ({SERIES_SQL}),
a AS (
  SELECT *,
    {_div('close', _lag('close', 1))} - 1 AS ret_1d,
    high - low AS true_range,
    {_full('avg', 'volume', 21)} AS vol_mean,
    {_full('stddev_samp', 'volume', 21)} AS vol_sd
  FROM s
),
f AS (
  SELECT {_BAR},
    close * volume AS dollar_volume,
    CASE WHEN vol_sd <> 0 THEN (volume - vol_mean) / vol_sd END AS vol_zscore_21d,
    {_div('volume', _lag('volume', 1))} - 1 AS volume_pct_change_1d,
    ret_1d,
    {_full('stddev_samp', 'ret_1d', 5)} AS ret_std_5d,
    {_full('stddev_samp', 'ret_1d', 21)} AS ret_std_21d,
    true_range,
    {_full('avg', 'true_range', 14)} AS atr_14d
  FROM a
)
SELECT * FROM f WHERE {_not_null(_BAR.split(', ') + VOLUME_VOLATILITY_COLUMNS)}
"""

PRICE_SHAPE_COLUMNS = [
    "body_size", "upper_wick", "lower_wick", "candle_range", "body_pct_of_range",
    "upper_wick_pct", "lower_wick_pct", "prev_close", "gap_open", "gap_pct",
]

PRICE_SHAPE_FEATURES_SQL = f"""
WITH s AS ({SERIES_SQL}),
a AS (
  SELECT *,
    abs(close - open) AS body_size,
    high - greatest(open, close) AS upper_wick,
    least(open, close) - low AS lower_wick,
    high - low AS candle_range,
    {_lag('close', 1)} AS prev_close
  FROM s
),
f AS (
  SELECT {_BAR}, body_size, upper_wick, lower_wick, candle_range,
    {_div('body_size', 'candle_range')} AS body_pct_of_range,
    {_div('upper_wick', 'candle_range')} AS upper_wick_pct,
    {_div('lower_wick', 'candle_range')} AS lower_wick_pct,
    prev_close,
    open - prev_close AS gap_open,
    {_div('open - prev_close', 'prev_close')} AS gap_pct
  FROM a
)
SELECT * FROM f WHERE {_not_null(_BAR.split(', ') + PRICE_SHAPE_COLUMNS)}
"""

STATISTICAL_COLUMNS = [
    "ret_1d", "close_mean_21d", "close_std_21d", "ret_1d_std_21d", "rolling_max_21d",
    "close_zscore_21d", "ret_1d_zscore_21d", "ret_1d_rank_21d",
    "price_pct_from_rolling_max_21d", "mean_reversion_flag",
]

STATISTICAL_FEATURES_SQL = f"""
WITH s AS ({SERIES_SQL}),
a AS (
  SELECT *,
    {_div('close', _lag('close', 1))} - 1 AS ret_1d,
    {_full('avg', 'close', 21)} AS close_mean_21d,
    {_full('stddev_samp', 'close', 21)} AS close_std_21d,
    {_full('max', 'close', 21)} AS rolling_max_21d
  FROM s
),
b AS (
  SELECT *,
    {_full('stddev_samp', 'ret_1d', 21)} AS ret_1d_std_21d,
    CASE WHEN close_std_21d <> 0 THEN (close - close_mean_21d) / close_std_21d END AS close_zscore_21d,
    {_full('count', 'ret_1d', 21)} AS full_21,
    list(CASE WHEN isfinite(ret_1d) THEN ret_1d END) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS window_returns
  FROM a
),
f AS (
  SELECT {_BAR}, ret_1d, close_mean_21d, close_std_21d, ret_1d_std_21d, rolling_max_21d,
    close_zscore_21d,
    {_div('ret_1d', 'ret_1d_std_21d')} AS ret_1d_zscore_21d,
    CASE WHEN full_21 IS NOT NULL THEN
      (len(list_filter(window_returns, lambda v: v <= ret_1d)) - 1) / 20.0 END AS ret_1d_rank_21d,
    {_div('close - rolling_max_21d', 'rolling_max_21d')} AS price_pct_from_rolling_max_21d,
    CAST(CASE WHEN close_zscore_21d < -2 THEN 1 ELSE 0 END AS INTEGER) AS mean_reversion_flag
  FROM b
)
SELECT * FROM f WHERE {_not_null(_BAR.split(', ') + STATISTICAL_COLUMNS)}
"""

FORWARD_TARGETS_SQL = f"""
WITH s AS ({SERIES_SQL}),
a AS (
  SELECT {_BAR},
    {_div(_lead('close', 1), 'close')} - 1 AS ret_1d_f,
    {_div(_lead('close', 5), 'close')} - 1 AS ret_5d_f
  FROM s
)
SELECT *, CASE WHEN ret_5d_f IS NULL THEN NULL WHEN ret_5d_f > 0 THEN 1.0 ELSE 0.0 END AS label_5d_up
FROM a
"""

MISSING_TARGET_COUNT_SQL = f"""
WITH t AS ({FORWARD_TARGETS_SQL})
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ret_5d_f IS NULL) AS BIGINT) AS missing_ret_5d
FROM t
"""

MEAN_REVERSION_SIGNALS_SQL = f"""
WITH st AS ({STATISTICAL_FEATURES_SQL}),
u AS (SELECT DISTINCT ticker FROM universe_members WHERE ticker IS NOT NULL),
l AS (
  SELECT st.*, row_number() OVER (PARTITION BY st.ticker ORDER BY st.date DESC) AS rn
  FROM st JOIN u ON st.ticker = u.ticker
)
SELECT ticker, date, close, close_mean_21d, close_std_21d, close_zscore_21d
FROM l WHERE rn = 1 AND mean_reversion_flag = 1
"""


def _ema_step(e: str, w: str, x: str, span: int) -> tuple[str, str]:
    """SQL for one EMA step: the new average and its weight, from the previous ``e``, ``w`` and price ``x``."""
    a = f"(CAST(2 AS DOUBLE) / CAST({span + 1} AS DOUBLE))"
    w1 = f"({w} * (CAST(1 AS DOUBLE) - {a}))"
    new_e = (
        f"(CASE WHEN {e} IS NULL THEN {x} "
        f"WHEN {x} IS NULL OR {e} = {x} THEN {e} "
        f"ELSE ({w1} * {e} + {a} * {x}) / ({w1} + {a}) END)"
    )
    one = "CAST(1 AS DOUBLE)"
    new_w = f"(CASE WHEN {e} IS NULL THEN {one} WHEN {x} IS NULL THEN {w1} ELSE {one} END)"
    return new_e, new_w


_E12, _W12 = _ema_step("p.e12", "p.w12", "r.close", 12)
_E26, _W26 = _ema_step("p.e26", "p.w26", "r.close", 26)
# The signal step reads this row's MACD, computed from this row's averages.
_MACD_NOW = f"({_E12} - {_E26})"
_SIG, _WSIG = _ema_step("p.sig", "p.wsig", _MACD_NOW, 9)

# EMAs walked row by row per ticker with a recursive query, one step per row.
MACD_SERIES_SQL = f"""
WITH RECURSIVE s AS ({SERIES_SQL}),
r AS (SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS k FROM s),
walk(ticker, k, date, close, e12, w12, e26, w26, sig, wsig) AS (
  SELECT ticker, k, date, close, close, CAST(1 AS DOUBLE), close, CAST(1 AS DOUBLE), close - close,
    CAST(1 AS DOUBLE)
  FROM r WHERE k = 1
  UNION ALL
  SELECT r.ticker, r.k, r.date, r.close, {_E12}, {_W12}, {_E26}, {_W26}, {_SIG}, {_WSIG}
  FROM walk p JOIN r ON r.ticker = p.ticker AND r.k = p.k + 1
)
SELECT ticker, date, close, e12 AS ema_12, e26 AS ema_26, e12 - e26 AS macd, sig AS macd_signal,
  (e12 - e26) - sig AS macd_hist
FROM walk
"""

TREND_COLUMNS = [
    "sma_5", "sma_21", "ema_12", "ema_26", "price_vs_sma_21", "sma_21_slope", "macd", "macd_signal", "macd_hist",
]

TREND_FEATURES_SQL = f"""
WITH m AS ({MACD_SERIES_SQL}),
s AS ({SERIES_SQL}),
a AS (
  SELECT s.*, {_full('avg', 'close', 5)} AS sma_5, {_full('avg', 'close', 21)} AS sma_21 FROM s
),
f AS (
  SELECT a.ticker, a.date, a.open, a.high, a.low, a.close, a.volume, a.closeadj, a.closeunadj, a.lastupdated,
    sma_5, sma_21, m.ema_12, m.ema_26,
    {_div('a.close - sma_21', 'sma_21')} AS price_vs_sma_21,
    sma_21 - lag(sma_21, 5) OVER (PARTITION BY a.ticker ORDER BY a.date) AS sma_21_slope,
    m.macd, m.macd_signal, m.macd_hist
  FROM a JOIN m ON a.ticker = m.ticker AND a.date = m.date
)
SELECT * FROM f WHERE {_not_null(_BAR.split(', ') + TREND_COLUMNS)}
"""

_VV_OWN = ["dollar_volume", "vol_zscore_21d", "volume_pct_change_1d", "ret_std_5d", "ret_std_21d", "atr_14d"]
_STAT_OWN = [c for c in STATISTICAL_COLUMNS if c != "ret_1d"]
_TARGETS = ["ret_1d_f", "ret_5d_f", "label_5d_up"]


def _own(alias: str, cols: list[str]) -> str:
    return ", ".join(f"{alias}.{c}" for c in cols)


# The matrix as joined blocks: price-action rows of universe tickers, each
# other block's columns filled where that block keeps the row.
FEATURE_MATRIX_SQL = f"""
WITH pa AS ({PRICE_ACTION_FEATURES_SQL}),
vv AS ({VOLUME_VOLATILITY_FEATURES_SQL}),
tr AS ({TREND_FEATURES_SQL}),
ps AS ({PRICE_SHAPE_FEATURES_SQL}),
st AS ({STATISTICAL_FEATURES_SQL}),
tg AS ({FORWARD_TARGETS_SQL})
SELECT {_own("pa", _BAR.split(", ") + PRICE_ACTION_COLUMNS)},
  {_own("vv", _VV_OWN)}, {_own("tr", TREND_COLUMNS)}, {_own("ps", PRICE_SHAPE_COLUMNS)},
  {_own("st", _STAT_OWN)}, {_own("tg", _TARGETS)}
FROM pa
LEFT JOIN vv ON pa.ticker = vv.ticker AND pa.date = vv.date
LEFT JOIN tr ON pa.ticker = tr.ticker AND pa.date = tr.date
LEFT JOIN ps ON pa.ticker = ps.ticker AND pa.date = ps.date
LEFT JOIN st ON pa.ticker = st.ticker AND pa.date = st.date
LEFT JOIN tg ON pa.ticker = tg.ticker AND pa.date = tg.date
WHERE pa.ticker IN (SELECT ticker FROM universe_members)
"""

LATEST_FEATURE_ROWS_SQL = f"""
WITH m AS ({FEATURE_MATRIX_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM m)
SELECT ticker, date, close, ret_1d, ret_5d, ret_21d, vol_zscore_21d, ret_std_21d, macd, macd_hist,
  close_zscore_21d, ret_1d_rank_21d, mean_reversion_flag, ret_1d_f, ret_5d_f, label_5d_up
FROM l WHERE rn = 1
"""

FEATURE_FRESHNESS_CHECK_SQL = f"""
WITH pa AS ({PRICE_ACTION_FEATURES_SQL}),
m AS ({FEATURE_MATRIX_SQL}),
d AS (SELECT (SELECT max(date) FROM pa) AS block_last, (SELECT max(date) FROM m) AS matrix_last)
SELECT block_last, matrix_last, block_last IS DISTINCT FROM matrix_last AS stale FROM d
"""

FEATURE_BLOCK_COVERAGE_SQL = f"""
WITH s AS ({SERIES_SQL}),
pa AS (SELECT ticker, count(*) AS n FROM ({PRICE_ACTION_FEATURES_SQL}) GROUP BY ticker),
vv AS (SELECT ticker, count(*) AS n FROM ({VOLUME_VOLATILITY_FEATURES_SQL}) GROUP BY ticker),
tr AS (SELECT ticker, count(*) AS n FROM ({TREND_FEATURES_SQL}) GROUP BY ticker),
ps AS (SELECT ticker, count(*) AS n FROM ({PRICE_SHAPE_FEATURES_SQL}) GROUP BY ticker),
st AS (SELECT ticker, count(*) AS n FROM ({STATISTICAL_FEATURES_SQL}) GROUP BY ticker),
t AS (SELECT ticker, count(*) AS n FROM s GROUP BY ticker)
SELECT t.ticker, CAST(t.n AS BIGINT) AS series_rows,
  CAST(coalesce(pa.n, 0) AS BIGINT) AS price_action_rows,
  CAST(coalesce(vv.n, 0) AS BIGINT) AS volume_volatility_rows,
  CAST(coalesce(tr.n, 0) AS BIGINT) AS trend_rows,
  CAST(coalesce(ps.n, 0) AS BIGINT) AS price_shape_rows,
  CAST(coalesce(st.n, 0) AS BIGINT) AS statistical_rows
FROM t
LEFT JOIN pa ON t.ticker = pa.ticker LEFT JOIN vv ON t.ticker = vv.ticker LEFT JOIN tr ON t.ticker = tr.ticker
LEFT JOIN ps ON t.ticker = ps.ticker LEFT JOIN st ON t.ticker = st.ticker
"""
