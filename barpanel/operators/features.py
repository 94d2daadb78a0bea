"""Feature blocks and forward targets over the panel series.

Six blocks, each ``series -> series + columns``, all on the raw ``close``:

=========================  ==================================================
``price_action``           ret_1d, ret_5d, ret_21d, hl_ratio, co_ratio,
                           true_range, range_pct
``volume_volatility``      dollar_volume, vol_zscore_21d, volume_pct_change_1d,
                           ret_1d, ret_std_5d, ret_std_21d, true_range, atr_14d
``trend``                  sma_5, sma_21, ema_12, ema_26, price_vs_sma_21,
                           sma_21_slope, macd, macd_signal, macd_hist
``price_shape``            body_size, upper_wick, lower_wick, candle_range,
                           body_pct_of_range, upper_wick_pct, lower_wick_pct,
                           prev_close, gap_open, gap_pct
``statistical``            ret_1d, close_mean_21d, close_std_21d,
                           ret_1d_std_21d, rolling_max_21d, close_zscore_21d,
                           ret_1d_zscore_21d, ret_1d_rank_21d,
                           price_pct_from_rolling_max_21d, mean_reversion_flag
``targets``                ret_1d_f, ret_5d_f, label_5d_up
=========================  ==================================================

Blocks one to five drop every row with a NULL in any output column (bar
columns included) and keep infinities; the targets block keeps every row so
that the newest dates can be scored. Some names are historical and kept for
compatibility: ``true_range`` is the plain high-low range (the previous close
is ignored), ``atr_14d`` is its simple 14-row mean rather than Wilder
smoothing, and ``ret_1d_zscore_21d`` divides the return by its deviation
without subtracting a mean.

All columns are computed in stacked window stages that share one
``partitionBy(ticker).orderBy(date)`` specification: Spark plans one exchange
and one sort for every block together, and the EMA pass reuses them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barpanel.functions import (
    div,
    lag,
    lead,
    pct_change,
    rolling_max,
    rolling_mean,
    rolling_pct_rank,
    rolling_std,
    rolling_zscore,
)
from barpanel.operators.ema import MACD_COLUMNS, with_macd
from barpanel.sources.tables import BAR_COLUMNS

PRICE_ACTION = ["ret_1d", "ret_5d", "ret_21d", "hl_ratio", "co_ratio", "true_range", "range_pct"]
VOLUME_VOLATILITY = [
    "dollar_volume", "vol_zscore_21d", "volume_pct_change_1d", "ret_1d",
    "ret_std_5d", "ret_std_21d", "true_range", "atr_14d",
]
TREND = [
    "sma_5", "sma_21", "ema_12", "ema_26", "price_vs_sma_21",
    "sma_21_slope", "macd", "macd_signal", "macd_hist",
]
PRICE_SHAPE = [
    "body_size", "upper_wick", "lower_wick", "candle_range", "body_pct_of_range",
    "upper_wick_pct", "lower_wick_pct", "prev_close", "gap_open", "gap_pct",
]
STATISTICAL = [
    "ret_1d", "close_mean_21d", "close_std_21d", "ret_1d_std_21d", "rolling_max_21d",
    "close_zscore_21d", "ret_1d_zscore_21d", "ret_1d_rank_21d",
    "price_pct_from_rolling_max_21d", "mean_reversion_flag",
]
TARGETS = ["ret_1d_f", "ret_5d_f", "label_5d_up"]

BLOCKS: dict[str, list[str]] = {
    "price_action": PRICE_ACTION,
    "volume_volatility": VOLUME_VOLATILITY,
    "trend": TREND,
    "price_shape": PRICE_SHAPE,
    "statistical": STATISTICAL,
    "targets": TARGETS,
}
BLOCK_ORDER = list(BLOCKS)

# Columns each block computes in window stage 1, 2 and 3 (a later stage reads
# an earlier one, since Spark cannot nest window functions).
_STAGE_1 = {
    "price_action": ["ret_1d", "ret_5d", "ret_21d", "hl_ratio", "co_ratio", "true_range", "range_pct"],
    "volume_volatility": ["ret_1d", "true_range", "dollar_volume", "vol_zscore_21d", "volume_pct_change_1d"],
    "trend": ["sma_5", "sma_21"],
    "price_shape": PRICE_SHAPE,
    "statistical": ["ret_1d", "close_mean_21d", "close_std_21d", "rolling_max_21d", "close_zscore_21d"],
    "targets": TARGETS,
}
_STAGE_2 = {
    "volume_volatility": ["ret_std_5d", "ret_std_21d", "atr_14d"],
    "trend": ["price_vs_sma_21"],
    "statistical": [
        "ret_1d_std_21d", "ret_1d_rank_21d", "price_pct_from_rolling_max_21d", "mean_reversion_flag",
    ],
}
_STAGE_3 = {
    "trend": ["sma_21_slope"],
    "statistical": ["ret_1d_zscore_21d"],
}


def _stage_1() -> dict[str, Callable[[], Column]]:
    c = F.col

    def body():
        return F.abs(c("close") - c("open"))

    def upper():
        return c("high") - F.greatest(c("open"), c("close"))

    def lower():
        return F.least(c("open"), c("close")) - c("low")

    def rng():
        return c("high") - c("low")

    def ret_5d_f():
        return div(lead("close", 5), c("close")) - 1

    return {
        "ret_1d": lambda: pct_change("close", 1),
        "ret_5d": lambda: pct_change("close", 5),
        "ret_21d": lambda: pct_change("close", 21),
        "hl_ratio": lambda: div(c("high"), c("low")),
        "co_ratio": lambda: div(c("close"), c("open")),
        "true_range": rng,
        "range_pct": lambda: div(rng(), c("open")),
        "dollar_volume": lambda: c("close") * c("volume"),
        "vol_zscore_21d": lambda: rolling_zscore("volume", 21),
        "volume_pct_change_1d": lambda: pct_change("volume", 1),
        "sma_5": lambda: rolling_mean("close", 5),
        "sma_21": lambda: rolling_mean("close", 21),
        "body_size": body,
        "upper_wick": upper,
        "lower_wick": lower,
        "candle_range": rng,
        "body_pct_of_range": lambda: div(c("body_size"), c("candle_range")),
        "upper_wick_pct": lambda: div(c("upper_wick"), c("candle_range")),
        "lower_wick_pct": lambda: div(c("lower_wick"), c("candle_range")),
        "prev_close": lambda: lag("close", 1),
        "gap_open": lambda: c("open") - lag("close", 1),
        "gap_pct": lambda: div(c("gap_open"), c("prev_close")),
        "close_mean_21d": lambda: rolling_mean("close", 21),
        "close_std_21d": lambda: rolling_std("close", 21),
        "rolling_max_21d": lambda: rolling_max("close", 21),
        "close_zscore_21d": lambda: rolling_zscore("close", 21),
        "ret_1d_f": lambda: div(lead("close", 1), c("close")) - 1,
        "ret_5d_f": ret_5d_f,
        "label_5d_up": lambda: F.when(c("ret_5d_f").isNotNull(), (c("ret_5d_f") > 0).cast("double")),
    }


def _stage_2() -> dict[str, Callable[[], Column]]:
    c = F.col
    return {
        "ret_std_5d": lambda: rolling_std("ret_1d", 5),
        "ret_std_21d": lambda: rolling_std("ret_1d", 21),
        "atr_14d": lambda: rolling_mean("true_range", 14),
        "price_vs_sma_21": lambda: div(c("close") - c("sma_21"), c("sma_21")),
        "ret_1d_std_21d": lambda: rolling_std("ret_1d", 21),
        "ret_1d_rank_21d": lambda: rolling_pct_rank("ret_1d", 21),
        "price_pct_from_rolling_max_21d": lambda: div(c("close") - c("rolling_max_21d"), c("rolling_max_21d")),
        "mean_reversion_flag": lambda: F.when(c("close_zscore_21d") < -2, 1).otherwise(0).cast("int"),
    }


def _stage_3() -> dict[str, Callable[[], Column]]:
    c = F.col
    return {
        "sma_21_slope": lambda: c("sma_21") - lag("sma_21", 5),
        "ret_1d_zscore_21d": lambda: div(c("ret_1d"), c("ret_1d_std_21d")),
    }


# Stage-1 columns that other stage-1 columns read by name.
_EARLY = ["true_range", "body_size", "upper_wick", "lower_wick", "candle_range", "prev_close", "gap_open", "ret_5d_f"]


def _wanted(stage: dict[str, list[str]], blocks: list[str]) -> list[str]:
    names: list[str] = []
    for b in blocks:
        for n in stage.get(b, []):
            if n not in names:
                names.append(n)
    return names


def compute_blocks(series: DataFrame, blocks: list[str] | None = None) -> DataFrame:
    """Append the raw (unfiltered) columns of ``blocks`` to a series.

    Nothing is dropped here: every series row comes out once, with NULLs
    where a column is undefined. Block filters and the matrix's per-block
    masks are applied on top.
    """
    blocks = blocks or BLOCK_ORDER
    out = series
    first = _stage_1()
    # Row-local shape columns and the previous close come first, so the ratios
    # built on them can refer to them by name.
    early = [n for n in _wanted(_STAGE_1, blocks) if n in _EARLY]
    if early:
        out = out.withColumns({n: first[n]() for n in early})
    present = set(out.columns)
    for stage_cols, exprs in ((_STAGE_1, first), (_STAGE_2, _stage_2()), (_STAGE_3, _stage_3())):
        names = [n for n in _wanted(stage_cols, blocks) if n not in present]
        if names:
            out = out.withColumns({n: exprs[n]() for n in names})
            present.update(names)
    if "trend" in blocks:
        # The EMA pass runs last and reuses the windows' exchange and sort.
        out = with_macd(out, clustered=True)
    return out


def complete(df: DataFrame, columns: list[str]) -> Column:
    """True when none of ``columns`` is NULL or NaN (infinities count as present).

    Built as one SQL expression: a single call instead of several per column.
    """
    checks = []
    for f in df.schema.fields:
        if f.name in columns:
            name = f"`{f.name}`"
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                checks.append(f"({name} IS NOT NULL AND NOT isnan({name}))")
            else:
                checks.append(f"{name} IS NOT NULL")
    return F.expr(" AND ".join(checks) or "true")


def block(series: DataFrame, name: str) -> DataFrame:
    """One feature block: the ten bar columns plus the block's columns.

    Blocks other than ``targets`` keep only complete rows.
    """
    cols = BAR_COLUMNS + BLOCKS[name]
    raw = compute_blocks(series, [name]).select(*cols)
    if name == "targets":
        return raw
    return raw.where(complete(raw, cols))


def price_action_features(series: DataFrame) -> DataFrame:
    """1-, 5- and 21-row returns and intraday price ratios; incomplete rows dropped."""
    return block(series, "price_action")


def volume_volatility_features(series: DataFrame) -> DataFrame:
    """Traded value, volume z-score and change, return volatility, average range."""
    return block(series, "volume_volatility")


def trend_features(series: DataFrame) -> DataFrame:
    """Simple and exponential moving averages and MACD of the close."""
    return block(series, "trend")


def price_shape_features(series: DataFrame) -> DataFrame:
    """Candlestick body, wicks, range shares and overnight gap."""
    return block(series, "price_shape")


def statistical_features(series: DataFrame) -> DataFrame:
    """Rolling 21-row statistics of close and return, with a mean-reversion flag."""
    return block(series, "statistical")


def forward_targets(series: DataFrame) -> DataFrame:
    """Next-row and five-row forward returns and an up label; no row dropped."""
    return block(series, "targets")


def macd_series(series: DataFrame) -> DataFrame:
    """EMAs and MACD of the close for every series row, without warm-up or drops."""
    return with_macd(series.select("ticker", "date", "close")).select(
        "ticker", "date", "close", *MACD_COLUMNS
    )
