"""Column-level helpers shared by the operators."""

from barpanel.functions.arith import INF, div, finite, safe_log_ratio
from barpanel.functions.rolling import (
    by_ticker,
    lag,
    lead,
    pct_change,
    rolling_max,
    rolling_mean,
    rolling_pct_rank,
    rolling_std,
    rolling_zscore,
    trailing,
    whole_series,
)

__all__ = [
    "INF",
    "by_ticker",
    "div",
    "finite",
    "lag",
    "lead",
    "pct_change",
    "rolling_max",
    "rolling_mean",
    "rolling_pct_rank",
    "rolling_std",
    "rolling_zscore",
    "safe_log_ratio",
    "trailing",
    "whole_series",
]
