"""Row-offset and trailing-window statistics over one ordered series per ticker.

Offsets count rows, not calendar days: a "21-row" window is the current row
and the 20 rows before it in date order, and gaps in the calendar are never
filled. A trailing statistic is NULL unless every one of its ``n`` values is
present and finite, which is how a pandas ``rolling(n)`` treats missing and
infinite inputs.

All helpers build window expressions over the same ``partitionBy(key)
.orderBy(order)`` specification, so Catalyst evaluates them in one exchange and
one sort; only the frame differs.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barpanel.functions.arith import _c, div, finite


def by_ticker(key: str = "ticker", order: str = "date") -> WindowSpec:
    """The series window: one partition per ticker, ordered by date."""
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "ticker", order: str = "date") -> WindowSpec:
    """Frame of the current row and the ``n - 1`` rows before it."""
    return by_ticker(key, order).rowsBetween(-(n - 1), Window.currentRow)


def whole_series(key: str = "ticker") -> WindowSpec:
    """Unordered window over a ticker's whole series."""
    return Window.partitionBy(key)


def lag(x, k: int = 1, key: str = "ticker", order: str = "date") -> Column:
    """Value ``k`` rows back."""
    return F.lag(_c(x), k).over(by_ticker(key, order))


def lead(x, k: int = 1, key: str = "ticker", order: str = "date") -> Column:
    """Value ``k`` rows ahead."""
    return F.lead(_c(x), k).over(by_ticker(key, order))


def pct_change(x, k: int = 1, key: str = "ticker", order: str = "date") -> Column:
    """``x[t] / x[t-k] - 1`` under the division rule; no forward fill."""
    return div(_c(x), lag(x, k, key, order)) - 1


def _full(x, n: int, agg, key: str, order: str) -> Column:
    v = finite(x)
    w = trailing(n, key, order)
    return F.when(F.count(v).over(w) == n, agg(v).over(w))


def rolling_mean(x, n: int, key: str = "ticker", order: str = "date") -> Column:
    """Trailing mean of ``n`` rows, current row included."""
    return _full(x, n, F.avg, key, order)


def rolling_std(x, n: int, key: str = "ticker", order: str = "date") -> Column:
    """Trailing sample standard deviation (n - 1) of ``n`` rows."""
    return _full(x, n, F.stddev_samp, key, order)


def rolling_max(x, n: int, key: str = "ticker", order: str = "date") -> Column:
    """Trailing maximum of ``n`` rows."""
    return _full(x, n, F.max, key, order)


def rolling_zscore(x, n: int, key: str = "ticker", order: str = "date") -> Column:
    """``(x - mean) / sd`` over ``n`` rows; NULL when the deviation is 0.

    A constant window is meant to be 0/0 and dropped. The mean of equal values
    can be one ulp off while the deviation is exactly 0, so this uses a plain
    NULL-on-zero division rather than :func:`div`.
    """
    return F.try_divide(_c(x) - rolling_mean(x, n, key, order), rolling_std(x, n, key, order))


def rolling_pct_rank(x, n: int, key: str = "ticker", order: str = "date") -> Column:
    """Zero-based rank of the current value within its ``n``-row window, over ``n - 1``.

    ``(count of window values <= current) - 1``, divided by ``n - 1``: the
    current row ranks last among equal values, as in a stable sort. 0.5 when
    ``n == 1``. NULL unless all ``n`` values are present and finite.
    """
    v = finite(x)
    w = trailing(n, key, order)
    window_values = F.collect_list(v).over(w)
    if n == 1:
        ranked = F.lit(0.5)
    else:
        at_or_below = F.size(F.filter(window_values, lambda e: e <= v))
        ranked = (at_or_below - 1) / F.lit(float(n - 1))
    return F.when(F.count(v).over(w) == n, ranked)
