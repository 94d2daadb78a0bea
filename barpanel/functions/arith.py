"""Arithmetic with the panel's missing-value rules.

The feature definitions come from a pandas world where ``0/0`` is NaN (and the
row is later dropped) while ``x/0`` is an infinity that survives. Spark with
ANSI mode raises on both, so the rule is spelled out once here:

* ``div(a, b)`` is NULL when either side is NULL or when ``a == b == 0``;
  ``+-Infinity`` when only ``b`` is 0 (sign of ``a`` times the sign of the
  zero); ``a / b`` otherwise.
* NaN never appears in a panel: readers turn it into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def div(a, b) -> Column:
    """``a / b`` under the division rule (NULL for 0/0, +-Infinity for x/0)."""
    a, b = _c(a), _c(b)
    # atan2(-0.0, -1) is -pi and atan2(+0.0, -1) is +pi: the sign of a zero.
    zero_sign = F.when(F.atan2(b, F.lit(-1.0)) < 0, F.lit(-INF)).otherwise(F.lit(INF))
    return F.when(b != 0, F.try_divide(a, b)).when((b == 0) & (a != 0), a * zero_sign)


def finite(x) -> Column:
    """``x`` when it is a finite number, else NULL (drops +-Infinity and NaN)."""
    x = _c(x)
    return F.when(F.abs(x) < F.lit(INF), x)


def safe_log_ratio(num, den) -> Column:
    """``ln(num / den)``; NULL unless both are present and the ratio is positive.

    The ratio follows :func:`div`, so a zero denominator under a positive
    numerator gives ``+Infinity``.
    """
    ratio = div(num, den)
    return F.when(ratio > 0, F.log(ratio))
