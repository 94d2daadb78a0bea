"""Dates at which a ticker's volatility changed lastingly.

A ticker's returns are divided into regimes so that the whole division costs
least: long stretches of like-sized returns are cheap, and every regime has a
price that grows with the length of the history. The best division of each
prefix extends the best division of a shorter one, and sums of absolute returns
give the cost of any stretch at once.

A ticker has at most one return a day, so its history is bounded by the
calendar; tickers are independent and spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barpanel.functions import finite, pct_change

LEAST_RETURNS = 21
LEAST_VOLATILITY = 1e-4
REGIME_PRICE = 3.0


def best_division(sizes: np.ndarray, least: int = LEAST_RETURNS) -> list[int]:
    """Where each regime starts in a history of absolute returns, plus its end."""
    m = len(sizes)
    if m < 2 * least:
        return [0, m]
    sums = np.concatenate([[0.0], np.cumsum(sizes)])
    price = REGIME_PRICE * np.log(m)
    cost, regimes, start = np.full(m + 1, np.inf), np.zeros(m + 1, np.int64), np.zeros(m + 1, np.int64)
    cost[0] = 0.0
    places = np.arange(m + 1)
    for end in range(least, m + 1):
        n = end - places[: end - least + 1]
        total = cost[: len(n)] + 2 * n * np.log(np.maximum((sums[end] - sums[: len(n)]) / n, LEAST_VOLATILITY))
        lowest = total.min()
        ties = np.flatnonzero(total <= lowest + 1e-9 * max(1.0, abs(lowest)))
        at = ties[np.argmin(regimes[ties])]
        cost[end], regimes[end], start[end] = total[at] + price, regimes[at] + 1, at
    bounds = [m]
    while bounds[-1]:
        bounds.append(int(start[bounds[-1]]))
    return bounds[::-1]


def _divided(histories: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for history in histories:
        yield history.map(lambda sizes: best_division(np.asarray(sizes, float)))


def volatility_regimes(series: DataFrame) -> DataFrame:
    """One row per ticker and regime: its dates, number of returns and mean absolute return."""
    returns = series.select("ticker", "date", F.abs(finite(pct_change("close", 1))).alias("size")).where("size IS NOT NULL")
    rows = F.sort_array(F.collect_list(F.struct("date", "size"))).alias("rows")
    divided = returns.groupBy("ticker").agg(rows).withColumn("bounds", F.pandas_udf(_divided, T.ArrayType(T.IntegerType()))("rows.size"))
    cut = divided.select(
        "ticker",
        F.posexplode(
            F.expr("transform(sequence(1, size(bounds) - 1), i -> slice(rows, bounds[i - 1] + 1, bounds[i] - bounds[i - 1]))")
        ).alias("place", "part"),
    )
    total = F.aggregate("part.size", F.lit(0.0), lambda a, v: a + v)
    return cut.select(
        "ticker",
        (F.col("place") + 1).alias("regime"),
        F.element_at("part", 1)["date"].alias("start_date"),
        F.element_at("part", -1)["date"].alias("end_date"),
        F.size("part").cast("bigint").alias("returns"),
        (total / F.size("part")).alias("mean_abs_return"),
    )
