"""The tickers whose daily returns move most like each ticker's.

Tickers are dealt into blocks, and every pair of blocks is one unit of work: all
correlations between its tickers follow from a few matrix products over the
days both have a return. Each unit keeps only the best peers of its tickers, so
what leaves it grows with the tickers, not with their pairs. A block's size is a
parameter, which bounds the memory of a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barpanel.functions import finite, pct_change

BLOCK_TICKERS = 400
LEAST_DAYS = 252
PEERS = 10
FOUND = "ticker string, peer string, common_days bigint, correlation double"


def correlations(a: np.ndarray, b: np.ndarray, least_days: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlations of the rows of two matrices; NaN marks a missing return.

    A correlation is NaN if there are fewer common days than ``least_days``, or
    if either side has a single value on them.
    """
    has_a, has_b = (~np.isnan(m) * 1.0 for m in (a, b))
    zero_a, zero_b = np.nan_to_num(a), np.nan_to_num(b)
    n = has_a @ has_b.T
    sum_a, sum_b = zero_a @ has_b.T, has_a @ zero_b.T
    with np.errstate(invalid="ignore", divide="ignore"):
        square_a, square_b = (zero_a**2) @ has_b.T, has_a @ (zero_b**2).T
        var_a, var_b = square_a - sum_a**2 / n, square_b - sum_b**2 / n
        found = (zero_a @ zero_b.T - sum_a * sum_b / n) / np.sqrt(var_a * var_b)
        # Rounding hides small variances behind large squares: take such pairs one by one.
        unsure = (var_a <= 1e-6 * square_a) | (var_b <= 1e-6 * square_b)
    found[n < least_days] = np.nan
    for i, j in zip(*np.nonzero(unsure & (n >= least_days)), strict=True):
        both = ~np.isnan(a[i]) & ~np.isnan(b[j])
        x, y = a[i, both], b[j, both]
        found[i, j] = np.nan
        if np.ptp(x) > 0 and np.ptp(y) > 0:
            x, y = x - x.mean(), y - y.mean()
            found[i, j] = (x / np.linalg.norm(x)) @ (y / np.linalg.norm(y))
    return n, np.clip(found, -1, 1)


def comoving_tickers(
    series: DataFrame, peers: int = PEERS, least_days: int = LEAST_DAYS, block_tickers: int = BLOCK_TICKERS
) -> DataFrame:
    """Each ticker's ``peers`` best correlated tickers, among those with ``least_days`` common return dates.

    Equal correlations, to nine decimals, rank by ticker.
    """
    returns = series.select("ticker", "date", finite(pct_change("close", 1)).alias("ret")).where("ret IS NOT NULL")
    histories = returns.groupBy("ticker").agg(
        F.collect_list(F.date_diff("date", F.lit("1970-01-01"))).alias("days"), F.collect_list("ret").alias("returns")
    ).where(F.size("days") >= least_days)
    blocks = -(-histories.count() // block_tickers) or 1
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))
    )
    units = histories.select("ticker", "days", "returns", own.alias("own"), F.explode(pairs).alias("unit")).select("*", "unit.*")

    def best(unit: pd.DataFrame) -> pd.DataFrame:
        days = np.unique(np.concatenate(unit["days"].to_list()))
        matrix = np.full((len(unit), len(days)), np.nan)
        for i, (d, r) in enumerate(zip(unit["days"], unit["returns"], strict=True)):
            matrix[i, np.searchsorted(days, d)] = r
        names, first = unit["ticker"].to_numpy(), (unit["own"] == unit["a"]).to_numpy()
        same = bool((unit["a"] == unit["b"]).all())
        rows, columns = np.flatnonzero(first), np.flatnonzero(first if same else ~first)
        n, r = correlations(matrix[rows], matrix[columns], least_days)
        if same:  # each pair once, so that both directions agree to the last digit
            upper = np.triu_indices(len(rows), 1)
            r.T[upper] = r[upper]
            np.fill_diagonal(r, np.nan)
        found = _top(names[rows], names[columns], n, r, peers)
        return pd.concat([found] if same else [found, _top(names[columns], names[rows], n.T, r.T, peers)])

    candidates = units.groupBy("a", "b").applyInPandas(best, FOUND)
    order = Window.partitionBy("ticker").orderBy(F.round("correlation", 9).desc(), "peer")
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= peers)
        .select("ticker", "peer", "rank", "common_days", "correlation")
    )


def _top(tickers: np.ndarray, peers: np.ndarray, n: np.ndarray, r: np.ndarray, count: int) -> pd.DataFrame:
    """The best ``count`` peers of each ticker; ``r`` is NaN for pairs that don't count."""
    by_name = np.argsort([p.encode() for p in peers], kind="stable")
    rounded = np.where(np.isnan(r), np.inf, -np.round(r, 9))[:, by_name]
    best = by_name[np.argsort(rounded, axis=1, kind="stable")[:, :count]]
    row = np.repeat(np.arange(len(tickers)), best.shape[1])
    column = best.ravel()
    good = ~np.isnan(r[row, column])
    row, column = row[good], column[good]
    return pd.DataFrame(
        {
            "ticker": tickers[row],
            "peer": peers[column],
            "common_days": n[row, column].astype(np.int64),
            "correlation": r[row, column],
        }
    )
