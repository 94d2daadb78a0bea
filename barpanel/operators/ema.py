"""Exponential moving averages and MACD over each ticker's whole series.

An EMA is a recursion (each value depends on the previous one), which no
window aggregate expresses exactly. It runs as one ``mapInArrow`` pass over
data that is already clustered by ticker and sorted by date, carrying the
recursion state across Arrow batches. No ticker is ever gathered into one
group: memory is O(1) per ticker however long its history. Stretches without
gaps are computed in blocks, and all other columns pass through untouched.

The recursion, with ``a = 2 / (span + 1)``:

* before the first non-NULL price the average is NULL;
* at the first non-NULL price ``e = price``;
* afterwards, with ``b = (1 - a) ** (g + 1)`` where ``g`` counts the NULL
  prices since the previous non-NULL one, ``e = (b * e + a * price) / (b + a)``
  (so ``(1 - a) * e + a * price`` when there is no gap); a NULL price keeps
  ``e``. When ``e`` already equals the price it stays unchanged, which keeps a
  constant series exactly constant.

``macd = ema_fast - ema_slow``, ``macd_signal`` is the same EMA of ``macd``
and ``macd_hist = macd - macd_signal``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MACD_COLUMNS = ["ema_12", "ema_26", "macd", "macd_signal", "macd_hist"]


def _macd_batches(key: str, price: str, fast: int, slow: int, signal: int):
    """Build the ``mapInArrow`` function.

    Everything it uses is defined inside it, so it is shipped to the Python
    workers by value and they need not import this package.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        block = 64

        class Average:
            """One average's recursion, continued from batch to batch."""

            def __init__(self, span):
                self.alpha = 2.0 / (span + 1.0)
                # How a block's prices, as differences from the value before it, add up to its averages.
                age = np.subtract.outer(np.arange(block), np.arange(block))
                self.weights = np.where(age >= 0, self.alpha * (1.0 - self.alpha) ** np.maximum(age, 0), 0.0)
                self.restart()

            def restart(self):
                self.value, self.weight = np.nan, 1.0

            def step(self, x):
                if self.value != self.value:  # not started yet
                    self.value = x
                    return self.value
                self.weight *= 1.0 - self.alpha
                if x == x:
                    if self.value != x:
                        self.value = (self.weight * self.value + self.alpha * x) / (self.weight + self.alpha)
                    self.weight = 1.0
                return self.value

            def extend(self, prices):
                """Averages of the next prices: block by block, row by row only at the start and around gaps."""
                out = np.empty(len(prices))
                gaps = np.append(np.flatnonzero(~np.isfinite(prices)), len(prices))
                i = g = 0
                while i < len(prices):
                    while gaps[g] < i:
                        g += 1
                    stop = min(i + block, gaps[g])
                    if stop == i or self.weight != 1.0 or not np.isfinite(self.value):
                        out[i] = self.step(float(prices[i]))
                        i += 1
                        continue
                    n = stop - i
                    out[i:stop] = self.value + self.weights[:n, :n] @ (prices[i:stop] - self.value)
                    self.value = float(out[stop - 1])
                    i = stop
                return out

        averages = [Average(fast), Average(slow), Average(signal)]
        current, finished = None, set()
        for batch in batches:
            keys = batch.column(key)
            n = len(keys)
            if not n:
                continue
            prices = batch.column(price).to_numpy(zero_copy_only=False).astype("float64", copy=False)
            changes = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1
            out = np.empty((4, n))
            for start, stop in zip([0, *changes], [*changes, n], strict=True):
                ticker = keys[int(start)].as_py()
                if ticker != current:
                    if current is not None:
                        finished.add(current)
                    if ticker in finished:
                        raise ValueError(f"rows of {ticker!r} are not contiguous; cluster and sort by ticker first")
                    current = ticker
                    for average in averages:
                        average.restart()
                quick, late = (average.extend(prices[start:stop]) for average in averages[:2])
                out[:, start:stop] = quick, late, quick - late, averages[2].extend(quick - late)
            made = [pa.array(column, from_pandas=True) for column in (*out, out[2] - out[3])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *names])

    names = list(MACD_COLUMNS)
    return run


def with_macd(
    df: DataFrame,
    key: str = "ticker",
    order: str = "date",
    price: str = "close",
    clustered: bool = False,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
) -> DataFrame:
    """Append ``ema_12, ema_26, macd, macd_signal, macd_hist`` to a series.

    ``clustered=True`` states that ``df`` is already hash-partitioned by
    ``key`` (for example the output of a per-ticker window), which saves the
    exchange; the within-partition sort is then satisfied by the window's own
    sort and removed by the planner.
    """
    if not clustered:
        df = df.repartition(key)
    df = df.sortWithinPartitions(key, order)
    out_schema = T.StructType(df.schema.fields + [T.StructField(c, T.DoubleType()) for c in MACD_COLUMNS])
    return df.mapInArrow(_macd_batches(key, price, fast, slow, signal), out_schema)
