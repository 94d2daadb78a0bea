"""The earlier price histories that look most like each ticker's newest one.

Every ticker's newest ``size`` rows are compared with all full frames that end
before them. Newest histories and frames are dealt into blocks, and each pair of
blocks is one unit of work: a matrix product gives all its correlations, and
only the best frames of each history leave it. The product is made for a few histories
at a time. So a task's memory is set by the block sizes, and what is shuffled afterwards grows with the tickers. No match is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barpanel.functions import finite

SIZE = 252
MATCHES = 5
BLOCK_HISTORIES = 1000
BLOCK_FRAMES = 10_000
# Histories whose correlations with a block of frames are held at a time.
STRIP = 50
FOUND = (
    "ticker string, start_date date, end_date date, match_ticker string, match_start date, match_end date,"
    "similarity double, next_return double"
)


def _shapes(values: pd.Series) -> np.ndarray:
    """One row per history, centred and scaled to length one, so that products of rows are correlations."""
    rows = np.stack(values.to_list())
    rows = rows - rows.mean(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def best_matches(unit: pd.DataFrame, matches: int) -> pd.DataFrame:
    """The ``matches`` most similar earlier frames of each newest history in one unit of work."""
    unit = unit.sort_values(["ticker", "start_date"])
    newest, frames = unit[unit["newest"]].reset_index(drop=True), unit[~unit["newest"]].reset_index(drop=True)
    columns = [c.split()[0] for c in FOUND.split(",")]
    if newest.empty or frames.empty:
        return pd.DataFrame(columns=columns)
    shapes, others = _shapes(newest["values"]), _shapes(frames["values"]).T
    starts, ends = newest["start_date"].to_numpy(), frames["end_date"].to_numpy()
    found = []
    for i in range(0, len(newest), STRIP):
        r = np.clip(shapes[i : i + STRIP] @ others, -1, 1)
        earlier = ends[None, :] < starts[i : i + STRIP, None]
        order = np.argsort(np.where(earlier, -np.round(r, 9), np.inf), axis=1, kind="stable")[:, :matches]
        row, column = np.repeat(np.arange(len(r)), order.shape[1]), order.ravel()
        row, column = row[earlier[row, column]], column[earlier[row, column]]
        found.append((row + i, column, r[row, column]))
    row, column, similarity = (np.concatenate(c) for c in zip(*found, strict=True))
    left = newest.loc[row, ["ticker", "start_date", "end_date"]].reset_index(drop=True)
    right = frames.loc[column, ["ticker", "start_date", "end_date", "next_return"]].reset_index(drop=True)
    right.columns = ["match_ticker", "match_start", "match_end", "next_return"]
    return pd.concat([left, right], axis=1).assign(similarity=similarity)[columns]


def similar_histories(
    series: DataFrame,
    size: int = SIZE,
    matches: int = MATCHES,
    block_histories: int = BLOCK_HISTORIES,
    block_frames: int = BLOCK_FRAMES,
) -> DataFrame:
    """Each ticker's newest ``size`` rows with the ``matches`` most similar earlier frames of any ticker.

    Rows without a positive, finite ``closeadj`` are left out first. Frames are
    consecutive blocks of ``size`` rows from a ticker's oldest row. The
    similarity is the correlation of the logarithms of ``closeadj``, row by row;
    a constant history has none. Equal similarities, to nine decimals, rank by
    ticker and date. ``next_return`` is the log return over the row after the
    frame, NULL if there is none.
    """
    prices = series.select("ticker", "date", finite("closeadj").alias("price")).where("price > 0")
    lengths = prices.groupBy("ticker").count().where(F.col("count") >= size)
    tickers, frames = lengths.agg(F.count("count"), F.coalesce(F.sum(F.floor(F.col("count") / size)), F.lit(0))).first()
    history_blocks, frame_blocks = -(-tickers // block_histories) or 1, -(-frames // block_frames) or 1

    # A ticker has at most one row per calendar date, which bounds its array.
    rows = prices.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("date", "price"))).alias("h"))
    rows = rows.where(F.size("h") >= size)

    def piece(first: Column, newest: bool) -> Column:
        part = F.slice("h", first + 1, size)
        after = F.get("h", first + size)["price"]
        return F.struct(
            F.lit(newest).alias("newest"),
            F.get(part, F.lit(0))["date"].alias("start_date"),
            F.get(part, F.lit(size - 1))["date"].alias("end_date"),
            part["price"].alias("prices"),
            F.log(after / F.get("h", first + size - 1)["price"]).alias("next_return"),
        )

    starts = F.sequence(F.lit(0), F.floor(F.size("h") / size).cast("int") - 1)
    pieces = F.concat(F.array(piece(F.size("h") - size, True)), F.transform(starts, lambda i: piece(i * size, False)))
    histories = rows.select("ticker", F.inline(pieces)).where(F.array_min("prices") < F.array_max("prices"))

    def deal(blocks: int) -> Column:
        return F.pmod(F.xxhash64("ticker", "start_date"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.sequence(F.lit(0), F.lit(blocks - 1))

    values = F.transform("prices", lambda p: F.log(p)).alias("values")
    units = (
        histories.select("*", values)
        .drop("prices")
        .withColumn("a", F.explode(F.when(F.col("newest"), F.array(deal(history_blocks))).otherwise(every(history_blocks))))
        .withColumn("b", F.explode(F.when(F.col("newest"), every(frame_blocks)).otherwise(F.array(deal(frame_blocks)))))
    )
    found = units.groupBy("a", "b").applyInPandas(lambda unit: best_matches(unit, matches), FOUND)
    order = Window.partitionBy("ticker").orderBy(F.round("similarity", 9).desc(), "match_ticker", "match_start")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= matches).drop("place")
