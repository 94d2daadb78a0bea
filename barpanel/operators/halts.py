"""Spells in which a ticker did not trade although the market did.

The market's own calendar tells halts from holidays: a weekday counts as a
market day if at least half of the tickers listed around it have a bar. Market
days are numbered, and a halt is a gap between the numbers of two days on which
a ticker traded, so no row is made for a day without a bar.

The calendar has one row a date, at most a few tens of thousands in a century.
It is the only table that one task sees as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barpanel.functions import div
from barpanel.operators.series import KEY_PRIORITY


def market_calendar(days: DataFrame) -> DataFrame:
    """One row per date of ``days`` (distinct ticker and date pairs).

    ``market`` tells market days, and ``number`` counts them up to the date.
    """
    spans = days.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    present = days.groupBy("date").agg(F.count(F.lit(1)).alias("present"))
    begun = spans.groupBy(F.col("first").alias("date")).agg(F.count(F.lit(1)).alias("begun"))
    ended = spans.groupBy(F.col("last").alias("date")).agg(F.count(F.lit(1)).alias("ended"))
    dates = present.join(begun, "date", "left").join(ended, "date", "left").fillna(0)
    by_date = Window.orderBy("date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    listed = F.sum("begun").over(by_date) - F.coalesce(F.sum("ended").over(before), F.lit(0))
    counted = dates.withColumn("market", (F.weekday("date") < 5) & (F.col("present") * 2 >= listed))
    return counted.select("date", "market", F.count_if("market").over(by_date).alias("number"))


def trading_halts(bars: DataFrame) -> DataFrame:
    """Each unbroken run of market days without a trade, between a ticker's first and last bar.

    A day with bars counts as halted if all of them have a volume of 0.
    ``missing_days`` are the run's days without any bar; ``return_across`` is the
    return from the last close before the run to the first one after it.
    """
    best = F.max(F.struct(*KEY_PRIORITY))
    days = bars.groupBy("ticker", "date").agg(
        best["close"].alias("close"), F.bool_or(~F.col("volume").eqNullSafe(F.lit(0.0))).alias("traded")
    )
    calendar = market_calendar(days.select("ticker", "date"))
    on_market = days.join(calendar, "date").where("market").select("ticker", "number", "traded", "close")

    # A trade is assumed on the market days just outside the listed span, to close runs at its ends.
    ends = days.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    first = ends.join(calendar, F.col("first") == F.col("date")).select(
        "ticker", (F.col("number") - F.col("market").cast("int")).alias("number")
    )
    last = ends.join(calendar, F.col("last") == F.col("date")).select("ticker", (F.col("number") + 1).alias("number"))
    outside = first.unionByName(last).withColumn("traded", F.lit(True))
    order = Window.partitionBy("ticker").orderBy("number")
    numbered = on_market.unionByName(outside, allowMissingColumns=True).withColumn("place", F.row_number().over(order))
    trades = numbered.where("traded").withColumn("before", F.lag(F.struct("number", "place", "close")).over(order))
    length = F.col("number") - F.col("before.number") - 1
    return _dated(trades.where(length > 0), calendar).select(
        "ticker",
        "start_date",
        "end_date",
        length.alias("market_days"),
        (length - (F.col("place") - F.col("before.place") - 1)).alias("missing_days"),
        (div("close", "before.close") - 1).alias("return_across"),
    )


def _dated(runs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the first and last day of each run, by the numbers of its market days."""
    market = calendar.where("market")
    first = market.select((F.col("number") - 1).alias("_before"), F.col("date").alias("start_date"))
    last = market.select((F.col("number") + 1).alias("_after"), F.col("date").alias("end_date"))
    return runs.join(first, F.col("before.number") == F.col("_before")).join(last, F.col("number") == F.col("_after"))
