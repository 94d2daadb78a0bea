"""Stride-one windows inside each ticker's calendar years.

Channels, for universe tickers with at least ``size`` series rows, computed
across year boundaries:

* ``log_return``: the simple return ``close / previous close - 1`` (the name
  is historical; it is not a logarithm);
* ``volume_delta``: volume minus its trailing 21-row mean;
* ``price_norm``: close over the mean of the ticker's non-NULL closes.

Inside each (ticker, year) of ``h`` rows, windows of ``size`` rows start at
rows 1 to ``h - size`` (the last possible start is omitted, a long-standing
convention kept for compatibility) and must be free of NULL channels. A year
with fewer than ``size`` rows instead gives one short "remainder" matrix of its
NULL-free rows; a year of exactly ``size`` rows gives nothing.

A year is gathered once into a date-ordered array (at most 366 rows after the
series reduction) and windows are sliced out of it; a remainder holds fewer
than ``size`` rows. Every matrix is bounded by the parameter and every group
by the calendar, and the (ticker, year) grouping reuses the by-ticker
exchange of the channel windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barpanel.functions import div, pct_change, rolling_mean, whole_series

CHANNELS = ["log_return", "volume_delta", "price_norm"]
DEFAULT_SIZE = 252
MATRIX_COLUMNS = ["ticker", "year", "kind", "start_date", "x"]


def window_features(series: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Per-row channels and calendar year for tickers with at least ``size`` rows."""
    wt = whole_series()
    return (
        series.withColumn("_n", F.count(F.lit(1)).over(wt))
        .withColumn("_mean_close", F.avg("close").over(wt))
        .where(F.col("_n") >= size)
        .select(
            "ticker",
            "date",
            F.year("date").alias("year"),
            pct_change("close", 1).alias("log_return"),
            (F.col("volume") - rolling_mean("volume", 21)).alias("volume_delta"),
            div(F.col("close"), F.col("_mean_close")).alias("price_norm"),
        )
    )


def _has_null() -> F.Column:
    cond = F.lit(False)
    for c in CHANNELS:
        cond = cond | F.col(c).isNull() | F.isnan(F.col(c))
    return cond


def ticker_year_coverage(channels: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Rows per (ticker, year), banded against ``size``, with the windows a year could give."""
    rows = channels.groupBy("ticker", "year").agg(F.count(F.lit(1)).alias("rows"))
    return rows.select(
        "ticker",
        "year",
        "rows",
        F.when(F.col("rows") < size, "below").when(F.col("rows") == size, "at").otherwise("above").alias("band"),
        F.when(F.col("rows") > size, F.col("rows") - size).otherwise(0).cast("bigint").alias("windows"),
    )


def sliding_windows(
    channels: DataFrame, size: int = DEFAULT_SIZE, include_last: bool = False, by_year: bool = True
) -> DataFrame:
    """NULL-free stride-one windows of ``size`` rows inside each (ticker, year).

    By default the last possible window of a year is omitted, as the
    long-standing convention does. ``include_last=True`` keeps it (a year of
    ``h`` rows then gives ``h - size + 1`` windows); ``by_year=False`` slides
    over each ticker's whole series instead of within calendar years (the
    ``year`` column is then the year of the window's first row).

    Each group's rows are gathered once, in date order (a year holds at most
    366 rows), and only the valid starts are sliced out of that array: the
    work is proportional to the windows produced, not to ``size`` times every
    row. The grouping reuses the by-ticker exchange of the channel windows.
    """
    keys = ["ticker", "year"] if by_year else ["ticker"]
    row = F.struct(
        F.col("date"), F.array(*[F.col(c) for c in CHANNELS]).alias("v"), _has_null().alias("bad")
    )
    groups = channels.groupBy(*keys).agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    starts_n = F.size("_rows") - size + (1 if include_last else 0)
    starts = F.when(starts_n >= 1, F.sequence(F.lit(1), starts_n)).otherwise(F.array().cast("array<int>"))
    exploded = groups.select(*keys, "_rows", F.explode(starts).alias("_i"))
    window_rows = F.slice("_rows", F.col("_i"), size)
    first = F.element_at("_rows", F.col("_i"))
    return exploded.where(~F.exists(window_rows, lambda r: r["bad"])).select(
        "ticker",
        (F.col("year") if by_year else F.year(first["date"])).alias("year"),
        F.lit("window").alias("kind"),
        first["date"].alias("start_date"),
        F.transform(window_rows, lambda r: r["v"]).cast("array<array<double>>").alias("x"),
    )


def year_remainder(channels: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """One matrix of the NULL-free rows of each (ticker, year) with fewer than ``size`` rows."""
    counted = channels.withColumn("_h", F.count(F.lit(1)).over(Window.partitionBy("ticker", "year")))
    short = counted.where((F.col("_h") < size) & ~_has_null())
    row = F.struct(F.col("date"), F.array(*[F.col(c) for c in CHANNELS]).alias("v"))
    grouped = short.groupBy("ticker", "year").agg(
        F.sort_array(F.collect_list(row)).alias("_rows"), F.min("date").alias("start_date")
    )
    return grouped.select(
        "ticker",
        "year",
        F.lit("remainder").alias("kind"),
        "start_date",
        F.transform("_rows", lambda r: r["v"]).cast("array<array<double>>").alias("x"),
    )


def yearly_windows(channels: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Windows and year remainders together."""
    return sliding_windows(channels, size).unionByName(year_remainder(channels, size))


def write_yearly_windows(windows: DataFrame, path: str, overwrite: bool = False) -> None:
    """Store windows and remainders partitioned by kind and year, sorted by ticker.

    Tasks take ranges of that order, so there are fewer files than tasks and folders together.
    """
    order = ["kind", "year", "ticker", "start_date"]
    ordered = windows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.write.mode("overwrite" if overwrite else "errorifexists").partitionBy("kind", "year").parquet(path)
