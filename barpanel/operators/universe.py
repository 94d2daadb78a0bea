"""Universe selection: listed common stocks with enough volume and history.

The universe is the set of master tickers that are common stock, still
listed, whose latest one-month average daily volume reaches a threshold, and
that traded on enough distinct weekdays since a start date. Listing status
and volume are today's values applied to all history (survivorship bias, kept
deliberately and documented). Market capitalisation is never tested.

Tickers always match exactly: case and blanks count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Lower-cased delisting flags that mean "still listed"; a NULL flag also counts.
LISTED_FLAGS = ["false", "0", "n", "no"]
COMMON_STOCK = "common stock"
DEFAULT_MIN_VOLUME = 1_000_000.0
DEFAULT_MIN_DAYS = 252
DEFAULT_START = dt.date(1998, 1, 1)


def is_common_stock(category: Column) -> Column:
    """Category contains "common stock" in any case; a NULL category fails."""
    return F.coalesce(F.lower(category).contains(COMMON_STOCK), F.lit(False))


def is_still_listed(flag: Column) -> Column:
    """Lower-cased delisting flag is false, 0, n or no; NULL counts as listed; blanks are kept."""
    return F.coalesce(F.lower(flag.cast("string")), F.lit("false")).isin(*LISTED_FLAGS)


def listed_common_stocks(master: DataFrame) -> DataFrame:
    """Master rows that are listed common stock, with their multiplicity."""
    return master.where(is_common_stock(F.col("category")) & is_still_listed(F.col("isdelisted"))).select(
        "ticker", "table_name", "permaticker", "category", "isdelisted"
    )


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Each ticker's rows on its own greatest non-NULL date; ties and repeats kept.

    The greatest dates are merged before the shuffle and joined back, so a
    ticker with millions of rows on its last day is spread over tasks.
    """
    newest = metrics.groupBy("ticker").agg(F.max("date").alias("date"))
    return metrics.join(newest, ["ticker", "date"], "left_semi")


def candidate_tickers(master: DataFrame, metrics: DataFrame, min_volume: float = DEFAULT_MIN_VOLUME) -> DataFrame:
    """Distinct listed common stocks whose latest ``volumeavg1m`` reaches ``min_volume``.

    A NULL volume fails; tickers without metrics or without a master row never
    qualify.
    """
    listed = listed_common_stocks(master).select("ticker")
    liquid = latest_metrics(metrics.select("ticker", "date", "volumeavg1m")).where(
        F.col("volumeavg1m") >= F.lit(float(min_volume))
    )
    return liquid.join(listed, "ticker", "left_semi").select("ticker").distinct()


def weekday(date: Column) -> Column:
    """True for Monday to Friday (no holiday calendar)."""
    return ~F.dayofweek(date).isin(1, 7)


def trading_day_coverage(bars: DataFrame, start=DEFAULT_START, min_days: int = DEFAULT_MIN_DAYS) -> DataFrame:
    """Tickers with at least ``min_days`` distinct weekday dates on or after ``start``.

    Distinct (ticker, date) pairs are formed first, with copies collapsed
    map-side, then counted per ticker with a partial aggregate: no stage
    ever holds a ticker's whole history.
    """
    days = (
        bars.select("ticker", "date")
        .where((F.col("date") >= F.lit(start)) & weekday(F.col("date")))
        .distinct()
    )
    return (
        days.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("weekdays"))
        .where(F.col("weekdays") >= min_days)
    )


def select_universe(
    master: DataFrame,
    metrics: DataFrame,
    bars: DataFrame,
    min_volume: float = DEFAULT_MIN_VOLUME,
    min_days: int = DEFAULT_MIN_DAYS,
    start=DEFAULT_START,
) -> DataFrame:
    """The study universe: candidates that also pass the weekday-history test."""
    candidates = candidate_tickers(master, metrics, min_volume)
    coverage = trading_day_coverage(bars, start, min_days).select("ticker")
    return candidates.join(coverage, "ticker", "left_semi")


def _spread_over_months(states: DataFrame, last_month: Column) -> DataFrame:
    """Repeat each ticker's state at every month's end from ``month_end`` until its next state."""
    following = F.lead("month_end").over(Window.partitionBy("ticker").orderBy("month_end"))
    until = F.last_day(F.coalesce(F.add_months(following, -1), last_month))
    months = F.expr(
        "CASE WHEN _until >= month_end THEN sequence(trunc(month_end, 'month'), trunc(_until, 'month'), INTERVAL 1 MONTH) END"
    )
    return states.withColumn("_until", until).withColumn("_month", F.explode(months)).select(
        "ticker", F.last_day("_month").alias("month_end"), *[c for c in states.columns if c not in ("ticker", "month_end")]
    )


def universe_history(
    listings: DataFrame,
    metrics: DataFrame,
    bars: DataFrame,
    min_volume: float = DEFAULT_MIN_VOLUME,
    min_days: int = DEFAULT_MIN_DAYS,
    start=DEFAULT_START,
) -> DataFrame:
    """The universe at each month's end (``month_end, ticker``), from what was known by then.

    A ticker belongs to a month when its newest listing record says listed
    common stock, its newest metric snapshot reaches ``min_volume``, and it has
    traded on ``min_days`` weekdays since ``start``. Records and snapshots count
    from the day they became known, so a ticker delisted later stays in its
    earlier months. Months are those with a bar on or after ``start``.

    Each history is first reduced to one state per ticker and month, so the
    later steps hold as many rows as tickers times months.
    """
    traded = bars.where(F.col("date") >= F.lit(start)).select(
        "ticker", "date", F.last_day("date").alias("month_end")
    )
    months = traded.select("month_end").distinct()
    last_month = months.agg(F.max("month_end")).first()[0]
    last = F.lit(last_month).cast("date")

    passes = is_common_stock(F.col("category")) & is_still_listed(F.col("isdelisted"))
    listing = listings.groupBy("ticker", F.last_day("known_on").alias("month_end")).agg(
        F.max(F.struct("known_on", passes.alias("listed"))).alias("_newest")
    )
    listed = _spread_over_months(listing, last).where("_newest.listed").select("month_end", "ticker")

    # The newest snapshot among all those known by a month's end: a running maximum by date, then volume.
    known = F.last_day(F.greatest("date", "lastupdated"))
    snapshot = metrics.where(F.col("date").isNotNull() & F.col("lastupdated").isNotNull()).groupBy(
        "ticker", known.alias("month_end")
    ).agg(F.max(F.struct("date", "volumeavg1m")).alias("_newest"))
    so_far = Window.partitionBy("ticker").orderBy("month_end")
    volume = snapshot.withColumn("_newest", F.max("_newest").over(so_far))
    liquid = _spread_over_months(volume, last).where(F.col("_newest.volumeavg1m") >= F.lit(float(min_volume)))

    days = traded.where(weekday(F.col("date"))).distinct().groupBy("ticker", "month_end").agg(F.count("date").alias("_days"))
    seasoned = (
        days.withColumn("_days", F.sum("_days").over(so_far))
        .where(F.col("_days") >= min_days)
        .groupBy("ticker")
        .agg(F.min("month_end").alias("_since"))
    )
    return (
        listed.join(liquid.select("month_end", "ticker"), ["month_end", "ticker"], "left_semi")
        .join(seasoned, "ticker")
        .where(F.col("month_end") >= F.col("_since"))
        .join(months, "month_end", "left_semi")
        .select("month_end", "ticker")
    )


def filtered_bars(bars: DataFrame, universe: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Bars of the listed tickers from ``start`` on, with their multiplicity.

    The date filter reaches the Parquet scan; the ticker list is a semi-join,
    so a ticker listed twice does not repeat rows.
    """
    tickers = universe.select("ticker").where(F.col("ticker").isNotNull())
    return bars.where(F.col("date") >= F.lit(start)).join(tickers, "ticker", "left_semi")


def metrics_staleness(master: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per master ticker: latest metric date, lag behind the newest metric date, latest volume."""
    newest = metrics.agg(F.max("date")).first()[0]
    latest = (
        latest_metrics(metrics.select("ticker", "date", "volumeavg1m"))
        .groupBy("ticker")
        .agg(
            F.max("date").alias("latest_date"),
            F.count(F.lit(1)).alias("latest_rows"),
            F.max("volumeavg1m").alias("latest_volume"),
        )
    )
    tickers = master.select("ticker").distinct()
    return tickers.join(latest, "ticker", "left").select(
        "ticker",
        "latest_date",
        F.datediff(F.lit(newest).cast("date"), F.col("latest_date")).alias("lag_days"),
        F.coalesce(F.col("latest_rows"), F.lit(0)).cast("bigint").alias("latest_rows"),
        "latest_volume",
    )


def universe_coverage_check(universe: DataFrame, bars: DataFrame, master: DataFrame) -> DataFrame:
    """Per distinct list entry: times listed, bar rows, last bar date, presence in the master."""
    listed = universe.groupBy("ticker").agg(F.count(F.lit(1)).alias("listed_times"))
    entries = listed.select("ticker")
    bar_stats = (
        bars.select("ticker", "date")
        .join(entries, "ticker", "left_semi")
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("bar_rows"), F.max("date").alias("last_bar_date"))
    )
    in_master = (
        master.select("ticker").join(entries, "ticker", "left_semi").distinct()
        .withColumn("in_master", F.lit(True))
    )
    return (
        listed.join(bar_stats, "ticker", "left")
        .join(in_master, "ticker", "left")
        .select(
            "ticker",
            F.col("listed_times").cast("bigint").alias("listed_times"),
            F.coalesce(F.col("bar_rows"), F.lit(0)).cast("bigint").alias("bar_rows"),
            "last_bar_date",
            F.coalesce(F.col("in_master"), F.lit(False)).alias("in_master"),
        )
    )
