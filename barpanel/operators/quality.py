"""Data-quality views of the base bars: summary, per-ticker profile, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barpanel.config import checkpoint_root
from barpanel.operators.universe import weekday
from barpanel.sources.tables import BAR_COLUMNS

REQUIRED_VALUES = ["open", "high", "low", "close", "volume", "closeadj"]
PRICES = ["open", "high", "low", "close"]


def bars_summary(bars: DataFrame) -> DataFrame:
    """Rows, exact distinct tickers and date range (the last date is the high-water mark)."""
    return bars.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ticker").alias("tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def ticker_history_profile(bars: DataFrame) -> DataFrame:
    """Per ticker: span, rows, distinct dates, repeats, conflicting keys, weekends, nulls, halts, gaps.

    Three aggregation levels, each with a map-side partial step: distinct
    rows (exact copies collapse), then one row per (ticker, date) (versions of
    a key collapse), then one row per ticker. Only the last level is
    clustered by ticker, and by then a ticker holds at most one row per date,
    however many copies or versions the input had.
    """
    distinct_rows = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flat = (
        (F.col("open") == F.col("high")) & (F.col("high") == F.col("low")) & (F.col("low") == F.col("close"))
    )
    per_date = (
        distinct_rows.groupBy("ticker", "date")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sum(F.when(_any_null(REQUIRED_VALUES), F.col("copies")).otherwise(0)).alias("null_rows"),
            F.sum(F.when(F.col("volume") == 0, F.col("copies")).otherwise(0)).alias("zero_volume_rows"),
            F.sum(F.when(F.coalesce(flat, F.lit(False)), F.col("copies")).otherwise(0)).alias("flat_rows"),
        )
    )
    gap = F.datediff(F.col("date"), F.lag("date").over(Window.partitionBy("ticker").orderBy("date")))
    return (
        per_date.withColumn("gap", gap)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_dates"),
            (F.sum("rows") - F.sum("versions")).cast("bigint").alias("repeated_rows"),
            F.count_if(F.col("versions") >= 2).alias("conflicting_dates"),
            F.count_if(~weekday(F.col("date"))).alias("weekend_dates"),
            F.sum("null_rows").cast("bigint").alias("null_rows"),
            F.sum("zero_volume_rows").cast("bigint").alias("zero_volume_rows"),
            F.sum("flat_rows").cast("bigint").alias("flat_rows"),
            F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap_days"),
        )
    )


def quarantine_reasons(bars: DataFrame) -> DataFrame:
    """Distinct bars with ``reason``: the first sanity rule each breaks, NULL if valid.

    Rules, in order: ``null_field`` (a price, volume or closeadj is NULL),
    ``non_positive`` (a price or closeadj <= 0, or volume < 0), ``bad_range``
    (high below open or close, or low above them), ``weekend`` (Saturday or
    Sunday) and ``conflicting_key`` (another distinct row has the same ticker
    and date).
    """
    rows = bars.select(*BAR_COLUMNS).distinct()
    # Versions per key from a partial aggregate joined back on the key: a hot
    # key is counted map-side and its join partition can be split by AQE.
    counts = rows.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("_versions")).alias("k")
    same_key = F.col("r.ticker").eqNullSafe(F.col("k.ticker")) & F.col("r.date").eqNullSafe(F.col("k.date"))
    rows = rows.alias("r").join(counts, same_key).select("r.*", "k._versions")
    versions = F.col("_versions")
    non_positive = F.lit(False)
    for c in PRICES + ["closeadj"]:
        non_positive = non_positive | (F.col(c) <= 0)
    non_positive = non_positive | (F.col("volume") < 0)
    h, lo, o, c = F.col("high"), F.col("low"), F.col("open"), F.col("close")
    bad_range = (h < o) | (h < c) | (lo > o) | (lo > c)
    reason = (
        F.when(_any_null(REQUIRED_VALUES), F.lit("null_field"))
        .when(non_positive, F.lit("non_positive"))
        .when(bad_range, F.lit("bad_range"))
        .when(~weekday(F.col("date")), F.lit("weekend"))
        .when(versions > 1, F.lit("conflicting_key"))
    )
    return rows.withColumn("reason", reason).select(*BAR_COLUMNS, "reason")


def split_quarantine(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` from :func:`quarantine_reasons`."""
    tagged = quarantine_reasons(bars)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def write_quarantine(bars: DataFrame, clean_path: str, quarantine_path: str, overwrite: bool = False) -> None:
    """Write clean rows and quarantined rows (with their reason) to separate Parquet tables."""
    checkpoint_root(bars.sparkSession)
    mode = "overwrite" if overwrite else "errorifexists"
    tagged = quarantine_reasons(bars).checkpoint()
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(clean_path)
    tagged.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
