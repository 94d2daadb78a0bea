"""Universe and data-quality jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barpanel.operators import quality as qa
from barpanel.operators import universe as uv
from barpanel.sources.tables import (
    BAR_COLUMNS,
    read_bars,
    read_listings,
    read_master,
    read_metrics,
    read_universe_list,
)


def latest_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's metric rows on its own latest date, ties kept."""
    return uv.latest_metrics(read_metrics(spark, root))


def listed_common_stocks_job(spark: SparkSession, root: str) -> DataFrame:
    """Master rows that are listed common stock."""
    return uv.listed_common_stocks(read_master(spark, root))


def candidate_tickers_job(spark: SparkSession, root: str, min_volume: float = uv.DEFAULT_MIN_VOLUME) -> DataFrame:
    """Listed common stocks whose latest one-month volume reaches ``min_volume``."""
    return uv.candidate_tickers(read_master(spark, root), read_metrics(spark, root), min_volume)


def trading_day_coverage_job(
    spark: SparkSession, root: str, start=uv.DEFAULT_START, min_days: int = uv.DEFAULT_MIN_DAYS
) -> DataFrame:
    """Tickers with enough distinct weekday dates since ``start``."""
    return uv.trading_day_coverage(read_bars(spark, root, ["ticker", "date"]), start, min_days)


def select_universe_job(
    spark: SparkSession,
    root: str,
    min_volume: float = uv.DEFAULT_MIN_VOLUME,
    min_days: int = uv.DEFAULT_MIN_DAYS,
    start=uv.DEFAULT_START,
) -> DataFrame:
    """The study universe (one ``ticker`` column)."""
    return uv.select_universe(
        read_master(spark, root),
        read_metrics(spark, root),
        read_bars(spark, root, ["ticker", "date"]),
        min_volume,
        min_days,
        start,
    )


def universe_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The universe at each month's end, from what was known by then."""
    return uv.universe_history(
        read_listings(spark, root), read_metrics(spark, root), read_bars(spark, root, ["ticker", "date"])
    )


def export_filtered_bars_job(spark: SparkSession, root: str, start=uv.DEFAULT_START) -> DataFrame:
    """Bars of the hand-kept ticker list from ``start`` on, ordered by ticker and date."""
    bars = uv.filtered_bars(read_bars(spark, root), read_universe_list(spark, root), start)
    return bars.orderBy("ticker", "date")


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_universe(universe: DataFrame, path: str, overwrite: bool = False) -> None:
    """Store a universe as a one-column CSV with a header (a single file of one row per ticker)."""
    rows = universe.select("ticker").orderBy("ticker").coalesce(1)
    # Blanks around a ticker belong to it.
    rows.write.mode(_mode(overwrite)).csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """Read a universe CSV written by :func:`write_universe`."""
    return spark.read.schema("ticker string").csv(path, header=True)


def export_filtered_bars(
    bars: DataFrame, universe: DataFrame, path: str, start=uv.DEFAULT_START, overwrite: bool = False
) -> None:
    """Write the universe's bars from ``start`` on to Parquet, sorted by ticker then date.

    Range partitioning on (ticker, date) gives each file a contiguous,
    sorted key range, so the dataset is globally ordered file by file.
    """
    out = uv.filtered_bars(bars.select(*BAR_COLUMNS), universe, start)
    out.repartitionByRange("ticker", "date").sortWithinPartitions("ticker", "date").write.mode(
        _mode(overwrite)
    ).parquet(path)


def run_select_universe(
    spark: SparkSession,
    root: str,
    out_dir: str,
    min_volume: float = uv.DEFAULT_MIN_VOLUME,
    min_days: int = uv.DEFAULT_MIN_DAYS,
    start=uv.DEFAULT_START,
) -> dict[str, str]:
    """Select the universe, store it as CSV and export its bars; return the two paths.

    The universe is checkpointed once so that both outputs use the same
    selection without recomputing it. An empty universe yields empty outputs.
    """
    from barpanel.config import checkpoint_root

    checkpoint_root(spark)
    universe = select_universe_job(spark, root, min_volume, min_days, start).checkpoint()
    paths = {
        "universe": os.path.join(out_dir, "universe_csv"),
        "bars": os.path.join(out_dir, "filtered_bars"),
    }
    write_universe(universe, paths["universe"])
    export_filtered_bars(read_bars(spark, root), universe, paths["bars"], start)
    return paths


def metrics_staleness_job(spark: SparkSession, root: str) -> DataFrame:
    """Per master ticker: latest metric date, its lag and its latest volume."""
    return uv.metrics_staleness(read_master(spark, root, ["ticker"]), read_metrics(spark, root))


def universe_coverage_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per hand-kept list entry: matches in the bars and the master."""
    return uv.universe_coverage_check(
        read_universe_list(spark, root), read_bars(spark, root, ["ticker", "date"]), read_master(spark, root, ["ticker"])
    )


def bars_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct tickers and date range of the base bars."""
    return qa.bars_summary(read_bars(spark, root, ["ticker", "date"]))


def ticker_history_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker data-quality profile of the base bars."""
    return qa.ticker_history_profile(read_bars(spark, root))


def quarantine_bad_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct base bars with the first sanity rule each breaks (NULL if valid)."""
    return qa.quarantine_reasons(read_bars(spark, root))
