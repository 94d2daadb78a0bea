"""Jobs on what was known when, halts, volatility regimes, comovement and similar histories, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barpanel.operators import comovement, halts, history, regimes, similar
from barpanel.operators.series import clean_series
from barpanel.sources.tables import read_bars, read_landed, read_metrics


def bars_as_known_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every bar with the days on which it held."""
    return history.bars_as_known(read_bars(spark, root), read_landed(spark, root))


def bars_with_known_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Each bar with the newest metrics known on its day."""
    return history.bars_with_known_metrics(read_bars(spark, root), read_metrics(spark, root))


def trading_halts_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs of market days on which a listed ticker did not trade."""
    return halts.trading_halts(read_bars(spark, root))


def volatility_regimes_job(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of each ticker's history with one level of volatility."""
    return regimes.volatility_regimes(clean_series(read_bars(spark, root), ["ticker", "date", "close"]))


def comoving_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's ten best correlated peers."""
    return comovement.comoving_tickers(clean_series(read_bars(spark, root), ["ticker", "date", "close"]))


def similar_histories_job(spark: SparkSession, root: str) -> DataFrame:
    """For each ticker, the earlier histories most like its newest year, and what followed them."""
    return similar.similar_histories(clean_series(read_bars(spark, root), ["ticker", "date", "closeadj"]))
