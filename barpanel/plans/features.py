"""Feature jobs over a folder of tables.

Each ``*_job(spark, root)`` reads the tables it needs from ``root`` and
returns the lazily planned result; nothing is collected. ``write_features``
stores any of them as a dated snapshot.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barpanel.operators import features as fx
from barpanel.operators.drift import feature_drift
from barpanel.operators.matrix import block_coverage, feature_matrix, freshness_check, latest_rows
from barpanel.operators.research import FEATURES, rank_correlations, signal_backtest
from barpanel.operators.series import clean_series, restrict_to_universe
from barpanel.plans.universe import universe_history_job
from barpanel.sources.snapshots import read_snapshot, write_snapshot
from barpanel.sources.tables import read_bars, read_universe_list


def series_of(spark: SparkSession, root: str, universe: bool = False) -> DataFrame:
    """The clean series of ``price_bars``, optionally restricted to ``universe_members``."""
    bars = read_bars(spark, root)
    if universe:
        bars = restrict_to_universe(bars, read_universe_list(spark, root))
    return clean_series(bars)


def price_action_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Returns over 1, 5 and 21 rows and intraday ratios for every ticker."""
    return fx.price_action_features(series_of(spark, root))


def volume_volatility_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Traded value, volume z-score and change, return volatility, average range."""
    return fx.volume_volatility_features(series_of(spark, root))


def trend_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages, EMAs and MACD for every ticker."""
    return fx.trend_features(series_of(spark, root))


def price_shape_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Candlestick shape and overnight gap for every ticker."""
    return fx.price_shape_features(series_of(spark, root))


def statistical_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 21-row statistics and the mean-reversion flag for every ticker."""
    return fx.statistical_features(series_of(spark, root))


def forward_targets_job(spark: SparkSession, root: str) -> DataFrame:
    """Forward returns and the five-row up label, every series row kept."""
    return fx.forward_targets(series_of(spark, root))


def macd_series_job(spark: SparkSession, root: str) -> DataFrame:
    """EMAs and MACD for every series row."""
    return fx.macd_series(series_of(spark, root))


def feature_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """The fused feature matrix of the universe tickers."""
    return feature_matrix(series_of(spark, root, universe=True))


def feature_matrix_causal_job(spark: SparkSession, root: str) -> DataFrame:
    """The feature matrix with framing channels that only look back."""
    return feature_matrix(series_of(spark, root, universe=True), channels=True)


def feature_rank_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    """How well each feature ranks the universe's tickers by their forward return."""
    return rank_correlations(feature_matrix_job(spark, root), FEATURES, ["ret_1d_f", "ret_5d_f"])


def feature_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each matrix feature's distribution in a year departs from all earlier years."""
    return feature_drift(feature_matrix_job(spark, root), FEATURES)


def mean_reversion_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-row returns after mean-reversion signals against all other days, by year."""
    series = series_of(spark, root)
    return signal_backtest(series, universe_history_job(spark, root))


LATEST_FEATURE_COLUMNS = [
    "ticker", "date", "close", "ret_1d", "ret_5d", "ret_21d", "vol_zscore_21d", "ret_std_21d",
    "macd", "macd_hist", "close_zscore_21d", "ret_1d_rank_21d", "mean_reversion_flag",
    "ret_1d_f", "ret_5d_f", "label_5d_up",
]


def latest_feature_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Each universe ticker's newest matrix row, for scoring the latest day."""
    return latest_rows(feature_matrix_job(spark, root), LATEST_FEATURE_COLUMNS)


def mean_reversion_signals_job(spark: SparkSession, root: str) -> DataFrame:
    """Universe tickers whose newest statistical row has a close z-score below -2."""
    stats = fx.statistical_features(series_of(spark, root, universe=True))
    cols = ["ticker", "date", "close", "close_mean_21d", "close_std_21d", "close_zscore_21d",
            "mean_reversion_flag"]
    latest = latest_rows(stats, cols)
    return latest.where(F.col("mean_reversion_flag") == 1).drop("mean_reversion_flag")


def missing_target_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the targets block and how many lack a five-row forward return."""
    targets = fx.forward_targets(series_of(spark, root))
    return targets.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ret_5d_f").isNull()).alias("missing_ret_5d"),
    )


def feature_freshness_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether the universe matrix still reaches the price-action block's newest date.

    The matrix's rows are exactly the price-action rows of universe tickers,
    so one price-action pass over all tickers, with a broadcast membership
    flag, yields both dates; the matrix itself is never built.
    """
    block = fx.price_action_features(series_of(spark, root)).select("ticker", "date")
    members = read_universe_list(spark, root).select("ticker").where(F.col("ticker").isNotNull())
    flagged = block.join(
        members.withColumn("_member", F.lit(True)), "ticker", "left"
    )
    return flagged.agg(
        F.max("date").alias("block_last"),
        F.max(F.when(F.col("_member"), F.col("date"))).alias("matrix_last"),
    ).select(
        "block_last",
        "matrix_last",
        (~F.col("block_last").eqNullSafe(F.col("matrix_last"))).alias("stale"),
    )


def feature_block_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: series rows and the rows each feature block keeps."""
    return block_coverage(series_of(spark, root))


def write_features(df: DataFrame, root: str, name: str, as_of) -> str:
    """Store a block, the targets or the matrix as the ``as_of`` snapshot of ``name``."""
    return write_snapshot(df, root, name, as_of)


def write_matrix(matrix: DataFrame, block: DataFrame, root: str, as_of, name: str = "feature_matrix") -> str:
    """Store the matrix as a snapshot and warn if it lost the newest day of the price-action ``block``.

    The matrix's last date is read from the stored snapshot, so the matrix is
    computed once.
    """
    path = write_features(matrix, root, name, as_of)
    dates = freshness_check(block, read_snapshot(matrix.sparkSession, root, name, as_of)).first()
    if dates.stale:
        warnings.warn(
            f"{name} ends on {dates.matrix_last}, the price-action block on {dates.block_last}", stacklevel=2
        )
    return path
