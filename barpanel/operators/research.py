"""Whether features and signals carry information about later returns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barpanel.operators.features import BLOCKS, complete, compute_blocks
from barpanel.operators.matrix import matrix_columns
from barpanel.sources.tables import BAR_COLUMNS

FEATURES = [c for c in matrix_columns() if c not in BAR_COLUMNS + BLOCKS["targets"]]


def _rounded(values: np.ndarray) -> np.ndarray:
    """Values to nine decimals, halves away from zero; large ones have no more decimals than that."""
    small = np.abs(values) < 1e6
    return np.where(small, np.copysign(np.floor(np.abs(np.where(small, values, 0)) * 1e9 + 0.5) / 1e9, values), values)


def _average_ranks(values: np.ndarray) -> np.ndarray:
    """Ranks around their mean; equal values share their average rank."""
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts - 1) / 2)[place] - (len(values) + 1) / 2


def rank_correlations(matrix: DataFrame, features: list[str], targets: list[str]) -> DataFrame:
    """Mean and deviation over dates of each feature's rank correlation with each target.

    On every date the tickers that have both values are ranked by each of
    them; equal values share their average rank. Values are rounded to nine
    decimals first, so that rounding errors break no ties. Dates with fewer
    than two distinct values on a side have no correlation.

    One group is a date, so it holds one row per ticker however long the
    history, and each matrix row is shuffled once for all features.
    """

    def correlate(day: pa.Table) -> pa.Table:
        values = {c: _rounded(day.column(c).to_numpy()) for c in [*features, *targets]}
        ranks = {c: _average_ranks(v) for c, v in values.items() if not np.isnan(v).any()}
        found = []
        for t in targets:
            has_target = ~np.isnan(values[t])
            of_target = _average_ranks(values[t][has_target])
            for f in features:
                both = has_target & ~np.isnan(values[f])
                whole = both.all() and f in ranks
                x = ranks[f] if whole else _average_ranks(values[f][both])
                y = of_target if len(x) == len(of_target) else _average_ranks(values[t][both])
                if x.any() and y.any():
                    found.append((f, t, float(x @ y / np.sqrt((x @ x) * (y @ y)))))
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = (pa.string(), pa.string(), pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["feature", "target", "corr"])

    rows = matrix.select("date", *[F.col(c).cast("double").alias(c) for c in [*features, *targets]])
    by_date = rows.groupBy("date").applyInArrow(correlate, "feature string, target string, corr double")
    found = by_date.groupBy("feature", "target").agg(
        F.count("corr").alias("dates"), F.avg("corr").alias("mean_corr"), F.stddev_samp("corr").alias("sd_corr")
    )
    names = matrix.sparkSession.createDataFrame([(f, t) for f in features for t in targets], "feature string, target string")
    return names.join(found, ["feature", "target"], "left").select(
        "feature", "target", F.coalesce("dates", F.lit(0)).cast("bigint").alias("dates"), "mean_corr", "sd_corr"
    )


def signal_backtest(series: DataFrame, universe: DataFrame) -> DataFrame:
    """Per year, five-row forward returns after mean-reversion signals and on all other days.

    ``universe`` lists tickers by ``month_end``; each is a member during the
    month that follows. Only members' days count, so tickers delisted later
    are included while they belonged. Signals and returns are computed over
    each ticker's whole series in one windowed pass.
    """
    raw = compute_blocks(series, ["statistical", "targets"])
    days = raw.where(complete(raw, BAR_COLUMNS + BLOCKS["statistical"])).where(F.abs("ret_5d_f") < F.lit(float("inf")))
    members = universe.select("ticker", F.last_day(F.date_add("month_end", 1)).alias("_month"))
    counted = days.withColumn("_month", F.last_day("date")).join(members, ["ticker", "_month"], "left_semi")
    signal, value = F.col("mean_reversion_flag") == 1, F.col("ret_5d_f")
    return counted.groupBy(F.year("date").alias("year")).agg(
        F.count_if(signal).alias("signals"),
        F.count_if(~signal).alias("others"),
        F.avg(F.when(signal, value)).alias("signal_return"),
        F.avg(F.when(~signal, value)).alias("other_return"),
        F.avg(F.when(signal, (value > 0).cast("double"))).alias("signal_up_share"),
    )
