"""The nightly run: from newly landed files to a list of forecasts."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barpanel.config import path_exists, run_folder
from barpanel.operators import frames as fr
from barpanel.operators import merge as mg
from barpanel.operators import models as md
from barpanel.operators import universe as uv
from barpanel.operators.features import price_action_features, statistical_features
from barpanel.operators.matrix import feature_matrix, latest_rows
from barpanel.operators.series import clean_series, restrict_to_universe
from barpanel.plans.features import write_matrix
from barpanel.plans.frames import _stored, train_model
from barpanel.plans.universe import write_universe
from barpanel.sources.snapshots import read_version, write_version
from barpanel.sources.tables import read_bars, read_landed, read_master, read_metrics

SERIES_COLUMNS = ["ticker", "date", "close", "volume", "closeadj"]


@dataclass
class Published:
    """What a run leaves under its folder."""

    folder: str

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return read_version(spark, self.path(name))


def update_table(stored: DataFrame, updated: DataFrame, published: Published, name: str) -> DataFrame:
    """Publish ``updated`` as the next version of a table unless it adds no row; return the current version."""
    spark = stored.sparkSession
    if not path_exists(spark, published.path(name)) or updated.count() > stored.count():
        write_version(updated, published.path(name))
    return published.table(spark, name)


def run_nightly_forecast(
    spark: SparkSession,
    bars: DataFrame,
    landed: DataFrame,
    metrics: DataFrame,
    updates: DataFrame,
    master: DataFrame,
    folder: str,
    as_of: dt.date,
    size: int = fr.DEFAULT_SIZE,
) -> DataFrame:
    """Update bars and metrics, select the universe, retrain, and forecast each member's next day.

    Everything a later day needs is published under ``folder``: the tables
    ``bars`` and ``metrics`` in versions, ``universe/<as_of>`` as a CSV, the
    universe's matrix as the snapshot ``as_of`` of ``feature_matrix`` (with a
    warning if it lacks the newest day), and the model with its fill values as
    ``models/<as_of>``. Start the next run from the published tables; a run
    without new rows publishes no new version. Other stages read the published
    tables, so a failure repeats no earlier one.

    The model learns from all tickers. A member with fewer than ``size`` rows has
    no forecast, one without a full statistics window no flag.
    """
    published = Published(folder)
    bars = update_table(bars, mg.refresh_bars(bars, landed), published, "bars")
    metrics = update_table(metrics, mg.append_metrics(metrics, updates), published, "metrics")

    universe = _stored(uv.select_universe(master, metrics, bars), "universe")
    write_universe(universe, published.path(f"universe/{as_of}"), overwrite=True)
    series = clean_series(restrict_to_universe(bars, universe))
    write_matrix(feature_matrix(series), price_action_features(series), folder, as_of)

    channels = fr.frame_features(clean_series(bars, SERIES_COLUMNS), causal=True)
    samples = _stored(fr.training_samples(channels, size), "samples")
    # A rerun of a day leaves the models of earlier runs in place.
    model = published.path(f"models/{as_of}/{os.path.basename(run_folder(spark, 'run'))}")
    train_model(md.ordered_split(samples), "ridge", size, model)
    newest = fr.newest_frames(restrict_to_universe(channels, universe), size)
    forecasts = md.predict(spark, model, newest).select("ticker", "prediction")

    flags = statistical_features(series).select("ticker", F.col("date").alias("end_date"), "mean_reversion_flag")
    last = latest_rows(series, ["ticker", "date", "close"]).withColumnRenamed("date", "end_date")
    return (
        last.join(flags, ["ticker", "end_date"], "left")
        .join(forecasts, "ticker", "left")
        .select("ticker", "end_date", "close", "mean_reversion_flag", "prediction")
    )


def nightly_forecast_run_job(spark: SparkSession, root: str) -> DataFrame:
    """One run over the landed files and metric updates, published under the run folder."""
    bars, landed = read_bars(spark, root), read_landed(spark, root)
    as_of = landed.agg(F.max("date")).first()[0]
    return run_nightly_forecast(
        spark, bars, landed, read_metrics(spark, root), read_metrics(spark, root, "metric_updates"),
        read_master(spark, root), run_folder(spark, "nightly"), as_of,
    )
