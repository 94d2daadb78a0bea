"""Framing, sample, yearly-window and model jobs over a folder of tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barpanel.config import path_exists, run_folder
from barpanel.operators import frames as fr
from barpanel.operators import models as md
from barpanel.operators import yearly as yr
from barpanel.operators.series import clean_series, restrict_to_universe
from barpanel.sources.snapshots import write_version
from barpanel.sources.tables import read_bars, read_universe_list

SERIES_COLUMNS = ["ticker", "date", "close", "volume", "closeadj"]


def _channels(spark: SparkSession, root: str, causal: bool = False) -> DataFrame:
    bars = read_bars(spark, root)
    return fr.frame_features(clean_series(bars, SERIES_COLUMNS), causal=causal)


def frame_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Framing channels for every series row."""
    return _channels(spark, root).select("ticker", "date", *fr.CHANNELS)


def tumbling_frames_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """Rows of full non-overlapping frames."""
    return fr.tumbling_frames(_channels(spark, root), size)


def frame_remainder_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """Rows after the last full frame."""
    return fr.frame_remainder(_channels(spark, root), size)


def build_training_set_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """One labelled sample per full frame."""
    return fr.training_samples(_channels(spark, root), size)


def missing_cell_count_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """Samples, cells and missing cells across all training inputs."""
    return fr.missing_cell_count(build_training_set_job(spark, root, size), size)


def ordered_split_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """Train/test assignment of every sample."""
    keys = build_training_set_job(spark, root, size).select("ticker", "frame_id")
    return md.ordered_split(_stored(keys, "sample-keys"))


def imputation_means_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """Per-position train means used to fill missing inputs."""
    samples = _stored(build_training_set_job(spark, root, size), "samples")
    return md.imputation_means(md.ordered_split(samples), 3 * size)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the run folder and read back, so that several steps compute it once."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_frames(frames: DataFrame, path: str, overwrite: bool = False) -> None:
    """Store frames and remainders in one folder per size and kind, sorted by ticker and date across its files."""
    order = ["size", "kind", "ticker", "date"]
    (
        frames.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite" if overwrite else "errorifexists")
        .partitionBy("size", "kind")
        .parquet(path)
    )


def _frames_folder(spark: SparkSession, path: str, size: int) -> str:
    folder = f"{path.rstrip('/')}/size={size}/kind=frame"
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no frames of size {size} under {path}")
    return folder


def load_frames(spark: SparkSession, path: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """Read back stored full frames of one size, skipping unreadable files (see :func:`unreadable_frame_files`).

    Only the folder of that size is listed; it is an error if there is none.
    """
    return (
        spark.read.option("ignoreCorruptFiles", "true")
        .option("basePath", path)
        .schema("ticker string, frame_id bigint, date date, log_return double, volume_z double, price_norm double,"
                "size int, kind string")
        .parquet(_frames_folder(spark, path, size))
        .select(*fr.FRAME_COLUMNS)
    )


def unreadable_frame_files(spark: SparkSession, path: str, size: int = fr.DEFAULT_SIZE) -> list[str]:
    """Frame files of one size that :func:`load_frames` skips. Reads the files' footers only."""
    listed = spark.read.format("binaryFile").load(_frames_folder(spark, path, size)).select("path")
    readable = spark.read.option("ignoreCorruptFiles", "true").schema("frame_id bigint").parquet(
        _frames_folder(spark, path, size)
    )
    readable = readable.select(F.col("_metadata.file_path").alias("path")).distinct()
    return sorted(r["path"] for r in listed.join(readable, "path", "left_anti").collect())


def replace_frames_table(frames: DataFrame, root: str, table: str = "frames") -> None:
    """Make ``frames`` the catalog table ``table``, stored as a new version under ``root``.

    The table is pointed at the new version once that is complete. Earlier
    versions stay, so running queries finish and a failed write changes nothing.
    """
    spark, folder = frames.sparkSession, write_version(frames, root)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source="parquet")


def load_frame_files(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """Read frames stored one file per frame as ``<root>/<TICKER>/frames_<size>/frame_<NNN>.parquet``.

    The files hold ``date`` and the three channels; the ticker and frame
    number come from each file's path. Unreadable files are skipped, and the
    job fails when no frame of that size exists. All files are read by one
    distributed scan, not one by one.
    """
    pattern = f"{root.rstrip('/')}/*/frames_{size}/frame_*.parquet"
    path_re = rf"/([^/]+)/frames_{size}/frame_([0-9]+)\.parquet$"
    try:
        df = (
            spark.read.option("ignoreCorruptFiles", "true")
            .schema("date date, log_return double, volume_z double, price_norm double")
            .parquet(pattern)
        )
    except AnalysisException as err:
        raise FileNotFoundError(f"no frame files of size {size} under {root}") from err
    file_path = F.col("_metadata.file_path")
    frames = df.select(
        F.regexp_extract(file_path, path_re, 1).alias("ticker"),
        F.regexp_extract(file_path, path_re, 2).cast("bigint").alias("frame_id"),
        "date",
        *fr.CHANNELS,
        F.lit(size).cast("int").alias("size"),
        F.lit("frame").alias("kind"),
    )
    if frames.limit(1).count() == 0:
        raise FileNotFoundError(f"no readable frame files of size {size} under {root}")
    return frames


def write_samples(samples: DataFrame, path: str, overwrite: bool = False) -> None:
    """Store samples as one table of keys, input matrix and label; fails when there is none."""
    if samples.limit(1).count() == 0:
        raise ValueError("no full frame has a label, so there is no training sample to store")
    samples.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read stored samples (``x`` as float matrices, ``y`` as float)."""
    return spark.read.parquet(path)


def load_frames_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """Store the frames of ``price_bars`` under the run folder and read them back."""
    frames = fr.number_frames(_channels(spark, root), size).select(*fr.FRAME_COLUMNS)
    path = run_folder(spark, "frames")
    write_frames(frames, path)
    return load_frames(spark, path, size)


# ------------------------------------------------------------ yearly windows


def _window_channels(spark: SparkSession, root: str, size: int) -> DataFrame:
    bars = restrict_to_universe(read_bars(spark, root), read_universe_list(spark, root))
    return yr.window_features(clean_series(bars, ["ticker", "date", "close", "volume"]), size)


def window_features_job(spark: SparkSession, root: str, size: int = yr.DEFAULT_SIZE) -> DataFrame:
    """Yearly-window channels of the universe tickers."""
    return _window_channels(spark, root, size)


def sliding_windows_job(spark: SparkSession, root: str, size: int = yr.DEFAULT_SIZE) -> DataFrame:
    """NULL-free stride-one windows inside each ticker-year."""
    return yr.sliding_windows(_window_channels(spark, root, size), size).select(
        "ticker", "year", "start_date", "kind", "x"
    )


def year_remainder_job(spark: SparkSession, root: str, size: int = yr.DEFAULT_SIZE) -> DataFrame:
    """One short matrix per ticker-year below the window length."""
    return yr.year_remainder(_window_channels(spark, root, size), size).select(
        "ticker", "year", "start_date", "kind", "x"
    )


def build_yearly_windows_job(spark: SparkSession, root: str, size: int = yr.DEFAULT_SIZE) -> DataFrame:
    """Windows and remainders of the universe tickers together."""
    return yr.yearly_windows(_window_channels(spark, root, size), size).select(*yr.MATRIX_COLUMNS)


def ticker_year_coverage_job(spark: SparkSession, root: str, size: int = yr.DEFAULT_SIZE) -> DataFrame:
    """Rows per universe ticker-year against the window length."""
    return yr.ticker_year_coverage(_window_channels(spark, root, size), size)


# -------------------------------------------------------------------- models


def causal_training_set_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """Samples whose channels use only past rows, so no input contains the label."""
    return fr.training_samples(_channels(spark, root, causal=True), size)


def _stored_samples(spark: SparkSession, root: str, size: int, causal: bool) -> DataFrame:
    """The samples, computed once and stored in the run folder; fails when there is none."""
    samples = _stored(fr.training_samples(_channels(spark, root, causal=causal), size), "samples")
    if samples.isEmpty():
        raise ValueError("no full frame has a label, so there is no training sample")
    return samples


def train_model(split: DataFrame, kind: str, size: int, save_to: str) -> tuple[object, list[float], int]:
    """Fit a model on the train samples of ``split`` and store it with its fill values; return both and the samples' number."""
    fill = md.fill_values(md.imputation_means(split, 3 * size))
    train = md.fill_inputs(split.where(F.col("split") == "train"), fill)
    stats = md.label_stats(train)
    if stats[0] == 0:
        raise ValueError("the train split is empty; there is nothing to fit")
    model = md.train_ridge(train, stats=stats) if kind == "ridge" else md.train_gbt(train)
    means = split.sparkSession.createDataFrame(list(enumerate(fill)), "position int, mean double")
    md.save_model(model, means, save_to)
    return model, fill, stats[0]


def _fit_and_score(spark: SparkSession, root: str, kind: str, size: int, save_to: str | None, causal: bool = False):
    split = md.ordered_split(_stored_samples(spark, root, size, causal))
    path = save_to or run_folder(spark, f"{kind}-model")
    model, fill, n_train = train_model(split, kind, size, path)
    return md.score(model, fill, split.where(F.col("split") == "test")), n_train


def next_day_forecast_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE, save_to: str | None = None) -> DataFrame:
    """Each ticker's forecast next-row log return, from its newest ``size`` rows and a stored leak-free ridge model."""
    path = save_to or run_folder(spark, "ridge-model")
    train_model(md.ordered_split(_stored_samples(spark, root, size, causal=True)), "ridge", size, path)
    newest = fr.newest_frames(_channels(spark, root, causal=True), size)
    return md.predict(spark, path, newest).select("ticker", "start_date", "end_date", "prediction")


def walk_forward_scores_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE) -> DataFrame:
    """Scores of the leak-free ridge model by year, each year predicted from earlier years only.

    One model is fitted per calendar year, so the number of fits follows the
    calendar, not the data.
    """
    samples = _stored_samples(spark, root, size, causal=True).withColumn("year", F.year("target_date"))
    years = sorted(r["year"] for r in samples.select("year").distinct().collect())
    scores = []
    for year in years[1:]:
        known = samples.where(F.col("year") <= year).withColumn(
            "split", F.when(F.col("year") < year, "train").otherwise("test")
        )
        fill = md.fill_values(md.imputation_means(known, 3 * size))
        ready = md.fill_inputs(known, fill)
        train = ready.where(F.col("split") == "train")
        n_train, mean, sd = train.agg(F.count("label"), F.avg("label"), F.stddev_pop("label")).first()
        scored = md.train_ridge(train, stats=(n_train, sd)).transform(ready.where(F.col("split") == "test"))
        baseline = scored.agg(F.avg((F.col("label") - mean) ** 2)).first()[0]
        found = md.regression_metrics(scored, n_train).first()
        scores.append((year, n_train, found.n_test, found.mse, baseline, found.r2, found.directional_accuracy))
    return spark.createDataFrame(
        scores,
        "year int, n_train bigint, n_test bigint, mse double, baseline_mse double, r2 double, directional_accuracy double",
    )


def train_ridge_model_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE, save_to: str | None = None) -> DataFrame:
    """Fit the ridge model on the train split, save it with its fill values, score the test split."""
    scored, n_train = _fit_and_score(spark, root, "ridge", size, save_to)
    return md.regression_metrics(scored, n_train)


def train_gbt_model_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE, save_to: str | None = None) -> DataFrame:
    """Fit boosted trees on the train split, save them with their fill values, score the test split."""
    scored, n_train = _fit_and_score(spark, root, "gbt", size, save_to)
    return md.regression_metrics(scored, n_train)


def causal_ridge_model_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE, save_to: str | None = None) -> DataFrame:
    """Hold-out scores of the ridge model fitted on leak-free (causal) samples."""
    scored, n_train = _fit_and_score(spark, root, "ridge", size, save_to, causal=True)
    return md.regression_metrics(scored, n_train)


def compare_return_models_job(
    spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE, trees: int = 100, save_to: str | None = None
) -> DataFrame:
    """Ridge, trees that keep missing cells missing, and the train mean, scored on one leak-free hold-out.

    Both fitted models are stored, in the folders ``ridge`` and ``trees`` of ``save_to`` or of the run folder.
    """
    path = save_to or run_folder(spark, "return-models")
    split = md.ordered_split(_stored_samples(spark, root, size, causal=True))
    ridge, fill, n_train = train_model(split, "ridge", size, f"{path}/ridge")
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    doubled = md.often_missing(train)
    md.save_trees(md.train_gbt(md.keep_missing(train, doubled), trees=trees, depth=3), doubled, f"{path}/trees")
    mean = train.agg(F.avg(F.col("y").cast("double"))).first()[0]
    scored = md.score(ridge, fill, test).withColumnRenamed("prediction", "ridge").withColumn("mean", F.lit(mean))
    scored = md.predict_with_trees(spark, f"{path}/trees", scored).withColumnRenamed("prediction", "trees")
    return md.compare_predictions(scored, ["mean", "ridge", "trees"], n_train)


def score_holdout_samples_job(spark: SparkSession, root: str, size: int = fr.DEFAULT_SIZE, save_to: str | None = None) -> DataFrame:
    """Per-sample hold-out predictions of the ridge model."""
    scored, _ = _fit_and_score(spark, root, "ridge", size, save_to)
    return md.holdout_predictions(scored)
