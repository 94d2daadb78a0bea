"""Fixed-length frames and labelled training samples.

Each ticker's series is given three channels, computed over its whole history
before any cutting:

* ``log_return``: ``ln(next closeadj / closeadj)``, stored on the earlier row
  (NULL on the last row, for a missing value or a non-positive ratio). It
  looks one row ahead, so a frame's last ``log_return`` equals its label: a
  known leak, kept for compatibility.
* ``volume_z``: volume with NULLs as 0, z-scored over the whole series (0 when
  the deviation is 0 or undefined). It also uses future rows.
* ``price_norm``: ``closeadj`` over the ticker's first-row ``closeadj``.

The series is then cut into non-overlapping frames of ``size`` rows from the
oldest row; the newest ``n mod size`` rows are the remainder. Tickers with
fewer than ``size`` rows give neither.

A frame becomes a sample when its last row and the following series row both
have a positive ``closeadj``; the label is the log return between them.
Samples gather exactly ``size`` rows, a bound set by the parameter and not by
the data, and the grouping by (ticker, frame) reuses the by-ticker exchange
of the channel windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barpanel.functions import by_ticker, div, lag, lead, safe_log_ratio, whole_series

CHANNELS = ["log_return", "volume_z", "price_norm"]
DEFAULT_SIZE = 252
FRAME_COLUMNS = ["ticker", "frame_id", "date"] + CHANNELS + ["size", "kind"]


def channel_columns(causal: bool = False) -> dict[str, Column]:
    """The three framing channels as window columns over a whole series.

    With ``causal=True`` no channel looks ahead: ``log_return`` is the trailing
    ``ln(closeadj / previous closeadj)`` and ``volume_z`` uses the expanding
    mean and deviation up to the current row, so a sample's inputs never
    contain its label. Model scores meant to be reported should use it.
    """
    expanding = by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wt = expanding if causal else whole_series()
    v = F.coalesce(F.col("volume"), F.lit(0.0))
    z = F.try_divide(v - F.avg(v).over(wt), F.stddev_samp(v).over(wt))
    first_price = F.first("closeadj").over(expanding)
    if causal:
        log_return = safe_log_ratio(F.col("closeadj"), lag("closeadj", 1))
    else:
        log_return = safe_log_ratio(lead("closeadj", 1), F.col("closeadj"))
    return {
        "log_return": log_return,
        "volume_z": F.coalesce(z, F.lit(0.0)),
        "price_norm": div(F.col("closeadj"), first_price),
    }


def frame_features(series: DataFrame, causal: bool = False) -> DataFrame:
    """The framing channels (see :func:`channel_columns`) for every series row, plus the inputs labels need."""
    return series.select(
        "ticker",
        "date",
        "closeadj",
        *[column.alias(name) for name, column in channel_columns(causal).items()],
        lead("closeadj", 1).alias("next_closeadj"),
        lead("date", 1).alias("next_date"),
    )


def number_frames(channels: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Frame number and kind for every row of tickers with at least ``size`` rows."""
    n = F.count(F.lit(1)).over(whole_series())
    position = F.row_number().over(by_ticker()) - 1
    frame_id = F.floor(position / size)
    return (
        channels.withColumn("_n", n)
        .withColumn("frame_id", frame_id.cast("bigint"))
        .where(F.col("_n") >= size)
        .withColumn(
            "kind",
            F.when(F.col("frame_id") < F.floor(F.col("_n") / size), F.lit("frame")).otherwise(F.lit("remainder")),
        )
        .withColumn("size", F.lit(size).cast("int"))
        .drop("_n")
    )


def tumbling_frames(channels: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Rows of full, non-overlapping frames of ``size`` rows, from each ticker's oldest row."""
    return number_frames(channels, size).where(F.col("kind") == "frame").select(*FRAME_COLUMNS)


def frame_remainder(channels: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """The newest ``n mod size`` rows of tickers with at least ``size`` rows."""
    return number_frames(channels, size).where(F.col("kind") == "remainder").select(*FRAME_COLUMNS)


def _matrix() -> Column:
    """A group's rows as a float matrix in date order, one ``[log_return, volume_z, price_norm]`` per row."""
    row = F.struct(F.col("date"), F.array(*[F.col(c) for c in CHANNELS]).alias("values"))
    return F.transform(F.sort_array(F.collect_list(row)), lambda r: r["values"]).cast("array<array<float>>")


def newest_frames(channels: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Each ticker's newest ``size`` rows as one input matrix ``x``; tickers with fewer rows give none."""
    newest = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc()))
    return (
        channels.withColumn("_age", newest)
        .where(F.col("_age") <= size)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("_n"),
            _matrix().alias("x"),
        )
        .where(F.col("_n") == size)
        .drop("_n")
    )


def training_samples(channels: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """One sample per full frame whose last row has a positive current and next ``closeadj``.

    ``x`` is the frame's ``size`` rows in date order, each ``[log_return,
    volume_z, price_norm]`` as float with NULLs kept; ``y`` is
    ``ln(next closeadj / last closeadj)`` as float.
    """
    frames = number_frames(channels, size).where(F.col("kind") == "frame")
    last = F.max_by(F.struct("closeadj", "next_closeadj", "next_date"), F.col("date"))
    grouped = frames.groupBy("ticker", "frame_id").agg(
        _matrix().alias("x"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("_n"),
        last.alias("_last"),
    )
    labelled = grouped.where(
        (F.col("_n") == size) & (F.col("_last.closeadj") > 0) & (F.col("_last.next_closeadj") > 0)
    )
    return labelled.select(
        "ticker",
        "frame_id",
        "start_date",
        "end_date",
        F.col("_last.next_date").alias("target_date"),
        "x",
        F.log(F.col("_last.next_closeadj") / F.col("_last.closeadj")).cast("float").alias("y"),
    )


def missing_cell_count(samples: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Samples, input cells and missing input cells across all samples (one row)."""
    missing = F.size(F.filter(F.flatten("x"), lambda v: v.isNull()))
    return samples.agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.sum(missing), F.lit(0)).cast("bigint").alias("missing_cells"),
    ).select(
        "samples",
        (F.col("samples") * F.lit(size * 3)).cast("bigint").alias("cells"),
        "missing_cells",
    )
