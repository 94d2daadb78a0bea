"""The panel series: one row per (ticker, date), ordered by date per ticker.

Vendor bars repeat rows and restate keys. Every feature job first reduces them
to a series with one row per key: the row with the latest ``lastupdated``
wins, then the larger ``close`` (a NULL close loses), then the larger values
of the remaining columns in vendor order, so the choice never depends on input
order or partitioning.

The reduction is a ``max`` over a struct whose field order is that priority.
It is an ordinary aggregate, so Spark combines copies map-side before the
shuffle: a key repeated a million times costs one row per map task on the
wire. After it a ticker holds at most one row per calendar date, which bounds
every per-ticker group downstream no matter how large the input grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barpanel.sources.tables import BAR_COLUMNS

# Priority of the columns that pick the surviving row of a repeated key.
KEY_PRIORITY = ["lastupdated", "close", "open", "high", "low", "volume", "closeadj", "closeunadj"]


def clean_series(bars: DataFrame, columns: list[str] | None = None, pre_aggregate: bool = True) -> DataFrame:
    """Reduce bars to one row per (ticker, date), latest ``lastupdated`` then larger close.

    ``columns`` limits the output to the listed bar columns (the winning row
    is still chosen on all of them).

    ``pre_aggregate=True`` (the default) collapses copies map-side before any
    shuffle, at the price of a second exchange before the per-ticker windows.
    ``pre_aggregate=False`` clusters by ticker once and keeps each key's first
    row inside the partition, so the windows that follow reuse that single
    exchange: half the shuffle volume, for inputs known to carry few copies
    (every copy of a key then travels to its ticker's task).
    """
    wanted = columns or BAR_COLUMNS
    priority = [c for c in KEY_PRIORITY if c in bars.columns]
    if not pre_aggregate:
        order = [F.col(c).desc_nulls_last() for c in priority]
        first = F.row_number().over(Window.partitionBy("ticker", "date").orderBy(*order))
        return (
            bars.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
            .repartition("ticker")
            .withColumn("_first", first)
            .where(F.col("_first") == 1)
            .select(*wanted)
        )
    best = F.max(F.struct(*[F.col(c) for c in priority])).alias("_best")
    reduced = (
        bars.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
        .groupBy("ticker", "date")
        .agg(best)
    )
    return reduced.select(
        *[F.col(c) if c in ("ticker", "date") else F.col(f"_best.{c}").alias(c) for c in wanted]
    )


def restrict_to_universe(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose ticker is in ``universe``.

    A semi-join, so a ticker listed twice never repeats rows and the list
    needs no deduplication shuffle. The list is
    broadcast once its size is proven small; otherwise the join shuffles.
    Applied before any per-ticker window, which is safe because windows never
    look across tickers, and it cuts the rows every later stage moves.
    """
    tickers = universe.select("ticker").where(F.col("ticker").isNotNull())
    return df.join(tickers, "ticker", "left_semi")


def store_series(series: DataFrame, table: str, path: str, buckets: int) -> None:
    """Store a clean series as a catalog table bucketed by ticker and sorted by date.

    Later jobs that read it with :func:`read_series` run their per-ticker
    windows without any exchange: the rows of a ticker already sit in one
    bucket. Computing the series once and storing it this way saves both
    shuffles (the key reduction and the clustering) in every job that reads it.
    ``buckets`` should give buckets of a few hundred MB.
    """
    (
        series.write.mode("errorifexists")
        .option("path", path)
        .bucketBy(buckets, "ticker")
        .sortBy("ticker", "date")
        .saveAsTable(table)
    )


def read_series(spark, table: str) -> DataFrame:
    """Read a series stored by :func:`store_series` (its bucketing is kept)."""
    return spark.table(table)
