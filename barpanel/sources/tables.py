"""Declared schemas and readers for the panel's stored tables.

Tables are Parquet files or folders named after the table inside one root
folder. Readers project early so that the scan only reads the columns a job
uses, and turn floating NaN into NULL so that a panel has a single missing
marker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine value columns of a daily bar, in vendor order.
BAR_VALUES = ["open", "high", "low", "close", "volume", "closeadj", "closeunadj", "lastupdated"]
# The ten columns of a stored bar.
BAR_COLUMNS = ["ticker", "date"] + BAR_VALUES

BARS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("closeadj", T.DoubleType()),
        T.StructField("closeunadj", T.DoubleType()),
        T.StructField("lastupdated", T.DateType()),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + BARS_SCHEMA.fields
)

METRICS_COLUMNS = [
    "ticker", "date", "lastupdated", "volumeavg1m", "volumeavg3m",
    "marketcap", "ev", "pe", "pb", "ps",
]

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a ``.parquet`` file or folder)."""
    direct = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(direct):
        return direct
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``root``, optionally projected, with NaN turned into NULL."""
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return nan_as_null(df)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN with NULL in every float and double column."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floats:
        return df
    return df.selectExpr(
        *[f"CASE WHEN NOT isnan(`{c}`) THEN `{c}` END AS `{c}`" if c in floats else f"`{c}`" for c in df.columns]
    )


def read_bars(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The base daily bars (``price_bars``)."""
    return read_table(spark, root, "price_bars", columns or BAR_COLUMNS)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every landed daily file (``landed_bars``)."""
    return read_table(spark, root, "landed_bars", ["file_name", "landed_at"] + BAR_COLUMNS)


def read_metrics(spark: SparkSession, root: str, name: str = "daily_metrics") -> DataFrame:
    """Weekly metric snapshots (``daily_metrics``) or a metric delta."""
    return read_table(spark, root, name, METRICS_COLUMNS)


def read_master(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The security master (``ticker_master``)."""
    return read_table(spark, root, "ticker_master", columns)


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every listing record as it was published (``listing_history``)."""
    return read_table(spark, root, "listing_history", ["ticker", "known_on", "isdelisted", "category"])


def read_universe_list(spark: SparkSession, root: str) -> DataFrame:
    """The hand-kept ticker list (``universe_members``)."""
    return read_table(spark, root, "universe_members", ["ticker", "added_on"])


def read_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded CSV files, one row per physical line (``raw_price_lines``)."""
    return read_table(spark, root, "raw_price_lines", ["file_name", "line_no", "line"])
