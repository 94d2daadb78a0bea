"""Dated snapshots of feature blocks, targets and the matrix.

A snapshot is one Parquet dataset per name, partitioned by ``as_of``. Writing
the same ``as_of`` again replaces only that partition (dynamic partition
overwrite), so a rerun of a day is idempotent and other days stay untouched.
The ``as_of`` date is always an explicit argument, never "today".

A table that is replaced as a whole is stored in versions: each write adds a
folder ``version=<n>``, and readers take the newest one that is complete.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barpanel.config import list_names, path_exists


def _as_date(as_of) -> dt.date:
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def write_snapshot(df: DataFrame, root: str, name: str, as_of, sort_by=("ticker", "date")) -> str:
    """Write ``df`` as the ``as_of`` snapshot of ``name`` under ``root``; return its path.

    Rows are range-partitioned and sorted by ``sort_by`` so that each output
    file covers a contiguous key range and readers can skip files by their
    min/max statistics.
    """
    day = _as_date(as_of)
    path = os.path.join(root, name)
    out = df.withColumn("as_of", F.lit(day))
    keys = [k for k in sort_by if k in df.columns]
    if keys:
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(path)
    )
    return path


def read_snapshot(spark: SparkSession, root: str, name: str, as_of) -> DataFrame:
    """Read back the ``as_of`` snapshot of ``name`` (partition pruning on ``as_of``)."""
    day = _as_date(as_of)
    return (
        spark.read.parquet(os.path.join(root, name))
        .where(F.col("as_of") == F.lit(day))
        .drop("as_of")
    )


def _versions(spark: SparkSession, path: str) -> list[int]:
    names = list_names(spark, path) if path_exists(spark, path) else []
    return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path``; return the version's folder.

    Spark marks a finished write with ``_SUCCESS``. A failed write leaves a
    folder without that mark, which readers skip.
    """
    taken = _versions(df.sparkSession, path)
    target = os.path.join(path, f"version={taken[-1] + 1 if taken else 1}")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(target)
    return target


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest complete version of the table at ``path``."""
    for version in reversed(_versions(spark, path)):
        folder = os.path.join(path, f"version={version}")
        if path_exists(spark, os.path.join(folder, "_SUCCESS")):
            return spark.read.parquet(folder)
    raise FileNotFoundError(f"no complete version under {path}")
