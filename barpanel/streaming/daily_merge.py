"""Streaming daily merge: each landed delivery is applied once, in landing order.

A delivery is all rows with one ``(file_name, landed_at)``. Deliveries are
applied in ``landed_at`` order (ties by file name). Each appends its rows
dated after the current mark, without the file columns and with exact
copies inside the delivery collapsed; afterwards the mark is the greatest
date in the table. So a file landing after a newer one, a re-sent file and a
late correction all add nothing.

The mark before a delivery is the running maximum of the starting mark and
the greatest dates of the deliveries before it (appending rows above the mark
moves the mark to their greatest date). A micro-batch holding several
deliveries therefore needs no loop: one window over the batch's deliveries,
in landing order, yields each delivery's mark.

The base table is never rewritten. Appends go to an append-only folder,
one ``batch_id=<id>`` partition per micro-batch, overwritten if the batch is
replayed. A batch reads the mark from the base and from earlier batches only,
so a replay computes exactly what the first attempt did.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barpanel.config import has_data_files
from barpanel.sources.tables import BAR_COLUMNS, LANDED_SCHEMA


def delivery_marks(rows: DataFrame, mark) -> DataFrame:
    """One row per delivery: ``file_name, landed_at`` and ``_mark``, the mark it finds.

    A window over the deliveries (one row each, not over their rows) in
    landing order: the table has as many rows as files ever delivered.
    """
    deliveries = rows.groupBy("file_name", "landed_at").agg(F.max("date").alias("_max_date"))
    order = Window.orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    start = F.lit(mark).cast("date")
    return deliveries.select(
        "file_name",
        "landed_at",
        F.greatest(start, F.max("_max_date").over(order)).alias("_mark"),
    )


def delivery_audit(rows: DataFrame, mark) -> DataFrame:
    """Per delivery, in landing order: the mark it finds, its rows, and how many it appends or ignores.

    ``appended`` counts distinct rows dated after the mark (what the merge
    writes); ``ignored`` counts rows at or before it (late corrections,
    re-sent files, back-dated restatements).
    """
    marks = delivery_marks(rows, mark)
    tagged = rows.join(marks, ["file_name", "landed_at"])
    fresh = F.col("_mark").isNull() | (F.col("date") > F.col("_mark"))
    counts = tagged.groupBy("file_name", "landed_at", "_mark").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~fresh).alias("ignored"),
    )
    appended = (
        tagged.where(fresh)
        .select("file_name", "landed_at", *BAR_COLUMNS)
        .distinct()
        .groupBy("file_name", "landed_at")
        .agg(F.count(F.lit(1)).alias("appended"))
    )
    return counts.join(appended, ["file_name", "landed_at"], "left").select(
        "file_name",
        "landed_at",
        F.col("_mark").alias("mark_before"),
        "rows",
        F.coalesce(F.col("appended"), F.lit(0)).cast("bigint").alias("appended"),
        "ignored",
    )


def apply_deliveries(rows: DataFrame, mark) -> DataFrame:
    """The rows that deliveries in ``rows`` append, given the mark before the first one."""
    marks = delivery_marks(rows, mark)
    joined = rows.join(marks, ["file_name", "landed_at"])
    kept = joined.where(F.col("_mark").isNull() | (F.col("date") > F.col("_mark")))
    return kept.select("file_name", "landed_at", *BAR_COLUMNS).distinct().select(*BAR_COLUMNS)


def _appended(spark: SparkSession, append_dir: str) -> DataFrame | None:
    if not has_data_files(spark, append_dir):
        return None
    return spark.read.parquet(append_dir)


def current_mark(spark: SparkSession, base_mark, append_dir: str, before_batch: int):
    """The greater of the base's mark and the latest date appended by batches before ``before_batch``."""
    appended = _appended(spark, append_dir)
    if appended is None:
        return base_mark
    latest = appended.where(F.col("batch_id") < before_batch).agg(F.max("date")).first()[0]
    return max((d for d in (base_mark, latest) if d is not None), default=None)


def _write_batch(base_mark, append_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        mark = current_mark(batch.sparkSession, base_mark, append_dir, before_batch=batch_id)
        added = apply_deliveries(batch, mark)
        added.write.mode("overwrite").parquet(os.path.join(append_dir, f"batch_id={batch_id}"))

    return write


def start_daily_merge(
    spark: SparkSession,
    landing: str,
    base: DataFrame,
    append_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start merging every delivery file in ``landing`` not yet taken; stops when caught up.

    Files are taken oldest first, and all files of a delivery must fall into
    one micro-batch. The base never changes, so its mark is read once.
    """
    base_mark = base.agg(F.max("date")).first()[0]
    source = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )
    return (
        source.writeStream.foreachBatch(_write_batch(base_mark, append_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def merged_table(spark: SparkSession, base: DataFrame, append_dir: str) -> DataFrame:
    """The base rows with their multiplicity plus every appended row."""
    appended = _appended(spark, append_dir)
    out = base.select(*BAR_COLUMNS)
    if appended is not None:
        out = out.unionByName(appended.select(*BAR_COLUMNS))
    return out
