"""Streaming CSV ingest: each downloaded file is parsed once, restarts included.

The landing folder receives files of CSV lines (``file_name, line_no, line``),
each holding every line of one downloaded CSV, so a micro-batch always sees a
file's header together with its data lines. Each batch is parsed with the
batch parser and written under ``batch_id=<id>``, replacing whatever an
earlier attempt of the same batch left: the file source logs a batch's files
before running it, so a batch replayed after a failure covers the same files
and rewrites the same output, and the checkpoint never skips or repeats one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barpanel.sources import csv_lines
from barpanel.sources.tables import RAW_LINES_SCHEMA


def _write_batch(out: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = csv_lines.classify_lines(batch).persist()
        try:
            valid = classified.where(F.col("valid")).select(*csv_lines.PARSED_COLUMNS)
            bad = classified.where(~F.col("valid")).select("file_name", "line_no", "line")
            valid.write.mode("overwrite").partitionBy("date").parquet(os.path.join(out, f"batch_id={batch_id}"))
            bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch_id={batch_id}"))
        finally:
            classified.unpersist()

    return write


def start_csv_ingest(
    spark: SparkSession,
    landing: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start ingesting every file in ``landing`` not yet taken; stops when caught up."""
    source = (
        spark.readStream.schema(RAW_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )
    return (
        source.writeStream.foreachBatch(_write_batch(out, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The ingested rows, one per valid data line, in the parsed-bar schema."""
    return spark.read.parquet(out).select(*csv_lines.PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined lines with file name and line number."""
    return spark.read.parquet(quarantine).select("file_name", "line_no", "line")
