"""Daily loading jobs: landed-file scans, merges, CSV ingest and metric appends.

The ``*_job(spark, root)`` functions state each result as a DataFrame over
the stored tables without writing anything. The ``run_*`` functions perform
the corresponding writes against a table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barpanel.config import path_exists
from barpanel.operators import merge as mg
from barpanel.operators.features import price_action_features
from barpanel.sources import csv_lines
from barpanel.sources.snapshots import read_version, write_version
from barpanel.sources.tables import BAR_COLUMNS, BARS_SCHEMA, read_bars, read_landed, read_metrics, read_raw_lines


def scan_daily_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed files dated after the base's high-water mark, one row per file name."""
    mark = mg.high_water_mark(read_bars(spark, root, ["date"]))
    return mg.scan_daily_files(read_landed(spark, root), mark)


def refresh_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """The base bars after appending the landed delta above the mark."""
    return mg.refresh_bars(read_bars(spark, root), read_landed(spark, root))


def ignored_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows at or before the mark that differ from the base."""
    return mg.ignored_corrections(read_bars(spark, root), read_landed(spark, root))


def restate_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """The base bars brought to their newest published version."""
    return mg.restate_bars(read_bars(spark, root), read_landed(spark, root))


def append_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table after appending newer update rows."""
    return mg.append_metrics(read_metrics(spark, root), read_metrics(spark, root, "metric_updates"))


def incremental_price_action_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Price-action features for the dates the landed delta adds above the mark."""
    base = read_bars(spark, root)
    mark = mg.high_water_mark(base)
    delta = mg.merge_delta(read_landed(spark, root), mark)
    feats = price_action_features(mg.incremental_series(base, delta, mark))
    return feats if mark is None else feats.where(F.col("date") > F.lit(mark))


def stream_daily_merge_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Per landed delivery, in landing order: the mark it finds and rows appended or ignored."""
    from barpanel.streaming.daily_merge import delivery_audit

    mark = mg.high_water_mark(read_bars(spark, root, ["date"]))
    return delivery_audit(read_landed(spark, root), mark)


def ingest_daily_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid rows of the downloaded CSV lines."""
    return csv_lines.ingest_daily_csv(read_raw_lines(spark, root))


def daily_update_delta(lines: DataFrame, mark) -> DataFrame:
    """Valid parsed bars dated after ``mark``, as bar columns, exact copies collapsed."""
    parsed = csv_lines.ingest_daily_csv(lines)
    keep = parsed if mark is None else parsed.where(F.col("date") > F.lit(mark))
    return keep.select(*BAR_COLUMNS).distinct()


def daily_update_job(spark: SparkSession, root: str) -> DataFrame:
    """The delta the daily CSV update appends to the base bars."""
    mark = mg.high_water_mark(read_bars(spark, root, ["date"]))
    return daily_update_delta(read_raw_lines(spark, root), mark)


# ---------------------------------------------------------------- writers


def ensure_table(spark: SparkSession, path: str, schema=BARS_SCHEMA) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def append_delta(delta: DataFrame, path: str) -> int:
    """Append ``delta`` to the table at ``path`` in one write job; return the rows appended.

    The delta is checkpointed first, so the rows counted are the rows
    written and the append itself is a single job whose files become visible
    at job commit: a failed run publishes nothing. An empty delta writes
    nothing.
    """
    from barpanel.config import checkpoint_root

    checkpoint_root(delta.sparkSession)
    staged = delta.checkpoint()
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(path)
    return n


def run_refresh_bars(spark: SparkSession, table: str, landed: DataFrame) -> int:
    """Append the landed delta above the table's mark to ``table``; return rows appended.

    Creates the table if absent. Rerunning on the same landed files appends
    nothing.
    """
    # A missing base table takes the landed files' own bar schema.
    ensure_table(spark, table, landed.select(*BAR_COLUMNS).schema)
    base = spark.read.parquet(table)
    mark = mg.high_water_mark(base)
    return append_delta(mg.merge_delta(landed, mark), table)


def run_restate_bars(spark: SparkSession, table: str, landed: DataFrame) -> dict[str, int]:
    """Replace the versioned bar table at ``table`` by its restatement; return the number of bars by change.

    The new version becomes visible only when it is complete, so a failed run
    leaves the old one in place. When nothing is restated or added and no bar
    is repeated, no version is written.
    """
    base = read_version(spark, table)
    restated = mg.restate_bars(base, landed)
    changes = {r["change"]: r["count"] for r in restated.groupBy("change").count().collect()}
    if changes.get("kept", 0) != base.count() or len(changes) > 1:
        write_version(restated.select(*BAR_COLUMNS), table)
    return changes


def run_append_metrics(spark: SparkSession, table: str, updates: DataFrame) -> int:
    """Append update rows dated after the metrics table's mark; fails on an empty table."""
    base = spark.read.parquet(table)
    return append_delta(mg.metric_delta(base, updates), table)


def run_ingest_daily_csv(spark: SparkSession, lines: DataFrame, out: str, quarantine: str) -> int:
    """Ingest CSV lines: valid rows appended partitioned by date, invalid lines quarantined.

    Lines already ingested (same file name and line number) are skipped, so
    ingesting the same files again adds nothing. Returns the rows added.
    """
    from barpanel.config import checkpoint_root

    checkpoint_root(spark)
    classified = csv_lines.classify_lines(lines).checkpoint()
    parsed = classified.where(F.col("valid")).select(*csv_lines.PARSED_COLUMNS)
    bad = classified.where(~F.col("valid")).select("file_name", "line_no", "line")
    if path_exists(spark, out):
        done = spark.read.parquet(out).select("file_name", "line_no")
        parsed = parsed.join(done, ["file_name", "line_no"], "left_anti")
    if path_exists(spark, quarantine):
        seen = spark.read.parquet(quarantine).select("file_name", "line_no")
        bad = bad.join(seen, ["file_name", "line_no"], "left_anti")
    parsed = parsed.checkpoint()
    n = parsed.count()
    if n:
        parsed.write.mode("append").partitionBy("date").parquet(out)
    bad.write.mode("append").parquet(quarantine)
    return n


def run_daily_update(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> int:
    """Parse CSV lines and append their valid bars above the table's mark; return rows appended."""
    ensure_table(spark, table)
    mark = mg.high_water_mark(spark.read.parquet(table))
    bad = csv_lines.parse_csv_lines(lines)[1]
    if path_exists(spark, quarantine):
        seen = spark.read.parquet(quarantine).select("file_name", "line_no")
        bad = bad.join(seen, ["file_name", "line_no"], "left_anti")
    bad.write.mode("append").parquet(quarantine)
    return append_delta(daily_update_delta(lines, mark), table)


def append_feature_rows(features: DataFrame, path: str) -> int:
    """Append newly computed feature rows to a stored feature table."""
    return append_delta(features, path)
