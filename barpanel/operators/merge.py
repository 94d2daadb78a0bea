"""Incremental loading: daily files above a high-water mark, metric appends.

The base bars grow by appending. The high-water mark ``M`` is the base's
greatest date, read once per run. A landed daily file is a candidate when the
date in its name is after ``M``; its rows dated after ``M`` form the delta,
with exact copies collapsed across the whole delta so that a re-sent file adds
nothing. Landed rows dated at or before ``M`` (late corrections, the bulk
restatement) are never merged; :func:`ignored_corrections` audits them.

Rerunning a merge on its own output adds nothing, because the mark has moved
past every delta row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barpanel.operators.series import clean_series
from barpanel.sources.tables import BAR_COLUMNS, BAR_VALUES, METRICS_COLUMNS

FILE_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def high_water_mark(df: DataFrame, column: str = "date") -> dt.date | None:
    """The table's greatest date (a scalar); ``None`` for an empty table."""
    return df.agg(F.max(column)).first()[0]


def file_date(file_name: Column) -> Column:
    """The ``YYYY-MM-DD`` date embedded in a file name; fails the job when there is none."""
    text = F.regexp_extract(file_name, FILE_DATE_PATTERN, 1)
    parsed = F.try_to_date(F.when(text != "", text), "yyyy-MM-dd")
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("no YYYY-MM-DD date in file name: "), file_name)).cast("date")
    )


def require_dated_names(landed: DataFrame) -> None:
    """Fail if any file name lacks a date.

    A check of its own, over the name column only: inside the merge, the
    optimizer may drop or postpone it for files whose rows it filters out.
    """
    undated = F.try_to_date(F.regexp_extract("file_name", FILE_DATE_PATTERN, 1), "yyyy-MM-dd").isNull()
    if found := landed.select("file_name").where(undated).first():
        raise ValueError(f"no YYYY-MM-DD date in file name: {found.file_name}")


def _after(col: Column, mark) -> Column:
    return F.lit(True) if mark is None else col > F.lit(mark)


def scan_daily_files(landed: DataFrame, mark) -> DataFrame:
    """The landed files the next merge would take, one row per file name.

    Columns: file_name, file_date, first_landed_at, deliveries (distinct
    landing times), rows (all rows, repeats counted), min_row_date,
    max_row_date.
    """
    with_date = landed.withColumn("file_date", file_date(F.col("file_name")))
    return (
        with_date.where(_after(F.col("file_date"), mark))
        .groupBy("file_name", "file_date")
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            F.countDistinct("landed_at").alias("deliveries"),
            F.count(F.lit(1)).alias("rows"),
            F.min("date").alias("min_row_date"),
            F.max("date").alias("max_row_date"),
        )
    )


def merge_delta(landed: DataFrame, mark) -> DataFrame:
    """Rows of candidate files dated after ``mark``, as bar columns, copies collapsed.

    Rows that share only ticker and date all stay; ``mark=None`` (an empty
    base) takes every row. Every file name is validated, candidate or not.
    """
    require_dated_names(landed)
    candidates = landed.withColumn("file_date", file_date(F.col("file_name"))).where(
        _after(F.col("file_date"), mark) & _after(F.col("date"), mark)
    )
    return candidates.select(*BAR_COLUMNS).distinct()


def refresh_bars(base: DataFrame, landed: DataFrame, mark=...) -> DataFrame:
    """The base bars with every row and multiplicity, plus the delta above the mark."""
    if mark is ...:
        mark = high_water_mark(base)
    return base.select(*BAR_COLUMNS).unionByName(merge_delta(landed, mark))


def ignored_corrections(base: DataFrame, landed: DataFrame, mark=...) -> DataFrame:
    """Landed rows at or before the mark that the base does not hold exactly.

    Exact repeats (ignoring ``landed_at``) are collapsed; a row is reported
    when no base row has the same ticker and date and equal values in all
    nine other columns (NULL equals NULL). ``base_rows`` counts base rows on
    that ticker and date.
    """
    if mark is ...:
        mark = high_water_mark(base)
    if mark is None:
        return landed.select("file_name", *BAR_COLUMNS).limit(0).withColumn("base_rows", F.lit(0).cast("bigint"))
    old = landed.where(F.col("date") <= F.lit(mark)).select("file_name", *BAR_COLUMNS).distinct()
    # Only base rows on a landed ticker and date matter; the rest never reaches a shuffle by all columns.
    base = base.join(old.select("ticker", "date"), ["ticker", "date"], "left_semi")
    base_rows = base.select(*BAR_COLUMNS).distinct().alias("b")
    same = [F.col(f"o.{c}") == F.col(f"b.{c}") for c in ("ticker", "date")] + [
        F.col(f"o.{c}").eqNullSafe(F.col(f"b.{c}")) for c in BAR_VALUES
    ]
    unmatched = old.alias("o").join(base_rows, same, "left_anti")
    counts = base.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("base_rows"))
    return unmatched.join(counts, ["ticker", "date"], "left").select(
        "file_name", *BAR_COLUMNS, F.coalesce(F.col("base_rows"), F.lit(0)).cast("bigint").alias("base_rows")
    )


def restate_bars(base: DataFrame, landed: DataFrame) -> DataFrame:
    """The newest published version of every bar, one row per (ticker, date).

    All rows of both tables compete, whatever their date or file: the latest
    ``lastupdated`` wins, then a base row over a landed one, then the latest
    delivery, then the larger values. The winner is taken whole. ``change``
    tells whether it was "kept" from the base, "restated" by a landed row, or
    "added" because the base lacks that ticker and date.

    A ``max`` over a struct in that order, so copies of a bar combine before
    the shuffle.
    """
    ties = ["close", "open", "high", "low", "volume", "closeadj", "closeunadj"]
    stored = base.select(*BAR_COLUMNS).withColumns(
        {"_stored": F.lit(True), "landed_at": F.lit(None).cast(landed.schema["landed_at"].dataType)}
    )
    candidates = stored.unionByName(landed.select(*BAR_COLUMNS, "landed_at").withColumn("_stored", F.lit(False)))
    best = candidates.groupBy("ticker", "date").agg(
        F.max(F.struct("lastupdated", "_stored", "landed_at", *ties)).alias("_best"),
        F.max("_stored").alias("_known"),
    )
    change = F.when(F.col("_best._stored"), "kept").when(F.col("_known"), "restated").otherwise("added")
    return best.select("ticker", "date", *[f"_best.{c}" for c in BAR_VALUES], change.alias("change"))


def append_metrics(metrics: DataFrame, updates: DataFrame, mark=...) -> DataFrame:
    """Metrics plus update rows dated after the metrics' latest date; nothing deduplicated.

    Columns bind by name. An empty metrics table is an error.
    """
    if mark is ...:
        mark = high_water_mark(metrics)
    if mark is None:
        raise ValueError("the metrics table is empty; refusing to append without a high-water mark")
    delta = updates.select(*METRICS_COLUMNS).where(F.col("date") > F.lit(mark))
    return metrics.select(*METRICS_COLUMNS).unionByName(delta)


def metric_delta(metrics: DataFrame, updates: DataFrame) -> DataFrame:
    """Only the update rows :func:`append_metrics` would add."""
    mark = high_water_mark(metrics)
    if mark is None:
        raise ValueError("the metrics table is empty; refusing to append without a high-water mark")
    return updates.select(*METRICS_COLUMNS).where(F.col("date") > F.lit(mark))


LOOKBACK_ROWS = 21
# Calendar days that hold the lookback of a ticker that trades every day, holidays included.
RECENT_DAYS = 45


def incremental_series(base: DataFrame, delta: DataFrame, mark, lookback: int = LOOKBACK_ROWS) -> DataFrame:
    """The clean series needed to compute features for dates after ``mark``, the base's greatest date.

    Trailing features reach back at most ``lookback`` rows. Most tickers have
    them in the last few weeks, so only those are read, by a date filter that
    reaches the scan. Tickers in the delta with fewer recent dates (halted or
    thinly traded ones) get their older history too. The rows after the mark
    therefore equal a full recompute.
    """
    delta = delta.select(*BAR_COLUMNS)
    if mark is None:
        return clean_series(base.select(*BAR_COLUMNS).unionByName(delta))
    since = F.lit(mark - dt.timedelta(days=max(RECENT_DAYS, 2 * lookback)))
    recent = base.where(F.col("date") >= since).select(*BAR_COLUMNS)
    # A set of dates is bounded by the days read, and takes one shuffle where a distinct count takes two.
    ready = recent.groupBy("ticker").agg(F.size(F.collect_set("date")).alias("_days")).where(F.col("_days") >= lookback)
    sparse = delta.select("ticker").distinct().join(ready, "ticker", "left_anti")
    older = base.where(F.col("date") < since).select(*BAR_COLUMNS).join(sparse, "ticker", "left_semi")
    return clean_series(recent.unionByName(older).unionByName(delta))
