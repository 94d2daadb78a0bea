"""What was known when: versions of bars, and the metrics known on each bar's day.

Both walk the days on which something about a key became known and keep the
best record so far. Records of one day are merged before the shuffle, so a key
holds at most one row a day, however often a vendor repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barpanel.operators.series import KEY_PRIORITY
from barpanel.sources.tables import BAR_COLUMNS, BAR_VALUES

METRIC_VALUES = ["volumeavg1m", "volumeavg3m", "marketcap", "ev", "pe", "pb", "ps"]


def bars_as_known(base: DataFrame, landed: DataFrame) -> DataFrame:
    """Every version of every bar with the days from ``valid_from`` up to, not including, ``valid_to``.

    A stored bar is known from its ``lastupdated`` on, a landed one from its
    landing day if that is later. Among the rows known on a day, the version is
    the one that :func:`barpanel.operators.merge.restate_bars` takes. The
    current version has no ``valid_to``.
    """
    ties = [c for c in KEY_PRIORITY if c != "lastupdated"]
    landed_day = F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone()))
    stored = base.select(*BAR_COLUMNS, F.lit(True).alias("_stored"), F.col("lastupdated").alias("_known"))
    stored = stored.withColumn("landed_at", F.lit(None).cast(landed.schema["landed_at"].dataType))
    arrived = landed.select(
        *BAR_COLUMNS, F.lit(False).alias("_stored"), F.greatest("lastupdated", landed_day).alias("_known"), "landed_at"
    )
    daily = (
        stored.unionByName(arrived)
        .groupBy("ticker", "date", "_known")
        .agg(F.max(F.struct("lastupdated", "_stored", "landed_at", *ties)).alias("_best"))
    )
    days = Window.partitionBy("ticker", "date").orderBy("_known")
    version = daily.withColumn("_best", F.max("_best").over(days)).select(
        "ticker", "date", F.struct(*[f"_best.{c}" for c in BAR_VALUES]).alias("_bar"), "_known"
    )
    before = F.lag("_bar").over(days)
    changed = version.withColumn("_same", before.isNotNull() & before.eqNullSafe(F.col("_bar"))).where(~F.col("_same"))
    return changed.select(
        "ticker", "date", "_bar.*", F.col("_known").alias("valid_from"), F.lead("_known").over(days).alias("valid_to")
    )


def bars_with_known_metrics(bars: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every bar with the newest metric record known on its day; all columns NULL where there is none.

    A record is known once both its ``date`` and its ``lastupdated`` have come.
    The greatest ``date`` is newest, then the latest ``lastupdated``, then the
    larger values. A record is taken whole, NULLs included.
    """
    record = F.struct("date", "lastupdated", *METRIC_VALUES)
    learned = metrics.groupBy("ticker", F.greatest("date", "lastupdated").alias("_day")).agg(F.max(record).alias("_record"))
    asked = bars.select("ticker", F.col("date").alias("_day")).distinct().withColumn("_asked", F.lit(True))
    so_far = Window.partitionBy("ticker").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (
        asked.unionByName(learned, allowMissingColumns=True)
        .withColumn("_record", F.max("_record").over(so_far))
        .where(F.col("_asked") & F.col("_record").isNotNull())
        .select("ticker", F.col("_day").alias("date"), "_record")
    )
    return bars.select(*BAR_COLUMNS).join(known, ["ticker", "date"], "left").select(
        *BAR_COLUMNS,
        F.col("_record.date").alias("metrics_date"),
        F.date_diff("date", "_record.date").alias("metrics_age"),
        *[f"_record.{c}" for c in METRIC_VALUES],
    )
