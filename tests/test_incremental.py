"""Incremental features and streamed merges equal their step-by-step counterparts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from barpanel.operators import merge as mg
from barpanel.operators.features import price_action_features
from barpanel.operators.series import clean_series
from barpanel.plans import frames, landing_sql
from barpanel.sources.tables import read_bars, read_landed
from barpanel.streaming.daily_merge import merged_table, start_daily_merge
from panel_rows import assert_frames_match, clean_bars, duck


def test_incremental_features_equal_a_full_recompute(spark):
    """One ticker trades daily, one fell silent for months before the new day, one is new, one has no new row."""
    bars = clean_bars(spark, "DAILY", 320).unionByName(clean_bars(spark, "IDLE", 250))
    bars = bars.unionByName(clean_bars(spark, "SILENT", 320).where("date < '2020-10-01' OR date > '2021-03-15'"))
    bars = bars.unionByName(clean_bars(spark, "NEW", 320).where("date > '2021-03-10'"))
    mark = dt.date(2021, 3, 15)
    base, delta = bars.where(F.col("date") <= F.lit(mark)), bars.where(F.col("date") > F.lit(mark))
    base = base.unionByName(base.limit(1))
    mark = mg.high_water_mark(base)
    got = price_action_features(mg.incremental_series(base, delta, mark)).where(F.col("date") > F.lit(mark))
    full = price_action_features(clean_series(base.unionByName(delta))).where(F.col("date") > F.lit(mark))
    assert_frames_match(got, full.toPandas(), ["ticker", "date"], tol=0)
    assert {r["ticker"] for r in got.select("ticker").distinct().collect()} == {"DAILY", "SILENT"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_merge_equals_one_by_one_walk(spark, data_root, scratch, folder):
    """Deliveries land in three waves; the stream stops and starts again between them."""
    root = os.path.join(data_root, folder)
    base, landed = read_bars(spark, root), read_landed(spark, root)
    times = sorted(r["landed_at"] for r in landed.select("landed_at").distinct().collect())
    cuts = [times[0], times[len(times) // 3], times[2 * len(times) // 3], times[-1] + dt.timedelta(seconds=1)]
    for low, high in zip(cuts[:-1], cuts[1:]):
        wave = landed.where((F.col("landed_at") >= F.lit(low)) & (F.col("landed_at") < F.lit(high)))
        wave.write.mode("append").parquet(f"{scratch}/landing")
        start_daily_merge(spark, f"{scratch}/landing", base, f"{scratch}/appended", f"{scratch}/ckpt", 1000).awaitTermination()
    keys = ["ticker", "date", "lastupdated", "close", "open", "high", "low", "volume", "closeadj", "closeunadj"]
    assert_frames_match(
        merged_table(spark, base, f"{scratch}/appended"), duck(root, landing_sql.STREAM_DAILY_MERGE_SQL), keys
    )


def test_frames_load_past_an_unreadable_file(spark, sf001, scratch):
    stored = frames.frame_features_job(spark, sf001).where("ticker IS NOT NULL")
    from barpanel.operators.frames import FRAME_COLUMNS, number_frames

    numbered = number_frames(stored, 100).select(*FRAME_COLUMNS)
    frames.write_frames(numbered, f"{scratch}/frames")
    expected = numbered.where("kind = 'frame'").toPandas()
    assert_frames_match(frames.load_frames(spark, f"{scratch}/frames", 100), expected, ["ticker", "date"])
    folder = f"{scratch}/frames/size=100/kind=frame"
    assert frames.unreadable_frame_files(spark, f"{scratch}/frames", 100) == []
    # A made-up damaged file.
    with open(f"{folder}/part-damaged.parquet", "w") as out:
        out.write("not a table")
    (damaged,) = frames.unreadable_frame_files(spark, f"{scratch}/frames", 100)
    assert damaged.endswith("part-damaged.parquet")
    assert frames.load_frames(spark, f"{scratch}/frames", 100).count() == len(expected)
