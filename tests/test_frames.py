"""Frame, sample and yearly-window boundaries on small built series."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from barpanel.operators import frames as fr
from barpanel.operators import yearly as yr
from barpanel.operators.series import clean_series
from barpanel.plans import frames as jobs
from panel_rows import bars_df, clean_bars


@pytest.mark.parametrize("n,frames,samples,rest", [(251, 0, 0, 0), (252, 1, 0, 0), (253, 1, 1, 1)])
def test_frame_counts(spark, n, frames, samples, rest):
    channels = fr.frame_features(clean_series(clean_bars(spark, "F", n)))
    assert fr.tumbling_frames(channels).select("frame_id").distinct().count() == frames
    assert fr.training_samples(channels).count() == samples
    assert fr.frame_remainder(channels).count() == rest


def test_frames_plus_remainder_rebuild_series(spark):
    channels = fr.frame_features(clean_series(clean_bars(spark, "F", 40)))
    both = fr.tumbling_frames(channels, 7).unionByName(fr.frame_remainder(channels, 7))
    assert both.count() == 40
    assert both.select("date").distinct().count() == 40
    sizes = {r["frame_id"]: r["count"] for r in both.groupBy("frame_id").count().collect()}
    assert sizes == {0: 7, 1: 7, 2: 7, 3: 7, 4: 7, 5: 5}


def test_sample_needs_positive_next_price(spark):
    bars = clean_bars(spark, "F", 6).withColumn(
        "closeadj", F.when(F.col("date") == F.lit(dt.date(2020, 1, 7)), 0.0).otherwise(F.col("closeadj"))
    )
    samples = fr.training_samples(fr.frame_features(clean_series(bars)), 2).collect()
    # Frame 1 ends on 2020-01-06 and the next adjusted close is 0; frame 2 has no next row.
    assert [s["frame_id"] for s in samples] == [0]


def test_missing_cells_counted(spark):
    bars = clean_bars(spark, "F", 5).withColumn(
        "closeadj", F.when(F.col("date") == F.lit(dt.date(2020, 1, 3)), None).otherwise(F.col("closeadj"))
    )
    samples = fr.training_samples(fr.frame_features(clean_series(bars)), 2)
    row = fr.missing_cell_count(samples, 2).collect()[0]
    # Only frame 1 is labelled; its first row (2020-01-03) lacks a log return and a price ratio.
    assert (row["samples"], row["cells"], row["missing_cells"]) == (1, 6, 2)


def _year_rows(year: int, n: int, start_index: int):
    d = dt.date(year, 1, 1)
    out = []
    while len(out) < n:
        if d.weekday() < 5:
            i = start_index + len(out)
            c = 30 + (i % 5) * 0.3 + i * 0.01
            out.append(("Y", d, c, c + 0.2, c - 0.2, c, 1000.0 + i * 3 + (i % 4)))
        d += dt.timedelta(days=1)
    return out


def test_year_window_boundaries(spark):
    rows = _year_rows(2019, 30, 0) + _year_rows(2020, 4, 30) + _year_rows(2021, 5, 34) + _year_rows(2022, 6, 39)
    channels = yr.window_features(clean_series(bars_df(spark, rows)), 5)
    windows = yr.sliding_windows(channels, 5)
    per_year = {r["year"]: r["count"] for r in windows.groupBy("year").count().collect()}
    assert per_year == {2019: 5, 2022: 1}
    assert all(len(r["x"]) == 5 and len(r["x"][0]) == 3 for r in windows.collect())
    rest = yr.year_remainder(channels, 5).collect()
    assert [(r["year"], len(r["x"])) for r in rest] == [(2020, 4)]
    first = windows.where(F.col("year") == 2022).collect()[0]
    assert first["start_date"] == min(r[1] for r in rows if r[1].year == 2022)
    cov = {r["year"]: (r["band"], r["windows"]) for r in yr.ticker_year_coverage(channels, 5).collect()}
    assert cov == {2019: ("above", 25), 2020: ("below", 0), 2021: ("at", 0), 2022: ("above", 1)}


def test_window_matrix_rows_in_date_order(spark):
    rows = _year_rows(2019, 60, 0)
    channels = yr.window_features(clean_series(bars_df(spark, rows)), 10)
    w = yr.sliding_windows(channels, 10).orderBy("start_date").collect()
    ch = channels.orderBy("date").collect()
    by_date = [r["log_return"] for r in ch]
    start = [r["date"] for r in ch].index(w[0]["start_date"])
    assert [v[0] for v in w[0]["x"]] == pytest.approx(by_date[start : start + 10])


def test_training_set_on_stored_tables(spark, sf001):
    samples = jobs.build_training_set_job(spark, sf001)
    frames = jobs.tumbling_frames_job(spark, sf001)
    assert samples.count() <= frames.select("ticker", "frame_id").distinct().count()
    row = samples.orderBy("ticker", "frame_id").first()
    assert len(row["x"]) == 252 and all(len(v) == 3 for v in row["x"])
    assert row["x"][-1][0] == pytest.approx(row["y"], rel=1e-6)


def test_stored_frames_round_trip(spark, sf001, scratch):
    frames = jobs.tumbling_frames_job(spark, sf001).unionByName(jobs.frame_remainder_job(spark, sf001))
    path = f"{scratch}/frames"
    jobs.write_frames(frames, path)
    back = jobs.load_frames(spark, path)
    assert back.count() == jobs.tumbling_frames_job(spark, sf001).count()
    folders = sorted(os.path.relpath(d, path) for d, below, _ in os.walk(path) if not below)
    assert folders == ["size=252/kind=frame", "size=252/kind=remainder"]
    files = sorted(glob.glob(f"{path}/size=252/kind=frame/*.parquet"))
    tickers = [[r[0] for r in spark.read.parquet(f).select("ticker").collect()] for f in files]
    assert sum(tickers, []) == sorted(sum(tickers, []))
    with pytest.raises(FileNotFoundError):
        jobs.load_frames(spark, path, size=20)


def test_loaded_frames_replace_the_table(spark, scratch):
    frames = fr.number_frames(fr.frame_features(clean_series(clean_bars(spark, "R", 12))), 5).select(*fr.FRAME_COLUMNS)
    jobs.write_frames(frames, f"{scratch}/frames")
    loaded = jobs.load_frames(spark, f"{scratch}/frames", 5)
    for rows in (loaded, loaded.where("frame_id = 1")):
        jobs.replace_frames_table(rows, f"{scratch}/table", "frames_replaced")
        assert spark.table("frames_replaced").count() == rows.count()


def test_frame_files_take_ticker_from_path(spark, scratch):
    import pandas as pd

    from barpanel.plans.frames import load_frame_files

    for ticker, frames in (("AAA", 2), ("NA", 1)):
        folder = os.path.join(scratch, ticker, "frames_3")
        os.makedirs(folder)
        for i in range(frames):
            pdf = pd.DataFrame(
                {
                    "date": pd.to_datetime(["2024-01-02", "2024-01-03", "2024-01-04"]).date,
                    "log_return": [0.1, None, 0.3],
                    "volume_z": [0.0, 1.0, -1.0],
                    "price_norm": [1.0, 1.1, 1.2],
                }
            )
            pdf.to_parquet(os.path.join(folder, f"frame_{i:03d}.parquet"), index=False)
    # A deliberately corrupt file, made up for this test.
    with open(os.path.join(scratch, "AAA", "frames_3", "frame_009.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")
    got = load_frame_files(spark, scratch, 3)
    counts = {(r["ticker"], r["frame_id"]): r["count"] for r in got.groupBy("ticker", "frame_id").count().collect()}
    assert counts == {("AAA", 0): 3, ("AAA", 1): 3, ("NA", 0): 3}
    with pytest.raises(FileNotFoundError):
        load_frame_files(spark, scratch, 5)


def test_window_switches(spark):
    rows = _year_rows(2019, 30, 0) + _year_rows(2020, 4, 30) + _year_rows(2021, 5, 34) + _year_rows(2022, 6, 39)
    channels = yr.window_features(clean_series(bars_df(spark, rows)), 5)
    last = {r["year"]: r["count"] for r in yr.sliding_windows(channels, 5, include_last=True).groupBy("year").count().collect()}
    assert last == {2019: 6, 2021: 1, 2022: 2}
    whole = yr.sliding_windows(channels, 5, by_year=False)
    # 45 rows, starts 1..40; NULL-free once the 21-row volume mean exists (row 21 on).
    assert whole.count() == 40 - 20


def test_causal_channels_do_not_look_ahead(spark):
    bars = clean_bars(spark, "C", 30)
    full = fr.frame_features(clean_series(bars), causal=True)
    head = fr.frame_features(clean_series(bars.where(F.col("date") <= F.lit(dt.date(2020, 1, 28)))), causal=True)
    joined = full.join(head, ["ticker", "date"]).collect()
    assert len(joined) == head.count() > 0
    for r in full.join(head.withColumnsRenamed({c: c + "_h" for c in fr.CHANNELS}), ["ticker", "date"]).collect():
        for c in fr.CHANNELS:
            a, b = r[c], r[c + "_h"]
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, abs=1e-12)


def test_causal_samples_do_not_contain_label(spark):
    channels = fr.frame_features(clean_series(clean_bars(spark, "F", 40)), causal=True)
    samples = fr.training_samples(channels, 7).collect()
    assert samples
    for s in samples:
        assert s["x"][-1][0] != pytest.approx(s["y"], rel=1e-6)
