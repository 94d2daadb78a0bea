"""Writers: layouts, ordering, refusal to overwrite, and failure on empty input."""

from __future__ import annotations

import glob
import os
from functools import reduce

import pytest
from pyspark.sql import functions as F

from barpanel.operators import frames as fr
from barpanel.operators import quality as qa
from barpanel.operators import yearly as yr
from barpanel.operators.series import clean_series
from barpanel.plans import frames as frame_jobs
from barpanel.plans import landing
from barpanel.plans import universe as universe_jobs
from panel_rows import bars_df, clean_bars


def test_quarantine_written_apart(spark, scratch):
    rows = [
        ("Q", "2024-01-02", 1, 2, 1, 1.5, 10),
        ("Q", "2024-01-03", 1, 2, 1, None, 10),
        ("Q", "2024-01-06", 1, 2, 1, 1.5, 10),
    ]
    clean, bad = f"{scratch}/clean", f"{scratch}/bad"
    qa.write_quarantine(bars_df(spark, rows), clean, bad)
    assert spark.read.parquet(clean).count() == 1
    reasons = sorted(r["reason"] for r in spark.read.parquet(bad).collect())
    assert reasons == ["null_field", "weekend"]
    with pytest.raises(Exception):
        qa.write_quarantine(bars_df(spark, rows), clean, bad)


def test_select_universe_outputs(spark, sf001, scratch):
    paths = universe_jobs.run_select_universe(spark, sf001, scratch)
    csv = universe_jobs.read_universe(spark, paths["universe"])
    assert csv.columns == ["ticker"]
    expected = {r["ticker"] for r in universe_jobs.select_universe_job(spark, sf001).collect()}
    assert {r["ticker"] for r in csv.collect()} == expected
    exported = spark.read.parquet(paths["bars"])
    assert {r["ticker"] for r in exported.select("ticker").distinct().collect()} == expected
    # Files in name order hold rows sorted by ticker, then date.
    ordered = [(r["ticker"], r["date"]) for r in exported.collect()]
    files = sorted(f for f in os.listdir(paths["bars"]) if f.endswith(".parquet"))
    in_file_order = []
    for f in files:
        part = spark.read.parquet(os.path.join(paths["bars"], f)).collect()
        in_file_order += [(r["ticker"], r["date"]) for r in part]
    assert in_file_order == sorted(ordered)


def test_samples_need_a_frame(spark, scratch):
    short = fr.training_samples(fr.frame_features(clean_series(clean_bars(spark, "S", 10))))
    with pytest.raises(ValueError):
        frame_jobs.write_samples(short, f"{scratch}/samples")
    good = fr.training_samples(fr.frame_features(clean_series(clean_bars(spark, "S", 12))), 5)
    frame_jobs.write_samples(good, f"{scratch}/samples")
    back = frame_jobs.read_samples(spark, f"{scratch}/samples")
    assert back.schema["x"].dataType.simpleString() == "array<array<float>>"
    assert back.count() == 2


def test_yearly_windows_layout(spark, scratch):
    # 22 weekdays in December 2019 (a short year) and 58 in 2020.
    bars = clean_bars(spark, "Y", 80, start="2019-12-02")
    windows = yr.yearly_windows(yr.window_features(clean_series(bars), 30), 30)
    yr.write_yearly_windows(windows, f"{scratch}/windows")
    kinds = sorted(d for d in os.listdir(f"{scratch}/windows") if d.startswith("kind="))
    assert kinds == ["kind=remainder", "kind=window"]
    assert spark.read.parquet(f"{scratch}/windows").count() == windows.count()


def test_yearly_windows_files_are_few(spark, scratch):
    tickers = [clean_bars(spark, f"T{i}", 600, start="2018-01-01") for i in range(6)]
    bars = reduce(lambda a, b: a.unionByName(b), tickers).repartition(40)
    windows = yr.yearly_windows(yr.window_features(clean_series(bars), 200), 200).repartition(40, "start_date")
    yr.write_yearly_windows(windows, f"{scratch}/windows")
    folders = glob.glob(f"{scratch}/windows/kind=*/year=*")
    files = glob.glob(f"{scratch}/windows/kind=*/year=*/*.parquet")
    assert len(folders) > 2
    assert len(files) < len(folders) + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_incremental_rows_append(spark, scratch):
    table = f"{scratch}/features"
    first = clean_bars(spark, "A", 5)
    assert landing.append_feature_rows(first, table) == 5
    assert landing.append_feature_rows(first.limit(0), table) == 0
    assert landing.append_feature_rows(first.where(F.col("close") > 0).limit(2), table) == 2
    assert spark.read.parquet(table).count() == 7
