"""Column helpers on the hand-computed five-row series."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barpanel.functions import div, pct_change, rolling_mean, rolling_pct_rank, rolling_std, rolling_zscore
from barpanel.operators.ema import with_macd
from barpanel.operators.features import compute_blocks
from barpanel.operators.frames import frame_features, training_samples, tumbling_frames, frame_remainder
from barpanel.operators.series import clean_series
from panel_rows import bars_df

AAA = [
    ("AAA", "2024-01-02", 10, 11, 9, 10, 100),
    ("AAA", "2024-01-03", 10, 12, 10, 11, 0),
    ("AAA", "2024-01-04", 12, 13, 11, 12, 0),
    ("AAA", "2024-01-05", 11, 11, 11, 11, 200),
    ("AAA", "2024-01-08", 12, 14, 12, 13, 300),
]


def _col(df, name):
    return [r[name] for r in df.orderBy("date").select(name).collect()]


def _close(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        elif math.isinf(w):
            assert g == w
        else:
            assert g == pytest.approx(w, abs=1e-6)


@pytest.fixture(scope="module")
def aaa(spark):
    return clean_series(bars_df(spark, AAA))


def test_pct_change(aaa):
    out = aaa.select("date", pct_change("close").alias("c"), pct_change("volume").alias("v"))
    _close(_col(out, "c"), [None, 0.1, 0.090909, -0.083333, 0.181818])
    _close(_col(out, "v"), [None, -1.0, None, math.inf, 0.5])


def test_rolling_statistics(aaa):
    out = aaa.select(
        "date",
        rolling_mean("close", 3).alias("m"),
        rolling_std("close", 3).alias("s"),
        rolling_zscore("close", 3).alias("z"),
        rolling_pct_rank("close", 3).alias("r"),
    )
    _close(_col(out, "m"), [None, None, 11, 11.333333, 12])
    _close(_col(out, "s"), [None, None, 1, 0.57735, 1])
    _close(_col(out, "z"), [None, None, 1, -0.57735, 1])
    _close(_col(out, "r"), [None, None, 1, 0.5, 1])


def test_ema(aaa):
    out = with_macd(aaa, fast=3, slow=3, signal=3)
    _close(_col(out, "ema_12"), [10, 10.5, 11.25, 11.125, 12.0625])


def test_ema_gap_rule(spark):
    # A NULL close keeps the average and widens the next step's decay.
    rows = [("G", f"2024-01-0{i + 1}", 1, 1, 1, c, 1) for i, c in enumerate([10.0, None, 13.0])]
    out = with_macd(clean_series(bars_df(spark, rows)), fast=3, slow=3, signal=3)
    a = 0.5
    b = (1 - a) ** 2
    expected = [10.0, 10.0, (b * 10.0 + a * 13.0) / (b + a)]
    _close(_col(out, "ema_12"), expected)


def test_ema_before_first_price_is_null(spark):
    rows = [("G", "2024-01-01", 1, 1, 1, None, 1), ("G", "2024-01-02", 1, 1, 1, 5.0, 1)]
    out = with_macd(clean_series(bars_df(spark, rows)))
    assert _col(out, "ema_26") == [None, 5.0]
    assert _col(out, "macd_hist") == [None, 0.0]


def test_body_share(aaa):
    out = compute_blocks(aaa, ["price_shape"])
    _close(_col(out, "body_pct_of_range"), [0, 0.5, 0, None, 0.5])


def test_division_rule(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (-2.0, 0.0), (None, 1.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(div("a", "b")).collect()]
    assert got == [math.inf, None, -math.inf, None, None, 1.5]


def test_forward_log_return_and_frames(aaa):
    channels = frame_features(aaa)
    _close(_col(channels, "log_return"), [0.09531, 0.087011, -0.087011, 0.167054, None])
    frames = tumbling_frames(channels, 2).orderBy("date").collect()
    assert [r["frame_id"] for r in frames] == [0, 0, 1, 1]
    rest = frame_remainder(channels, 2).collect()
    assert [(r["frame_id"], str(r["date"])) for r in rest] == [(2, "2024-01-08")]
    samples = training_samples(channels, 2).orderBy("frame_id").collect()
    assert [s["frame_id"] for s in samples] == [0, 1]
    assert samples[0]["y"] == pytest.approx(0.087011, abs=1e-6)
    assert samples[1]["y"] == pytest.approx(0.167054, abs=1e-6)
    # The label equals the frame's last log return: the documented leak.
    assert samples[1]["x"][-1][0] == pytest.approx(samples[1]["y"], abs=1e-6)


def test_ema_matches_pandas_recursion(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(11)
    rows = []
    expected = {}
    for t in ("P", "Q"):
        n = 300
        close = 50 + np.cumsum(rng.normal(size=n))
        close[[0, 1, 40, 41, 42, 150]] = np.nan
        dates = pd.bdate_range("2022-01-03", periods=n).date
        s = pd.Series(close)
        fast = s.ewm(span=12, adjust=False).mean()
        slow = s.ewm(span=26, adjust=False).mean()
        macd = fast - slow
        signal = macd.ewm(span=9, adjust=False).mean()
        expected[t] = (fast.to_numpy(), slow.to_numpy(), signal.to_numpy())
        rows += [(t, d, 1, 1, 1, None if np.isnan(c) else float(c), 1) for d, c in zip(dates, close)]
    out = with_macd(clean_series(bars_df(spark, rows)))
    for t in ("P", "Q"):
        got = out.where(F.col("ticker") == t).orderBy("date").select("ema_12", "ema_26", "macd_signal").collect()
        for j, name in enumerate(("ema_12", "ema_26", "macd_signal")):
            g = np.array([np.nan if r[name] is None else r[name] for r in got])
            e = expected[t][j]
            assert np.array_equal(np.isnan(g), np.isnan(e))
            assert np.allclose(g[~np.isnan(g)], e[~np.isnan(e)], rtol=1e-12, atol=1e-12)
