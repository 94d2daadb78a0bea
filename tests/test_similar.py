"""Similar histories against a search that compares every pair."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from barpanel.operators.series import clean_series
from barpanel.operators.similar import best_matches, similar_histories
from barpanel.plans import market
from barpanel.sources.tables import read_bars
from panel_rows import assert_frames_match, bars_df, weekdays

KEYS = ["ticker", "match_ticker", "match_start"]


def compare_all(series: pd.DataFrame, size: int, matches: int) -> pd.DataFrame:
    """The same result from ``ticker, date, closeadj`` rows, pair by pair."""
    known = series[series["closeadj"] > 0].sort_values(["ticker", "date"])
    tickers = {t: g.reset_index(drop=True) for t, g in known.groupby("ticker") if len(g) >= size}
    out = []
    for ticker, rows in tickers.items():
        newest, found = rows.iloc[-size:], []
        for other, past in tickers.items():
            for i in range(0, len(past) - size + 1, size):
                frame = past.iloc[i : i + size]
                if frame["date"].iloc[-1] >= newest["date"].iloc[0] or min(newest["closeadj"].nunique(), frame["closeadj"].nunique()) < 2:
                    continue
                r = np.corrcoef(np.log(newest["closeadj"]), np.log(frame["closeadj"]))[0, 1]
                after = past["closeadj"].get(i + size)
                follow = None if after is None else np.log(after / frame["closeadj"].iloc[-1])
                found.append((-round(r, 9), other, frame["date"].iloc[0], frame["date"].iloc[-1], r, follow))
        for _, other, start, end, r, follow in sorted(found, key=lambda f: f[:3])[:matches]:
            out.append((ticker, newest["date"].iloc[0], newest["date"].iloc[-1], other, start, end, r, follow))
    columns = ["ticker", "start_date", "end_date", "match_ticker", "match_start", "match_end", "similarity", "next_return"]
    return pd.DataFrame(out, columns=columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_bars(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    series = clean_series(read_bars(spark, root), ["ticker", "date", "closeadj"]).toPandas()
    found = market.similar_histories_job(spark, root)
    expected = compare_all(series, 252, 5)
    assert len(expected)
    assert_frames_match(found, expected, KEYS)


def test_many_blocks_constant_short_and_broken_histories(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k, ticker in enumerate("ABCDEFGH"):
        for i, day in enumerate(weekdays("2021-01-04", 40 + k)):
            rows.append((ticker, day, 1, 1, 1, 1, 1, float(np.exp(rng.normal(0, 0.2)))))
    rows += [("TWIN", *r[1:]) for r in rows if r[0] == "A"]  # ties with A everywhere
    rows += [("FLAT", day, 1, 1, 1, 1, 1, 7.0) for day in weekdays("2021-01-04", 30)]
    rows += [("NEW", day, 1, 1, 1, 1, 1, 7.0 + day.day) for day in weekdays("2021-01-04", 9)]
    rows += [("GAPS", day, 1, 1, 1, 1, 1, [None, 0.0, -1.0, 5.0 + i][i % 4]) for i, day in enumerate(weekdays("2021-01-04", 120))]
    bars = bars_df(spark, [r if r[7] is not None else (*r[:5], None, r[6], None) for r in rows])
    series = clean_series(bars, ["ticker", "date", "closeadj"])
    found = similar_histories(series, size=10, matches=3, block_histories=3, block_frames=7)
    assert_frames_match(found, compare_all(series.toPandas(), 10, 3), KEYS)


def test_no_rows_give_no_matches(spark):
    series = clean_series(bars_df(spark, []), ["ticker", "date", "closeadj"])
    assert similar_histories(series).isEmpty()


def test_a_unit_never_holds_all_its_correlations():
    rng = np.random.default_rng(4)
    days = pd.to_datetime(["2020-01-01", "2021-01-01"]).date
    unit = pd.DataFrame({"ticker": [f"T{i:04}" for i in range(5000)], "newest": np.arange(5000) < 1000, "next_return": 0.0})
    unit["start_date"] = unit["end_date"] = np.where(unit["newest"], days[1], days[0])
    unit["values"] = list(rng.normal(size=(5000, 8)))
    tracemalloc.start()
    found = best_matches(unit, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3000
    assert peak < 1000 * 4000 * 8 / 2
