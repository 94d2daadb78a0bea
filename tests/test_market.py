"""Known versions and metrics, halts, volatility regimes and comovement."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pandas as pd
import pytest

from barpanel.operators import comovement, halts, regimes
from barpanel.operators.history import bars_as_known
from barpanel.operators.merge import restate_bars
from barpanel.operators.series import clean_series
from barpanel.plans import market, market_sql
from barpanel.sources.tables import BAR_COLUMNS, read_bars, read_landed
from panel_rows import assert_frames_match, bars_df, duck, weekdays

BAR_KEYS = ["ticker", "date", "lastupdated", "close", "open", "high", "low", "volume", "closeadj", "closeunadj"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,statement,keys",
    [
        (market.bars_as_known_job, market_sql.BARS_AS_KNOWN_SQL, ["ticker", "date", "valid_from"]),
        (market.bars_with_known_metrics_job, market_sql.BARS_WITH_KNOWN_METRICS_SQL, BAR_KEYS),
        (market.trading_halts_job, market_sql.TRADING_HALTS_SQL, ["ticker", "start_date"]),
    ],
    ids=["bars_as_known", "bars_with_known_metrics", "trading_halts"],
)
def test_job_matches_sql(spark, data_root, folder, job, statement, keys):
    root = os.path.join(data_root, folder)
    assert_frames_match(job(spark, root), duck(root, statement), keys)


def test_current_versions_are_the_restated_bars(spark, sf001):
    base, landed = read_bars(spark, sf001), read_landed(spark, sf001)
    current = bars_as_known(base, landed).where("valid_to IS NULL").select(*BAR_COLUMNS)
    restated = restate_bars(base, landed).select(*BAR_COLUMNS)
    assert current.exceptAll(restated).isEmpty() and restated.exceptAll(current).isEmpty()


def test_halts_at_the_ends_and_over_a_holiday(spark):
    days = weekdays("2021-03-01", 12)
    rows = []
    for ticker in "ABCDE":
        for i, day in enumerate(days):
            if i == 4 or (ticker == "A" and i in (6, 7)):  # a holiday, and a halt of A
                continue
            volume = 0 if ticker == "A" and i in (0, 8, 11) else 100
            rows += [(ticker, day, 1, 1, 1, 10 + i, volume)] * (1 + i % 2)
    rows.append(("A", days[4] + dt.timedelta(days=1), 1, 1, 1, 99, 100))  # a Saturday
    found = halts.trading_halts(bars_df(spark, rows)).orderBy("start_date").collect()
    assert [tuple(r) for r in found] == [
        ("A", days[0], days[0], 1, 0, None),
        ("A", days[6], days[8], 3, 2, pytest.approx(19 / 15 - 1)),
        ("A", days[11], days[11], 1, 0, None),
    ]


def _cost(sizes, bounds):
    total = 0.0
    for a, b in itertools.pairwise(bounds):
        mean = max(float(np.mean(sizes[a:b])), regimes.LEAST_VOLATILITY)
        total += 2 * (b - a) * np.log(mean) + regimes.REGIME_PRICE * np.log(len(sizes))
    return total


def test_division_costs_least():
    rng = np.random.default_rng(4)
    for m in [1, 3, 4, 5, 9, 13]:
        for _ in range(8):
            sizes = np.abs(rng.normal(0, rng.choice([0, 1e-5, 0.01, 0.3], m)))
            least = 2
            divisions = [
                [0, *cuts, m]
                for k in range(m)
                for cuts in itertools.combinations(range(1, m), k)
                if k == 0 or min(np.diff([0, *cuts, m])) >= least
            ]
            best = min(_cost(sizes, d) for d in divisions)
            found = regimes.best_division(sizes, least)
            assert found in divisions and _cost(sizes, found) == pytest.approx(best)
            assert len(found) == min(len(d) for d in divisions if _cost(sizes, d) <= best + 1e-9)


def test_regimes_of_a_ticker(spark):
    close, rows = 100.0, []
    for i, day in enumerate(weekdays("2015-01-01", 181)):
        close *= 1 + (0.05 if 60 < i <= 120 else 0.001) * (-1) ** i
        rows.append(("V", day, 1, 1, 1, None if i == 150 else close, 1))
    rows.append(("W", dt.date(2020, 1, 1), 1, 1, 1, 5, 1))
    found = regimes.volatility_regimes(clean_series(bars_df(spark, rows))).orderBy("regime").collect()
    assert [(r.ticker, r.regime, r.returns) for r in found] == [("V", 1, 60), ("V", 2, 60), ("V", 3, 58)]
    assert [round(r.mean_abs_return, 4) for r in found] == [0.001, 0.05, 0.001]
    assert found[0].end_date < found[1].start_date


@pytest.mark.parametrize("block_tickers", [400, 3])
def test_peers_equal_pairwise_correlations(spark, block_tickers):
    rng = np.random.default_rng(2)
    days = weekdays("2019-01-01", 60)
    common = rng.normal(0, 0.01, 60)
    rows = []
    for k in range(11):
        returns = common * (k - 3) / 4 + rng.normal(0, 0.005, 60) if k < 9 else np.zeros(60) if k == 9 else common * 1.5
        for i, (day, close) in enumerate(zip(days, 50 * np.cumprod(1 + returns), strict=True)):
            if (i + k) % 17:
                rows.append((f"T{k}", day, 1, 1, 1, None if (i * k) % 23 == 22 else close, 1))
    series = clean_series(bars_df(spark, rows))
    found = comovement.comoving_tickers(series, peers=4, least_days=40, block_tickers=block_tickers).toPandas()
    wide = series.toPandas().sort_values("date")
    wide["ret"] = wide.groupby("ticker")["close"].transform(lambda c: c / c.shift(1) - 1)
    wide = wide.pivot(index="date", columns="ticker", values="ret").astype(float)
    expected = []
    for ticker in wide:
        peers = []
        for peer in wide:
            both = wide[[ticker, peer]].dropna() if peer != ticker else pd.DataFrame()
            if len(both) >= 40 and both.nunique().min() > 1:
                peers.append((-round(both.corr().iloc[0, 1], 9), peer, len(both)))
        expected += [(ticker, p, rank, n, -c) for rank, (c, p, n) in enumerate(sorted(peers)[:4], 1)]
    got = [tuple(r) for r in found.sort_values(["ticker", "rank"]).round(9).itertuples(index=False)]
    assert [g[:4] for g in got] == [e[:4] for e in sorted(expected, key=lambda e: (e[0], e[2]))]
    assert np.allclose([g[4] for g in got], [e[4] for e in sorted(expected, key=lambda e: (e[0], e[2]))])
