"""Research jobs: comparisons with SQL, laws, and the life cycle of a stored model."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barpanel.operators import frames as fr
from barpanel.operators import merge as mg
from barpanel.operators.research import rank_correlations
from barpanel.plans import features, frames, landing, research_sql, universe
from barpanel.sources.snapshots import read_version, write_version
from barpanel.sources.tables import BAR_COLUMNS, LANDED_SCHEMA
from panel_rows import assert_frames_match, bars_df, clean_bars, duck

CASES = [
    (landing.restate_bars_job, research_sql.RESTATE_BARS_SQL, ["ticker", "date"]),
    (universe.universe_history_job, research_sql.UNIVERSE_HISTORY_SQL, ["month_end", "ticker"]),
    (features.feature_matrix_causal_job, research_sql.FEATURE_MATRIX_CAUSAL_SQL, ["ticker", "date"]),
    (features.feature_rank_correlations_job, research_sql.FEATURE_RANK_CORRELATIONS_SQL, ["feature", "target"]),
    (features.mean_reversion_backtest_job, research_sql.MEAN_REVERSION_BACKTEST_SQL, ["year"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, statement, keys):
    root = os.path.join(data_root, folder)
    assert_frames_match(job(spark, root), duck(root, statement), keys, tol=1e-7)


def test_rank_correlations_shuffle_each_row_once(spark):
    rng = np.random.default_rng(6)
    rows = pd.DataFrame(rng.integers(-4, 5, (300, 4)) / 3, columns=["f", "g", "t", "u"]).mask(rng.random((300, 4)) < 0.1)
    rows.loc[::17, "f"], rows.loc[5::23, "t"], rows["date"] = np.inf, -np.inf, np.arange(300) % 7
    rows.loc[rows["date"] == 3, "g"] = 1.0
    cells = [[None if pd.isna(v) else float(v) for v in r[:4]] + [int(r[4])] for r in rows.to_numpy()]
    found = rank_correlations(spark.createDataFrame(cells, "f double, g double, t double, u double, date int"), ["f", "g"], ["t", "u"])
    for row in found.collect():
        days = [d[[row.feature, row.target]].dropna().rank() for _, d in rows.groupby("date")]
        expected = [d.corr().iloc[0, 1] for d in days if (d.nunique() > 1).all()]
        assert row.dates == len(expected)
        assert np.allclose([row.mean_corr, row.sd_corr], [np.mean(expected), np.std(expected, ddof=1)])
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def _landed(spark, rows):
    """Made-up deliveries from tuples ``(landing hour, ticker, date, close, lastupdated)``."""
    full = [
        (f"bars_{d}.parquet", dt.datetime(2024, 2, 1, hour), t, dt.date.fromisoformat(d), 1.0, 2.0, 0.5, c, 10.0, c, c,
         dt.date.fromisoformat(u))
        for hour, t, d, c, u in rows
    ]
    return spark.createDataFrame(full, LANDED_SCHEMA)


def test_restated_table_is_replaced_as_a_whole(spark, scratch):
    table = f"{scratch}/bars"
    base = bars_df(spark, [("A", "2024-01-02", 1, 2, 0.5, 1.5, 10), ("A", "2024-01-03", 1, 2, 0.5, 1.6, 10)])
    write_version(base, table)
    landed = _landed(spark, [
        (1, "A", "2024-01-02", 1.9, "2024-01-20"),
        (2, "A", "2024-01-02", 1.8, "2024-01-20"),
        (1, "A", "2024-01-03", 9.9, "2024-01-03"),
        (1, "B", "2024-01-03", 5.0, "2024-01-03"),
    ])
    assert landing.run_restate_bars(spark, table, landed) == {"kept": 1, "restated": 1, "added": 1}
    closes = {(r["ticker"], str(r["date"])): r["close"] for r in read_version(spark, table).collect()}
    assert closes == {("A", "2024-01-02"): 1.8, ("A", "2024-01-03"): 1.6, ("B", "2024-01-03"): 5.0}
    assert landing.run_restate_bars(spark, table, landed) == {"kept": 3}
    assert sorted(os.listdir(table)) == ["version=1", "version=2"]
    # A run that fails half-way leaves a folder without the mark of success.
    os.makedirs(f"{table}/version=3")
    assert read_version(spark, table).count() == 3
    write_version(base, table)
    assert read_version(spark, table).count() == 2


def test_restating_twice_keeps_every_row(spark, sf001):
    from barpanel.sources.tables import read_bars, read_landed

    once = mg.restate_bars(read_bars(spark, sf001), read_landed(spark, sf001)).select(*BAR_COLUMNS).checkpoint()
    again = mg.restate_bars(once, read_landed(spark, sf001))
    assert again.where("change <> 'kept'").count() == 0
    assert again.count() == once.count()


def _samples(spark, size):
    bars = clean_bars(spark, "A", 61).unionByName(clean_bars(spark, "B", 47, step=0.3))
    from barpanel.operators.series import clean_series

    return fr.frame_features(clean_series(bars), causal=True), size


def test_newest_frames_take_the_last_rows(spark):
    channels, size = _samples(spark, 50)
    rows = fr.newest_frames(channels, size).collect()
    assert [r["ticker"] for r in rows] == ["A"]
    expected = channels.where("ticker = 'A'").orderBy(F.desc("date")).limit(size).orderBy("date").collect()
    assert (rows[0]["start_date"], rows[0]["end_date"]) == (expected[0]["date"], expected[-1]["date"])
    cells = [[r[c] for c in fr.CHANNELS] for r in expected]
    assert np.allclose(np.array(rows[0]["x"], float), np.array(cells, float), rtol=1e-6)


def test_walk_forward_scores_match_the_closed_form(spark, scratch):
    size = 20
    bars = clean_bars(spark, "A", 700, start="2020-01-01").unionByName(clean_bars(spark, "B", 600, start="2020-03-02", step=0.3))
    bars.write.parquet(f"{scratch}/price_bars.parquet")
    got = {r["year"]: r for r in frames.walk_forward_scores_job(spark, scratch, size).collect()}
    rows = frames.causal_training_set_job(spark, scratch, size).collect()
    year = np.array([r["target_date"].year for r in rows])
    x = np.array([np.array(r["x"], float).ravel() for r in rows])
    y = np.array([r["y"] for r in rows], float)
    assert sorted(got) == sorted(set(year))[1:]
    for now, found in got.items():
        train, test = year < now, year == now
        means = np.nan_to_num(np.nanmean(x[train], axis=0))
        filled = np.where(np.isnan(x), means, x)
        center, mean = filled[train].mean(axis=0), y[train].mean()
        a = filled[train] - center
        w = np.linalg.solve(a.T @ a + np.eye(a.shape[1]), a.T @ (y[train] - mean))
        p = (filled[test] - center) @ w + mean
        mse = ((y[test] - p) ** 2).mean()
        assert (found["n_train"], found["n_test"]) == (train.sum(), test.sum())
        assert np.isclose(found["mse"], mse, rtol=1e-5)
        assert np.isclose(found["baseline_mse"], ((y[test] - mean) ** 2).mean())
        assert np.isclose(found["r2"], 1 - mse / y[test].var(), rtol=1e-5)


def test_matrix_that_lost_the_newest_day_warns(spark, scratch):
    bars = clean_bars(spark, "A", 40).unionByName(clean_bars(spark, "B", 45))
    from barpanel.operators.features import price_action_features
    from barpanel.operators.matrix import feature_matrix
    from barpanel.operators.series import clean_series

    series = clean_series(bars)
    block = price_action_features(series)
    with pytest.warns(UserWarning, match="feature_matrix ends on"):
        features.write_matrix(feature_matrix(series.where("ticker = 'A'")), block, scratch, "2024-06-28")
