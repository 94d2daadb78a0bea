"""Feature drift against exact distributions."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from barpanel.operators.drift import feature_drift
from barpanel.operators.research import FEATURES
from barpanel.plans import features

ERROR = 0.01


def _share(values: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.sort(values), x, side="right") / len(values)


def check_drift(found: pd.DataFrame, matrix: pd.DataFrame, names: list[str]) -> None:
    """Compare every row of ``found`` with the exact shares of ``matrix``'s values."""
    year = pd.to_datetime(matrix["date"]).dt.year
    assert sorted(zip(found["feature"], found["year"])) == sorted((f, y) for f in names for y in year.unique())
    for row in found.itertuples():
        column = matrix[row.feature].astype(float)
        now, past = column[year == row.year].dropna().to_numpy(), column[year < row.year].dropna().to_numpy()
        assert (row.n, row.nulls) == (len(now), (year == row.year).sum() - len(now))
        for q, value in ((0.05, row.p05), (0.5, row.median), (0.95, row.p95)):
            if len(now):
                assert (now < value).mean() <= q + ERROR and (now <= value).mean() >= q - ERROR
            else:
                assert pd.isna(value)
        if len(now) and len(past):
            points = np.concatenate([now, past])
            assert row.drift == pytest.approx(np.abs(_share(now, points) - _share(past, points)).max(), abs=ERROR)
        else:
            assert pd.isna(row.drift)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_of_the_stored_matrix(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    matrix = features.feature_matrix_job(spark, root).toPandas()
    check_drift(features.feature_drift_job(spark, root).toPandas(), matrix, FEATURES)


def test_large_years_ties_infinities_and_gaps(spark):
    rng = np.random.default_rng(5)
    n = 30_000
    year = rng.integers(2019, 2023, n)
    matrix = pd.DataFrame(
        {
            "date": [dt.date(y, 6, 1) for y in year],
            "shifted": rng.normal(year - 2019, 1.0),
            "flag": (rng.random(n) < 0.1 * (year - 2018)).astype(float),
            "wild": rng.choice([-np.inf, 0.0, np.inf], n),
            "late": np.where(year >= 2021, rng.random(n), np.nan),
            "none": np.nan,
        }
    )
    names = list(matrix.columns[1:])
    stored = spark.createDataFrame(matrix)
    for name in ("late", "none"):  # missing cells arrive from pandas as NaN
        stored = stored.withColumn(name, stored[name]).replace(float("nan"), None, [name])
    found = feature_drift(stored.repartition(6), names).toPandas()
    check_drift(found, matrix, names)


def test_no_rows_give_no_drift(spark):
    assert feature_drift(spark.createDataFrame([], "date date, a double"), ["a"]).isEmpty()
