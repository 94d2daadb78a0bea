"""Split, imputation and models against hand and closed-form results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

SAMPLES = "ticker string, frame_id bigint, target_date date, x array<array<float>>, y float"


def _samples(spark, n=40, seed=3, missing=True):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=(2, 3)).round(3)
        y = float(0.5 * x[1, 0] - 0.2 * x[0, 2] + 0.01 * rng.normal())
        cells = [[float(v) for v in r] for r in x]
        if missing and i % 7 == 3:
            cells[0][1] = None
        rows.append((f"T{i % 5}", i // 5, None, cells, y))
    return spark.createDataFrame(rows, SAMPLES)


def test_holdout_rows_reproduce_model_scores(spark, sf001):
    from barpanel.plans import frames as jobs

    metrics = jobs.train_ridge_model_job(spark, sf001).collect()[0]
    rows = jobs.score_holdout_samples_job(spark, sf001)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("y") - F.col("prediction")) ** 2).alias("mse"),
        F.avg(F.col("up_match").cast("double")).alias("acc"),
    ).collect()[0]
    assert agg["n"] == metrics["n_test"]
    assert agg["mse"] == pytest.approx(metrics["mse"], rel=1e-9)
    assert agg["acc"] == pytest.approx(metrics["directional_accuracy"], rel=1e-12)
