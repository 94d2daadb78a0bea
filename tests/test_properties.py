"""Properties: order and partitioning do not matter, tickers are independent, history is stable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barpanel.operators.features import BLOCK_ORDER, block
from barpanel.operators.matrix import feature_matrix
from barpanel.operators.series import clean_series
from panel_rows import assert_frames_match, bars_df, clean_bars

KEYS = ["ticker", "date"]


def _bars(spark):
    a = clean_bars(spark, "A", 70)
    b = clean_bars(spark, "B", 55, start="2020-02-03", step=0.8)
    # Repeats and a restated key, so the reduction has work to do.
    extra = bars_df(
        spark,
        [
            ("A", "2020-01-08", 20.0, 20.5, 19.5, 20.2, 1500.0, 20.2, 20.2, "2020-01-20"),
            ("A", "2020-01-08", 20.0, 20.5, 19.5, 20.2, 1500.0, 20.2, 20.2, "2020-01-20"),
        ],
    )
    return a.unionByName(b).unionByName(extra)


def test_order_and_partitioning_do_not_matter(spark):
    bars = _bars(spark)
    base = feature_matrix(clean_series(bars)).toPandas()
    shuffled = bars.orderBy(F.rand(seed=5)).repartition(7)
    assert_frames_match(feature_matrix(clean_series(shuffled)), base, KEYS, tol=1e-12)
    single = bars.coalesce(1)
    assert_frames_match(feature_matrix(clean_series(single)), base, KEYS, tol=1e-12)


def test_tickers_do_not_affect_each_other(spark):
    bars = _bars(spark)
    together = feature_matrix(clean_series(bars)).where(F.col("ticker") == "A")
    alone = feature_matrix(clean_series(bars.where(F.col("ticker") == "A"))).toPandas()
    assert_frames_match(together, alone, KEYS, tol=1e-12)


def test_appending_later_dates_keeps_earlier_values(spark):
    bars = _bars(spark)
    cut = dt.date(2020, 3, 2)
    earlier = bars.where(F.col("date") < F.lit(cut))
    for name in BLOCK_ORDER[:-1]:
        full = block(clean_series(bars), name).where(F.col("date") < F.lit(cut))
        head = block(clean_series(earlier), name).toPandas()
        assert_frames_match(full, head, KEYS, tol=1e-12)
