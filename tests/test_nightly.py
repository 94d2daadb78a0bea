"""The nightly run: its stages agree with the single jobs, and a second run changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barpanel.operators import universe as uv
from barpanel.operators.merge import append_metrics, refresh_bars
from barpanel.plans import frames, nightly
from barpanel.plans.universe import read_universe
from barpanel.sources.tables import read_bars, read_landed, read_master, read_metrics


def _rows(df):
    return {r.ticker: r[1:] for r in df.collect()}


@pytest.mark.filterwarnings("ignore:feature_matrix ends")
def test_second_run_on_published_tables(spark, sf001, scratch):
    landed, updates, master = read_landed(spark, sf001), read_metrics(spark, sf001, "metric_updates"), read_master(spark, sf001)
    bars, metrics = read_bars(spark, sf001), read_metrics(spark, sf001)
    day = dt.date(2025, 6, 30)
    first = _rows(nightly.run_nightly_forecast(spark, bars, landed, metrics, updates, master, scratch, day))

    published = nightly.Published(scratch)
    new_bars, new_metrics = published.table(spark, "bars"), published.table(spark, "metrics")
    assert new_bars.count() == refresh_bars(bars, landed).count()
    assert new_metrics.count() == append_metrics(metrics, updates).count()
    members = {r.ticker for r in uv.select_universe(master, new_metrics, new_bars).collect()}
    assert set(first) == members == {r.ticker for r in read_universe(spark, f"{scratch}/universe/{day}").collect()}
    assert members

    root = f"{scratch}/tables"
    new_bars.write.parquet(f"{root}/price_bars.parquet")
    single = {r.ticker: r for r in frames.next_day_forecast_job(spark, root).collect()}
    newest = _rows(new_bars.groupBy("ticker").agg(F.max("date")))
    for ticker, (end, _, flag, prediction) in first.items():
        assert end == newest[ticker][0] and flag in (0, 1, None)
        assert prediction == (pytest.approx(single[ticker].prediction) if ticker in single else None)

    second = _rows(nightly.run_nightly_forecast(spark, new_bars, landed, new_metrics, updates, master, scratch, day))
    assert second.keys() == first.keys()
    for ticker in first:
        assert second[ticker] == pytest.approx(first[ticker]) if None not in first[ticker] else second[ticker][:3] == first[ticker][:3]
    for table in ("bars", "metrics"):
        assert os.listdir(f"{scratch}/{table}") == ["version=1"]
