"""Physical plans: shuffles, pushdown and the absence of row-at-a-time Python."""

from __future__ import annotations

import re

from barpanel.plans import features, universe

BY_TICKER = re.compile(r"Exchange hashpartitioning\(ticker#\d+, \d+\)")
BY_KEY = re.compile(r"Exchange hashpartitioning\(ticker#\d+, date#\d+, \d+\)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_plan_shuffles_once_per_key(spark, sf001):
    plan = _plan(features.feature_matrix_job(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert plan.count("MapInArrow") == 1
    # One exchange collapses repeated keys (after a map-side partial step),
    # one clusters by ticker for every window and the EMA pass.
    assert len(BY_KEY.findall(plan)) == 1
    assert len(BY_TICKER.findall(plan)) == 1
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_block_plan_has_one_window_exchange(spark, sf001):
    plan = _plan(features.statistical_features_job(spark, sf001))
    assert "MapInPandas" not in plan
    assert len(BY_TICKER.findall(plan)) == 1


def test_export_pushes_date_filter_to_scan(spark, sf001):
    plan = _plan(universe.export_filtered_bars_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,1998-01-01)" in plan


def test_bucketed_series_needs_no_exchange(spark, sf001, scratch):
    from barpanel.operators import features as fx
    from barpanel.operators.series import read_series, store_series

    series = features.series_of(spark, sf001)
    store_series(series, "bucketed_series_test", f"{scratch}/series", 4)
    stored = read_series(spark, "bucketed_series_test")
    plan = _plan(fx.statistical_features(stored))
    assert "Exchange" not in plan
    expected = fx.statistical_features(series).toPandas()
    from panel_rows import assert_frames_match

    assert_frames_match(fx.statistical_features(stored), expected, ["ticker", "date"])
    spark.sql("DROP TABLE bucketed_series_test")


def test_single_exchange_series_option(spark, sf001):
    from barpanel.operators import features as fx
    from barpanel.operators.series import clean_series
    from barpanel.sources.tables import read_bars
    from panel_rows import assert_frames_match

    bars = read_bars(spark, sf001)
    one = fx.statistical_features(clean_series(bars, pre_aggregate=False))
    plan = _plan(one)
    assert len(BY_KEY.findall(plan)) == 0
    assert plan.count("Exchange") == 1
    assert_frames_match(one, fx.statistical_features(clean_series(bars)).toPandas(), ["ticker", "date"])


def test_incremental_history_scan_gets_date_floor(spark, sf001):
    from barpanel.plans import landing

    plan = _plan(landing.incremental_price_action_features_job(spark, sf001))
    scans = [line for line in plan.splitlines() if "price_bars.parquet" in line and "PushedFilters" in line]
    assert any("GreaterThanOrEqual(date," in line for line in scans)


def test_latest_metrics_spreads_a_hot_ticker(spark, sf001):
    plan = _plan(universe.latest_metrics_job(spark, sf001))
    # The greatest dates merge before their shuffle, and no window gathers a ticker's rows.
    assert "partial_max(date" in plan and "Window" not in plan
