"""Feature blocks, the fused matrix and their row rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barpanel.operators import features as fx
from barpanel.operators.features import BLOCK_ORDER, BLOCKS, block
from barpanel.operators.matrix import feature_matrix, freshness_check, latest_rows, merge_blocks
from barpanel.operators.series import clean_series
from barpanel.plans import features as jobs
from barpanel.plans import features_sql as sql
from barpanel.sources.tables import BAR_COLUMNS
from panel_rows import assert_frames_match, bars_df, clean_bars, duck, weekdays


@pytest.mark.parametrize("n,b1,b3", [(21, 0, 0), (22, 1, 0), (25, 4, 0), (26, 5, 1)])
def test_warm_up_rows(spark, n, b1, b3):
    series = clean_series(clean_bars(spark, "T", n))
    assert fx.price_action_features(series).count() == b1
    assert fx.trend_features(series).count() == b3


def test_flat_bar_blanks_only_shape_block(spark):
    bars = clean_bars(spark, "T", 30)
    d = weekdays("2020-01-01", 31)[30]
    flat = bars_df(spark, [("T", d, 21.0, 21.0, 21.0, 21.0, 900.0)])
    series = clean_series(bars.unionByName(flat))
    m = feature_matrix(series).where(F.col("date") == F.lit(d)).collect()
    assert len(m) == 1
    row = m[0].asDict()
    for c in BLOCKS["price_shape"]:
        assert row[c] is None
    assert row["ret_1d"] is not None and row["sma_21"] is not None


def test_null_pass_through_column(spark):
    bars = clean_bars(spark, "T", 40)
    d = weekdays("2020-01-01", 40)[35]
    bars = bars.withColumn("closeunadj", F.when(F.col("date") == F.lit(d), None).otherwise(F.col("closeunadj")))
    series = clean_series(bars)
    for name in ["price_action", "volume_volatility", "trend", "price_shape", "statistical"]:
        assert block(series, name).where(F.col("date") == F.lit(d)).count() == 0
    assert fx.forward_targets(series).where(F.col("date") == F.lit(d)).count() == 1


def test_constant_volume_dropped_by_volume_block(spark):
    rows = [("C", d, 10.0 + i % 3, 11.0 + i % 3, 9.0, 10.5 + i % 2, 500.0) for i, d in enumerate(weekdays("2021-01-01", 30))]
    series = clean_series(bars_df(spark, rows))
    assert fx.volume_volatility_features(series).count() == 0


def test_label_on_equal_close(spark):
    rows = [("L", d, 10, 10.5, 9.5, 10.0, 100 + i) for i, d in enumerate(weekdays("2021-01-01", 8))]
    t = fx.forward_targets(clean_series(bars_df(spark, rows))).orderBy("date").collect()
    assert [r["label_5d_up"] for r in t] == [0.0, 0.0, 0.0, None, None, None, None, None]


def test_repeated_key_keeps_latest_then_larger_close(spark):
    d = "2024-03-01"
    rows = [
        ("K", d, 1, 2, 1, 5.0, 10, 5.0, 5.0, "2024-03-02"),
        ("K", d, 1, 2, 1, 7.0, 10, 7.0, 7.0, "2024-03-02"),
        ("K", d, 1, 2, 1, None, 10, 9.0, 9.0, "2024-03-02"),
        ("K", d, 1, 2, 1, 9.0, 10, 9.0, 9.0, "2024-03-01"),
        ("K", d, 1, 2, 1, 7.0, 10, 7.0, 7.0, "2024-03-02"),
    ]
    s = clean_series(bars_df(spark, rows)).collect()
    assert len(s) == 1 and s[0]["close"] == 7.0


def test_fused_matrix_equals_joined_blocks(spark):
    series = clean_series(clean_bars(spark, "A", 60).unionByName(clean_bars(spark, "B", 45, step=0.7)))
    fused = feature_matrix(series)
    keys = ["ticker", "date"]
    joined = merge_blocks([block(series, name) for name in BLOCK_ORDER])
    assert joined.columns == fused.columns
    assert_frames_match(fused, joined.toPandas(), keys)


def test_latest_rows_and_freshness(spark):
    series = clean_series(clean_bars(spark, "A", 40))
    m = feature_matrix(series)
    latest = latest_rows(m, ["ticker", "date", "close"]).collect()
    assert latest[0]["date"] == weekdays("2020-01-01", 40)[-1]
    ok = freshness_check(m.select("date"), m.select("date")).collect()[0]
    assert ok["stale"] is False
    lost = freshness_check(m.select("date"), m.where(F.col("date") < F.lit(latest[0]["date"])).select("date")).collect()[0]
    assert lost["stale"] is True


def test_snapshot_rerun_overwrites_only_its_day(spark, scratch):
    from barpanel.sources.snapshots import read_snapshot, write_snapshot

    series = clean_series(clean_bars(spark, "A", 30))
    block_df = fx.price_action_features(series)
    write_snapshot(block_df, scratch, "price_action", "2025-01-02")
    write_snapshot(block_df, scratch, "price_action", "2025-01-03")
    write_snapshot(block_df.limit(2), scratch, "price_action", "2025-01-03")
    assert read_snapshot(spark, scratch, "price_action", "2025-01-02").count() == block_df.count()
    assert read_snapshot(spark, scratch, "price_action", dt.date(2025, 1, 3)).count() == 2


@pytest.mark.parametrize(
    "job,statement",
    [
        ("price_action_features_job", "PRICE_ACTION_FEATURES_SQL"),
        ("volume_volatility_features_job", "VOLUME_VOLATILITY_FEATURES_SQL"),
        ("price_shape_features_job", "PRICE_SHAPE_FEATURES_SQL"),
        ("statistical_features_job", "STATISTICAL_FEATURES_SQL"),
        ("forward_targets_job", "FORWARD_TARGETS_SQL"),
        ("missing_target_count_job", "MISSING_TARGET_COUNT_SQL"),
        ("mean_reversion_signals_job", "MEAN_REVERSION_SIGNALS_SQL"),
        ("macd_series_job", "MACD_SERIES_SQL"),
        ("trend_features_job", "TREND_FEATURES_SQL"),
        ("feature_matrix_job", "FEATURE_MATRIX_SQL"),
        ("latest_feature_rows_job", "LATEST_FEATURE_ROWS_SQL"),
        ("feature_freshness_check_job", "FEATURE_FRESHNESS_CHECK_SQL"),
        ("feature_block_coverage_job", "FEATURE_BLOCK_COVERAGE_SQL"),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_jobs_match_sql(spark, data_root, folder, job, statement):
    root = f"{data_root}/{folder}"
    got = getattr(jobs, job)(spark, root)
    expected = duck(root, getattr(sql, statement))
    keys = [c for c in ("ticker", "date") if c in got.columns] or [got.columns[0]]
    assert_frames_match(got, expected, keys)


def test_feature_matrix_shape(spark, sf001):
    m = jobs.feature_matrix_job(spark, sf001)
    assert m.columns[:10] == BAR_COLUMNS
    assert len(m.columns) == 54
    pa = jobs.price_action_features_job(spark, sf001)
    from barpanel.sources.tables import read_universe_list

    u = read_universe_list(spark, sf001).select("ticker").distinct()
    assert m.count() == pa.join(u, "ticker", "left_semi").count()
    assert m.groupBy("ticker", "date").count().where("count > 1").count() == 0


def test_block_coverage_counts_each_block(spark):
    from barpanel.operators.matrix import block_coverage

    bars = clean_bars(spark, "A", 50).unionByName(clean_bars(spark, "B", 23, step=0.9))
    series = clean_series(bars)
    cov = {r["ticker"]: r.asDict() for r in block_coverage(series).collect()}
    for name in BLOCK_ORDER[:-1]:
        kept = {r["ticker"]: r["count"] for r in block(series, name).groupBy("ticker").count().collect()}
        for t in ("A", "B"):
            assert cov[t][f"{name}_rows"] == kept.get(t, 0)
    assert cov["A"]["series_rows"] == 50 and cov["B"]["series_rows"] == 23


def test_freshness_job_equals_matrix_dates(spark, sf001):
    got = jobs.feature_freshness_check_job(spark, sf001).collect()[0]
    block_last = jobs.price_action_features_job(spark, sf001).agg(F.max("date")).first()[0]
    matrix_last = jobs.feature_matrix_job(spark, sf001).agg(F.max("date")).first()[0]
    assert (got["block_last"], got["matrix_last"]) == (block_last, matrix_last)
    assert got["stale"] == (block_last != matrix_last)


def test_series_options_agree_on_repeats(spark):
    d = "2024-03-01"
    rows = [
        ("K", d, 1, 2, 1, 5.0, 10, 5.0, 5.0, "2024-03-02"),
        ("K", d, 1, 2, 1, 7.0, 10, 7.0, 7.0, "2024-03-02"),
        ("K", d, 1, 2, 1, None, 10, 9.0, 9.0, "2024-03-02"),
        ("K", d, 1, 2, 1, 9.0, 10, 9.0, 9.0, "2024-03-01"),
        ("K", d, 3, 2, 1, 7.0, 10, 7.0, 7.0, "2024-03-02"),
        ("K", "2024-03-04", 1, 2, 1, None, None, None, None, "2024-03-04"),
    ]
    bars = bars_df(spark, rows)
    a = sorted(tuple(r) for r in clean_series(bars).collect())
    b = sorted(tuple(r) for r in clean_series(bars, pre_aggregate=False).collect())
    assert a == b
    assert len(a) == 2
    # Latest lastupdated, then larger close (7.0), then larger open (3.0).
    assert (a[0][2], a[0][5]) == (3.0, 7.0)
