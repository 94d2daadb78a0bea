"""Universe rules on small built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barpanel.operators import quality as qa
from barpanel.operators import universe as uv
from panel_rows import bars_df, weekdays

MASTER = "ticker string, table_name string, permaticker bigint, category string, isdelisted string"
METRICS = "ticker string, date date, volumeavg1m double"


def test_delisting_flags(spark):
    flags = [None, "N", "No", "0", "Y", "", "yes", "True", "false", " n"]
    rows = [(f"T{i}", "EQP", i, "Domestic Common Stock", f) for i, f in enumerate(flags)]
    got = {r["ticker"] for r in uv.listed_common_stocks(spark.createDataFrame(rows, MASTER)).collect()}
    assert got == {"T0", "T1", "T2", "T3", "T8"}


def test_category_rule(spark):
    cats = ["Domestic Common Stock Warrant", " ADR COMMON STOCK ", "ETF", None, "common stock"]
    rows = [(f"C{i}", "EQP", i, c, "N") for i, c in enumerate(cats)]
    got = {r["ticker"] for r in uv.listed_common_stocks(spark.createDataFrame(rows, MASTER)).collect()}
    assert got == {"C0", "C1", "C4"}


def test_old_high_volume_is_not_enough(spark):
    master = spark.createDataFrame([("A", "EQP", 1, "Domestic Common Stock", "N"), ("B", "EQP", 2, "Domestic Common Stock", "N")], MASTER)
    metrics = spark.createDataFrame(
        [
            ("A", dt.date(2024, 1, 5), 5e6),
            ("A", dt.date(2024, 6, 7), 2e5),
            ("B", dt.date(2024, 6, 7), 1e6),
            ("B", dt.date(2024, 6, 7), 10.0),
            ("C", dt.date(2024, 6, 7), 9e9),
        ],
        METRICS,
    )
    got = [r["ticker"] for r in uv.candidate_tickers(master, metrics).collect()]
    assert got == ["B"]
    latest = uv.latest_metrics(metrics).where(F.col("ticker") == "B").count()
    assert latest == 2


def test_saturday_does_not_count(spark):
    days = weekdays("2020-01-06", 251)
    saturday = dt.date(2021, 6, 5)
    assert saturday.weekday() == 5
    rows = [("W", d, 1, 1, 1, 1, 1) for d in days] + [("W", saturday, 1, 1, 1, 1, 1), ("W", days[0], 1, 1, 1, 1, 1)]
    cov = uv.trading_day_coverage(bars_df(spark, rows), dt.date(1998, 1, 1), 252)
    assert cov.count() == 0
    cov = uv.trading_day_coverage(bars_df(spark, rows), dt.date(1998, 1, 1), 251)
    assert cov.collect()[0]["weekdays"] == 251


def test_profile_and_quarantine(spark):
    rows = [
        ("P", "2024-01-01", 1, 2, 1, 1.5, 10),
        ("P", "2024-01-01", 1, 2, 1, 1.5, 10),
        ("P", "2024-01-02", 1, 2, 1, 1.6, 10),
        ("P", "2024-01-02", 1, 2, 1, 1.7, 10),
        ("P", "2024-01-06", 3, 3, 3, 3, 0),
        ("P", "2024-01-10", None, 2, 1, 1.5, 10),
        ("P", "2024-01-11", 1, 2, 0, 1.5, 10),
        ("P", "2024-01-12", 1, 1.2, 1, 1.5, 10),
    ]
    prof = qa.ticker_history_profile(bars_df(spark, rows)).collect()[0].asDict()
    assert prof["rows"] == 8 and prof["distinct_dates"] == 6 and prof["repeated_rows"] == 1
    assert prof["conflicting_dates"] == 1 and prof["weekend_dates"] == 1 and prof["null_rows"] == 1
    assert prof["zero_volume_rows"] == 1 and prof["flat_rows"] == 1 and prof["max_gap_days"] == 4
    reasons = {(str(r["date"]), r["close"]): r["reason"] for r in qa.quarantine_reasons(bars_df(spark, rows)).collect()}
    assert len(reasons) == 7
    assert reasons[("2024-01-01", 1.5)] is None
    assert reasons[("2024-01-02", 1.6)] == "conflicting_key"
    assert reasons[("2024-01-06", 3.0)] == "weekend"
    assert reasons[("2024-01-10", 1.5)] == "null_field"
    assert reasons[("2024-01-11", 1.5)] == "non_positive"
    assert reasons[("2024-01-12", 1.5)] == "bad_range"
